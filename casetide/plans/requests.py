"""Validate and batch-score forecast requests, and monitor feature drift and forecast accuracy."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEAN_WINDOWS, MEASURES, mean_name
from casetide.functions.calendar import month_start
from casetide.functions.statistics import rmse
from casetide.models.forecaster import fit_concurrently
from casetide.models.persistence import load_model
from casetide.models.scoring import (
    RESPONSE_COLUMNS,
    score_request_features,
    score_forecast_requests,
    request_features,
)
from casetide.operators.anchors import MIN_HISTORY_DAYS, anchor_features
from casetide.operators.counts import daily_counts, get_last_received_day
from casetide.operators.joins import null_safe_join
from casetide.operators.ordering import add_running_total
from casetide.operators.panel import get_feature_names
from casetide.operators.requests import is_accepted, parse_requests
from casetide.operators.scaling import Scaler
from casetide.plans import panel_stages, tables
from casetide.plans.training import MODEL_DIR, serving_model, train_forecaster
from casetide.runtime import run_in_parallel, materialize, resolve_output_folder
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.stages import write_rejects

# Floating-point tolerance for deciding whether a request's value is outside the training range.
RANGE_TOLERANCE = 1e-9

# One model for stations without a wind gauge, and one for those that also record sunshine.
MEASURE_SETS = {"no_wind": MEASURES[:3], "sunshine": (*MEASURES, "insolação_h")}


def validate_requests(
    spark: SparkSession, data: Locations, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Validate each request, reporting the first failed rule as its reject reason.

    The rules, in order: the code is an integer; the upload is present and valid; each of the seven
    counts is a non-negative integer; the upload has seven days; it has every measure.
    """
    requests = parse_requests(Inputs(spark, data).forecast_requests(), measures)
    return requests.select("request_id", "municipality", "reject_reason")


def read_request_uploads(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Parse each valid upload into typed rows; ``recency`` is 1 for its latest day.

    One invalid line or duplicate day invalidates the whole upload. Missing and invalid uploads are
    written to ``rejected_uploads``.
    """
    requests = parse_requests(Inputs(spark, data).forecast_requests())
    uploads = materialize(
        requests.select("request_id", "history", F.col("upload_fault").alias("reason"))
    )
    folder = resolve_output_folder(spark, output_dir, "uploads")
    write_rejects(uploads.drop("history").dropna(), f"{folder}/rejected_uploads")
    return (
        uploads.filter(F.col("reason").isNull())
        .select("request_id", F.posexplode("history").alias("index", "line"))
        .select("request_id", (F.col("index") + 1).alias("recency"), "line.*")
        .select("request_id", "day", "recency", *MEASURES)
    )


def build_scoring_features(
    spark: SparkSession, data: Locations, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Build each accepted request's features for the day after its upload ends."""
    return _build_scoring_features(
        Inputs(spark, data, measures=measures), ["request_id", "municipality"]
    )


def score_requests(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score requests with the saved model, returning a forecast or a reject reason for each.

    If ``model_dir`` is not given, a model is first trained on the archive and saved.
    """
    responses = _score_requests(Inputs(spark, data), model_dir, output_dir)
    return responses.select("request_id", *RESPONSE_COLUMNS)


def forecast_with_chosen_measures(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    measure_sets: Mapping[str, Sequence[str]] = MEASURE_SETS,
    forest: RandomForestRegressor | None = None,
) -> DataFrame:
    """Train a model per set of weather measures on delivered files, and score requests with each.

    The panel is written once. Each model is saved with its measure set and requires only those
    measures in an upload. ``last_measure_mean`` is a request's 7-row mean of the last measure.
    """
    inputs = Inputs(spark, data)
    folder = resolve_output_folder(spark, output_dir, "measures")
    panel_stages.panel(
        inputs, folder, panel_stages.delivered_weather, panel_stages.delivered_counts
    )

    def train_and_score(set_name: str, measures: Sequence[str]) -> DataFrame:
        run_dir = f"{folder}/models/{set_name}"
        panel_dir = f"{folder}/{panel_stages.PANEL_STAGE}"
        train_forecaster(spark, data, run_dir, forest, panel_dir, measures)
        forecaster = load_model(spark, f"{run_dir}/{MODEL_DIR}")
        last_mean_name = mean_name(measures[-1], MEAN_WINDOWS[0]) if measures else None
        responses = score_forecast_requests(
            forecaster,
            inputs.forecast_requests(),
            tables.indicators(inputs),
            with_features=True,
        )
        last_mean = (
            F.col(last_mean_name) if last_mean_name else F.lit(None).cast("double")
        )
        return responses.select(
            F.lit(set_name).alias("measure_set"),
            "request_id",
            "municipality",
            F.lit(len(forecaster.features)).alias("features"),
            "reject_reason",
            "forecast_day",
            F.when(is_accepted(), last_mean).alias("last_measure_mean"),
            "prediction",
        )

    results = fit_concurrently(
        spark, [partial(train_and_score, *entry) for entry in measure_sets.items()]
    )
    return reduce(DataFrame.union, results)


def reconcile_request_counts(spark: SparkSession, data: Locations) -> DataFrame:
    """Reconcile the seven counts submitted in each accepted request with recorded notifications.

    ``known_cases`` is the count as of submission; ``recorded_cases`` is the final count. Both come
    from a running total over the union of requests and arrivals per municipality and day, which
    avoids a many-to-many join between requests and notifications on high-volume days.
    """
    inputs = Inputs(spark, data)
    day_count_pairs = F.arrays_zip(
        F.slice("history.day", 1, MIN_HISTORY_DAYS).alias("day"), "counts"
    )
    submitted_counts = materialize(
        parse_requests(inputs.forecast_requests())
        .filter(is_accepted())
        .select("*", F.posexplode(day_count_pairs).alias("index", "line"))
        .select(
            "request_id",
            (F.col("index") + 1).alias("days_back"),
            "municipality",
            "line.day",
            F.col("line.counts").alias("typed_cases"),
            F.col("submitted_at").alias("at"),
        )
    )
    notifications = inputs.notifications().withColumnRenamed("received_at", "at")
    arrivals = null_safe_join(
        daily_counts(notifications, also_by=["at"]),
        submitted_counts.select(*KEY_COLUMNS).distinct(),
        KEY_COLUMNS,
        "left_semi",
    )
    timeline = submitted_counts.unionByName(arrivals, allowMissingColumns=True).fillna(
        0, "cases"
    )
    # Arrivals have a null request_id, so they sort before requests with the same timestamp.
    return (
        add_running_total(timeline, KEY_COLUMNS, ["at", "request_id"], "cases")
        .filter(F.col("request_id").isNotNull())
        .select(
            *submitted_counts.drop("at").columns,
            F.col("total").alias("recorded_cases"),
            F.col("running").alias("known_cases"),
            (F.col("typed_cases") - F.col("running")).alias("difference"),
        )
    )


def request_feature_drift(spark: SparkSession, data: Locations) -> DataFrame:
    """Measure the drift of each feature between each month's requests and the training set.

    ``shift`` is the request mean minus the training mean, in standard deviations.
    """
    inputs = Inputs(spark, data)
    train_df = tables.split_features(inputs).train
    feature_cols = get_feature_names(train_df)
    train_stats = Scaler.fit(train_df, feature_cols).as_table(spark)
    value = F.col("value")
    return (
        _build_scoring_features(inputs, ["submitted_at"])
        .withColumn("month", month_start(F.col("submitted_at").cast("date")))
        .unpivot("month", feature_cols, "feature", "value")
        .join(F.broadcast(train_stats), "feature")
        .groupBy("month", "feature")
        .agg(
            F.count("*").alias("requests"),
            F.avg(value).alias("request_mean"),
            ((F.avg(value) - F.first("mean")) / F.first("scale")).alias("shift"),
            F.count_if(F.col("minimum") - value > RANGE_TOLERANCE).alias("below_range"),
            F.count_if(value - F.col("maximum") > RANGE_TOLERANCE).alias("above_range"),
        )
    )


def monitor_request_accuracy(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate request forecasts against the actual case counts, by month.

    The naive baseline predicts the latest count submitted in the request. Forecasts for days after
    the end of the archive have no actuals yet and are excluded.
    """
    inputs = Inputs(spark, data)
    archive_end = F.lit(get_last_received_day(inputs.notifications()))
    counts, daily_df = tables.counts(inputs), None
    if not model_dir:
        counts = materialize(counts)
        daily_df = tables.readings_with_cases(inputs, counts)
    forecasts = (
        _score_requests(inputs, model_dir, output_dir, daily_df)
        .filter(F.col("forecast_day") <= archive_end)
        .select(
            "municipality",
            F.col("forecast_day").alias("day"),
            "prediction",
            F.get("counts", 0).alias("latest_count"),
        )
    )
    return (
        null_safe_join(forecasts, counts, KEY_COLUMNS, "left")
        .fillna(0, "cases")
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("cases").alias("actual_cases"),
            rmse("cases", "latest_count").alias("baseline_rmse"),
            F.sum("prediction").alias("predicted_cases"),
            rmse("cases", "prediction").alias("rmse"),
        )
    )


def _build_scoring_features(inputs: Inputs, keep: list[str]) -> DataFrame:
    accepted_df = parse_requests(inputs.forecast_requests(), inputs.measures).filter(
        is_accepted()
    )
    return anchor_features(
        accepted_df, tables.indicators(inputs), keep, inputs.measures
    )


def _score_requests(
    inputs: Inputs,
    model_dir: str | None,
    output_dir: str | None,
    days: DataFrame | None = None,
) -> DataFrame:
    """Score requests with the model in ``model_dir``, training one if it is not given.

    Training leaves cores idle between steps, so requests are parsed concurrently with it.
    """
    folder = resolve_output_folder(inputs.spark, output_dir, "score")
    get_model = partial(serving_model, inputs, model_dir, folder, days)
    if model_dir:
        return score_forecast_requests(
            get_model(), inputs.forecast_requests(), tables.indicators(inputs)
        )

    def build_features() -> DataFrame:
        requests = inputs.forecast_requests()
        indicators = tables.indicators(inputs)
        return materialize(request_features(requests, indicators, inputs.measures))

    return score_request_features(
        *run_in_parallel(inputs.spark, [get_model, build_features])
    )
