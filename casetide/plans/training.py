"""Train, evaluate and save the random forest that forecasts the next case count."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, LABEL, MEASURES
from casetide.functions.statistics import r2, rmse
from casetide.models.forecaster import Forecaster, TrainingSet, random_forest
from casetide.models.persistence import load_model, save_model
from casetide.operators.ordering import (
    TIME_ORDER,
    TrainHoldoutSplit,
    add_row_numbers,
    split_by_order,
)
from casetide.operators.panel import (
    build_features,
    get_feature_names,
    conform_measure_columns,
)
from casetide.operators.windows import series_window
from casetide.plans import panel_stages, tables
from casetide.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from casetide.sources.filesystem import Journal, is_complete, read_json
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.stages import read_panel, write_predictions, write_report

MODEL_DIR = "model"
PREDICTIONS_DIR = "predictions"
METRICS_FILE = "metrics.json"


@dataclass(frozen=True)
class TrainingRun:
    forecaster: Forecaster
    predictions: DataFrame
    metrics: dict[str, Any]


def train_forecaster(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    forest: RandomForestRegressor | None = None,
    panel_dir: str | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Fit the random forest on the first 80% of the feature rows and score the holdout set.

    Saves the model, the holdout predictions and their RMSE and R2. Returns the predictions, with
    ``sample_index`` as the x-axis for plotting them against the actual counts.
    """
    split = tables.split_features(Inputs(spark, data, panel_dir, measures))
    return train_and_evaluate(
        split, resolve_output_folder(spark, output_dir, "train"), forest
    ).predictions


def prepare_and_train(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    forest: RandomForestRegressor | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Run the pipeline from raw inputs to a saved model and return a one-row summary.

    Reads the archive tables, or the delivered files if there is no archive. A run interrupted after
    writing the panel resumes from it; any other run starts from scratch. The saved panel includes
    every available measure, but the model is trained on, and so requires, only ``measures``.
    """
    inputs = Inputs(spark, data)
    folder = resolve_output_folder(spark, output_dir, "run")
    panel_dir = f"{folder}/{panel_stages.PANEL_STAGE}"
    journal = Journal(spark, f"{folder}/progress")
    prepared_entry = {"step": "prepared", "data": data}
    if journal.latest == prepared_entry and is_complete(spark, panel_dir):
        panel = read_panel(spark, panel_dir)
    else:
        journal.append({"step": "started"})
        panel = panel_stages.panel(inputs, folder)
        journal.append(prepared_entry)

    panel_stats = Observation()
    features = materialize(
        build_features(conform_measure_columns(_measured(panel, panel_stats), measures))
    )
    run = train_and_evaluate(split_by_order(features), folder, forest)
    journal.append({"step": "finished"})
    metric_values = [
        run.metrics[name] for name in ("train_rows", "holdout_rows", "rmse", "r2")
    ]
    return create_small_dataframe(
        spark,
        [(*panel_stats.get.values(), len(run.forecaster.features), *metric_values)],
        "panel_rows bigint, municipalities bigint, panel_cases bigint, features int, "
        "train_rows bigint, holdout_rows bigint, rmse double, r2 double",
    )


def retrain_from_stored_panel(
    spark: SparkSession,
    panel_dir: str,
    output_dir: str | None = None,
    forest: RandomForestRegressor | None = None,
) -> DataFrame:
    """Retrain from a saved panel and score the last 20% of its days.

    No raw source is read. Every column except the keys and cases is a feature, regardless of name.
    Saves the model, the holdout predictions and their RMSE and R2. To use the hyperparameters from
    ``tune_forest``, pass the result of ``build_tuned_forest``, or ``--settings`` on the command line.
    """
    forest = forest or random_forest()
    folder = resolve_output_folder(spark, output_dir, "retrain")
    split = split_by_order(
        materialize(build_features(read_panel(spark, panel_dir))), TIME_ORDER
    )
    run = train_and_evaluate(split, folder, forest)
    return run.predictions.select(
        *KEY_COLUMNS,
        F.lit(len(run.forecaster.features)).alias("features"),
        F.lit(forest.getMaxDepth()).alias("max_depth"),
        F.lit(forest.getMinInstancesPerNode()).alias("min_leaf_rows"),
        "actual",
        "predicted",
    )


def build_tuned_forest(
    spark: SparkSession, settings: str, **overrides: int
) -> RandomForestRegressor:
    """Build the default random forest with the max depth and leaf size saved by ``tune_forest``."""
    best_params = read_json(spark, settings)
    tree_params = {name: best_params[name] for name in ("max_depth", "min_leaf_rows")}
    return random_forest(**(tree_params | overrides))


def rank_feature_importances(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by importance, measured as their share of the reduction in squared error.

    Without ``model_dir``, a new model is trained and saved along with its ranking.
    """
    if model_dir:
        return load_model(spark, model_dir).ranking_table(spark)
    forecaster = fit_forest(tables.split_features(Inputs(spark, data)))
    save_model(
        spark,
        forecaster,
        f"{resolve_output_folder(spark, output_dir, 'ranking')}/{MODEL_DIR}",
    )
    return forecaster.ranking_table(spark)


def score_history_with_saved_model(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every feature row with the saved model and return predictions and residuals."""
    split = tables.split_features(Inputs(spark, data))
    if model_dir:
        forecaster = load_model(spark, model_dir)
    else:
        forecaster = _train_save_load(
            split, resolve_output_folder(spark, output_dir, "history")
        )
    return forecaster.predict(split.rows).select(
        *KEY_COLUMNS,
        split.side.alias("split"),
        F.col(LABEL).alias("actual"),
        "predicted",
        (F.col(LABEL) - F.col("predicted")).alias("residual"),
    )


def fit_forest(
    split: TrainHoldoutSplit, forest: RandomForestRegressor | None = None
) -> Forecaster:
    """Fit the scaler and the random forest on the training set."""
    return TrainingSet(split.train, get_feature_names(split.rows)).fit(
        forest or random_forest()
    )


def train_and_evaluate(
    split: TrainHoldoutSplit, folder: str, forest: RandomForestRegressor | None = None
) -> TrainingRun:
    """Fit on the training set and write the model, holdout predictions and metrics to ``folder``."""
    spark = split.rows.sparkSession
    forecaster, (holdout, _) = run_in_parallel(
        spark,
        [
            lambda: fit_forest(split, forest),
            lambda: add_row_numbers(split.holdout, KEY_COLUMNS),
        ],
    )
    scored = forecaster.predict(holdout).select(
        *KEY_COLUMNS,
        (F.col("position") - 1).alias("sample_index"),
        F.col(LABEL).alias("actual"),
        "predicted",
    )
    predictions, _ = run_in_parallel(
        spark,
        [
            lambda: write_predictions(scored, f"{folder}/{PREDICTIONS_DIR}"),
            lambda: save_model(spark, forecaster, f"{folder}/{MODEL_DIR}"),
        ],
    )
    holdout_metrics = predictions.agg(
        rmse("actual", "predicted").alias("rmse"), r2("actual", "predicted").alias("r2")
    )
    metrics = {"train_rows": split.train_rows, "holdout_rows": split.holdout_rows}
    metrics |= holdout_metrics.first().asDict()
    write_report(spark, f"{folder}/{METRICS_FILE}", metrics)
    return TrainingRun(forecaster, predictions, metrics)


def serving_model(
    inputs: Inputs, model_dir: str | None, folder: str, days: DataFrame | None = None
) -> Forecaster:
    """Load the model from ``model_dir`` if given; otherwise train one and save it in ``folder``.

    Pass ``days`` to reuse readings that are already joined with their case counts.
    """
    if model_dir:
        return load_model(inputs.spark, model_dir)
    panel = (
        tables.panel(inputs)
        if days is None
        else tables.build_panel_from_days(days, inputs)
    )
    return _train_save_load(split_by_order(materialize(build_features(panel))), folder)


def _measured(panel: DataFrame, size: Observation) -> DataFrame:
    """Attach an observation of row, municipality and case counts to avoid parsing the CSV again."""
    first_row_marker = F.when(
        F.row_number().over(series_window()) == 1, F.col("municipality")
    )
    observed = panel.withColumn("_first", first_row_marker).observe(
        size,
        F.count("*").alias("rows"),
        F.count("_first").alias("municipalities"),
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
    )
    return observed.drop("_first")


def _train_save_load(split: TrainHoldoutSplit, folder: str) -> Forecaster:
    spark = split.rows.sparkSession
    save_model(spark, fit_forest(split), f"{folder}/{MODEL_DIR}")
    return load_model(spark, f"{folder}/{MODEL_DIR}")
