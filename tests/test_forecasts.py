"""Test forecasts for requests and stored time series."""

from datetime import timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from casetide.columns import KEY_COLUMNS, LABEL, LAG_FEATURES
from casetide.models.explanation import compute_group_shapley_values
from casetide.models.forecaster import TrainingSet, random_forest
from casetide.models.persistence import IncompleteModelError, load_model
from casetide.plans.requests import (
    MEASURE_SETS,
    build_scoring_features,
    forecast_with_chosen_measures,
    monitor_request_accuracy,
    score_requests,
    validate_requests,
)
from casetide.streaming.requests import stream_score_requests
from tests.support import (
    as_pandas,
    assert_frames_equal,
    expected,
    root_mean_square,
    collect_sorted_rows,
    spearman,
)


@pytest.mark.parametrize("tables", ["awkward_data", "sample_data"])
def test_scores_valid_requests_and_rejects_invalid_ones(
    spark, request, model_dir, tables
):
    data = request.getfixturevalue(tables)
    responses = score_requests(spark, data, model_dir=model_dir)
    features_df = spark.createDataFrame(expected("build_scoring_features", data))
    reference = load_model(spark, model_dir).predict(features_df, "prediction")
    output_columns = ["forecast_day", "prediction", "attributes_found"]

    assert_frames_equal(
        responses.drop(*output_columns), expected("validate_requests", data)
    )
    actual = as_pandas(responses).set_index("request_id").sort_index()
    reference = as_pandas(reference).set_index("request_id").sort_index()
    assert actual.drop(reference.index)[output_columns].isna().all(axis=None)
    actual = actual.loc[reference.index]
    assert list(actual["forecast_day"]) == list(reference["anchor_day"] + timedelta(1))
    assert list(actual["attributes_found"]) == list(reference["attributes_found"])
    assert list(actual["prediction"]) == list(reference["prediction"])


def test_predictions_correlate_with_submitted_case_counts(
    spark, sample_data, model_dir
):
    responses = as_pandas(score_requests(spark, sample_data, model_dir=model_dir))
    scored = responses.merge(
        expected("build_scoring_features", sample_data).to_pandas()
    )
    assert spearman(scored["prediction"], scored[list(LAG_FEATURES)].sum(axis=1)) > 0.5


@pytest.mark.parametrize("job", [score_requests, stream_score_requests])
def test_scoring_raises_when_model_is_missing(spark, awkward_data, tmp_path, job):
    with pytest.raises(IncompleteModelError, match="forest, scaler, feature names"):
        job(spark, awkward_data, model_dir=str(tmp_path))


def test_monthly_accuracy_matches_scored_requests(spark, awkward_data, model_dir):
    counts = expected("daily_case_counts", awkward_data).to_pandas()
    submitted_counts = (
        expected("typed_counts", awkward_data).to_pandas().query("days_back == 1")
    )
    last_day = (
        pd.read_parquet(f"{awkward_data}/notifications.parquet")["received_at"]
        .max()
        .date()
    )
    evaluated = (
        as_pandas(score_requests(spark, awkward_data, model_dir=model_dir))
        .dropna(subset="prediction")
        .rename(columns={"forecast_day": "day"})
        .merge(counts, how="left")
        .merge(submitted_counts)
        .fillna({"cases": 0})
    )
    evaluated = evaluated[evaluated["day"] <= last_day]

    actual = collect_sorted_rows(
        monitor_request_accuracy(spark, awkward_data, model_dir=model_dir)
    )

    months = evaluated.groupby([day.replace(day=1) for day in evaluated["day"]])
    for row, (month, group) in zip(actual, months, strict=True):
        baseline_rmse, model_rmse = (
            root_mean_square(group["cases"] - group[name])
            for name in ("typed_cases", "prediction")
        )
        assert row[:3] == (month, len(group), group["cases"].sum())
        assert row[3:] == pytest.approx(
            (baseline_rmse, group["prediction"].sum(), model_rmse)
        )


def test_each_measure_set_uses_its_own_model_and_validation_rules(
    spark, sample_data, few_trees
):
    responses = forecast_with_chosen_measures(spark, sample_data, forest=few_trees)
    for name, num_features in (("no_wind", 20), ("sunshine", 24)):
        subset_df = responses.where(responses.measure_set == name)
        measures = MEASURE_SETS[name]
        validation_df = validate_requests(spark, sample_data, measures)
        assert_frames_equal(subset_df.select(validation_df.columns), validation_df)
        features_df = build_scoring_features(spark, sample_data, measures)
        means = collect_sorted_rows(
            features_df, "request_id", f"{measures[-1]}_media_movel_7d"
        )
        scored_df = subset_df.dropna(subset="prediction")
        actual = collect_sorted_rows(
            scored_df, "request_id", "last_measure_mean", "features"
        )
        assert actual and actual == [(*row, num_features) for row in means]


def test_shapley_values_equal_mean_marginal_contributions_over_permutations(spark):
    df = spark.range(600).selectExpr(
        "id AS municipality", "0 AS day", "id % 5 AS a", "id % 3 AS b", "id % 7 AS c"
    )
    df = df.selectExpr("*", f"a * b + c AS {LABEL}")
    forecaster = TrainingSet(df, ["a", "b", "c"]).fit(random_forest(3, min_leaf_rows=1))
    instance = {"a": 4.0, "b": 2.0, "c": 0.0}
    means = {name: moments.mean for name, moments in forecaster.scaler.moments.items()}
    steps = [
        {"order": "".join(order), "step": step}
        | means
        | {name: instance[name] for name in order[:step]}
        for order in permutations(instance)
        for step in range(4)
    ]
    predictions = as_pandas(forecaster.predict(spark.createDataFrame(steps))).set_index(
        ["order", "step"]
    )
    contributions = (
        predictions["predicted"].sort_index().groupby("order").diff().dropna()
    )
    expected_values = contributions.groupby(
        [order[step - 1] for order, step in contributions.index]
    ).mean()

    groups = {name: [name] for name in instance}
    actual = compute_group_shapley_values(
        forecaster, df.where("municipality = 14"), KEY_COLUMNS, groups
    ).first()
    assert [actual[name] for name in instance] == pytest.approx(list(expected_values))
