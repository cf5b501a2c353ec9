"""Test models against holdout accuracy and reference numerical solutions."""

import json
import math

import numpy as np
import pytest

from casetide.columns import LABEL
from casetide.models.clustering import cluster_curves
from casetide.models.linear import fit_poisson
from casetide.plans import evaluation, simple_models
from casetide.plans.surveillance import cluster_seasonal_curves
from casetide.runtime import create_small_dataframe
from tests.support import as_pandas, expected, collect_sorted_rows

ON_BOTH_DATASETS = pytest.mark.parametrize(
    "data", ["awkward_data", "sample_data"], indirect=True
)


@pytest.fixture
def data(request) -> str:
    return request.getfixturevalue(request.param)


def standardize(df, train_df):
    return (df - train_df.mean()) / train_df.std(ddof=0).where(
        train_df.min() < train_df.max(), 1
    )


def fit_reference_ridge(x, y, penalty):
    """Return the ridge intercept and weights, using least squares augmented with penalty rows."""
    num_features = x.shape[1]
    design = np.vstack(
        [np.c_[np.ones(len(x)), x], math.sqrt(penalty) * np.eye(num_features + 1)[1:]]
    )
    intercept, *weights = np.linalg.lstsq(design, np.r_[y, np.zeros(num_features)])[0]
    return intercept, np.array(weights)


def test_backtest_skips_folds_without_training_rows(
    spark, awkward_data, empty_data, few_trees
):
    result_df = evaluation.rolling_origin_backtest(
        spark, awkward_data, fold_days=50, forest=few_trees
    )
    assert collect_sorted_rows(result_df.select("fold").distinct()) == [(3,)]
    assert evaluation.rolling_origin_backtest(spark, empty_data).isEmpty()


def test_poisson_regression_handles_constant_labels(spark, empty_data):
    def fit(label: int):
        return fit_poisson(
            spark.range(9).selectExpr("id", f"{label} AS {LABEL}"), ["id"], 0.005
        )

    assert fit(0) is None
    assert (fit(3).intercept, fit(3).coefficients) == (math.log(3), {"id": 0})
    assert simple_models.poisson_case_regression(spark, empty_data).isEmpty()


def test_seasonal_clusters_converge_and_reduce_inertia(spark, sample_data):
    actual = as_pandas(cluster_seasonal_curves(spark, sample_data))
    actual = actual.set_index("municipality").sort_index()
    profile = expected("seasonal_case_profile", sample_data).to_pandas()
    curves = profile.pivot(
        index="municipality", columns="mes", values="seasonal_index"
    ).dropna()
    peaks = profile.query("is_peak").set_index("municipality")["mes"]
    assert dict(actual["peak_mes"]) == dict(peaks[curves.index])

    centroids = curves.groupby(actual["cluster"]).mean().to_numpy()
    min_distances = np.linalg.norm(curves.to_numpy()[:, None] - centroids, axis=2).min(
        axis=1
    )
    assigned_distances = np.linalg.norm(
        curves - centroids[actual["cluster"] - 1], axis=1
    )
    assert (
        list(actual["distance"])
        == pytest.approx(list(assigned_distances))
        == list(min_distances)
    )
    assert list(actual["cluster"].unique()) == [1, 2, 3, 4]
    assert list(actual["cluster_size"]) == list(
        actual.groupby("cluster").transform("size")
    )
    assert (assigned_distances**2).sum() < 0.8 * (
        (curves - curves.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([], []),
        ([1, 1], [1, 1]),
        ([5, 1, 5], [1, 2, 1]),
        ([0] * 99 + [1, 2, 3], [1] * 99 + [2, 3, 4]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_curves(spark, levels, clusters):
    rows = [(f"{i:03d}", [float(level), 1.0]) for i, level in enumerate(levels)]
    result_df = cluster_curves(
        create_small_dataframe(spark, rows, "municipality string, curve array<double>"),
        4,
    )
    assert [
        row[1] for row in collect_sorted_rows(result_df, "municipality", "cluster")
    ] == clusters
