"""Test that histogram-based forest training on large tables matches a brute-force split search."""

from dataclasses import replace
from threading import Barrier
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from casetide.columns import LABEL
from casetide.models import histograms, large_forest
from casetide.models.forecaster import TrainingSet, build_gbt_regressor, random_forest
from casetide.models.large_forest import supports_large_forest
from casetide.models.persistence import load_model, save_model
from casetide.plans.evaluation import rolling_origin_backtest
from tests.support import get_query_plan, collect_sorted_rows

FEATURES = ["noise", "signal", "flat"]


def planted(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "string(id div 100) AS municipality",
        "date_add(DATE '2024-01-01', int(id % 100)) AS day",
        "hash(id) / 1e9 AS noise",
        "id % 10 AS signal",
        "5D AS flat",
        f"3 * (id % 10) AS {LABEL}",
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("casetide.models.forecaster._LARGE_FOREST_ROWS", 0)


def test_large_table_training_bypasses_mllib_fit(spark, tmp_path):
    with patch.object(
        RandomForestRegressor, "_fit", side_effect=AssertionError("too slow")
    ):
        fitted = TrainingSet(planted(spark, 250_000), FEATURES).fit(random_forest(3))
    save_model(spark, fitted, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.model.getNumTrees, loaded.model.getMaxDepth()) == (3, 10)
    assert loaded.ranking() == [("signal", 1), ("flat", 0), ("noise", 0)]
    pairs = collect_sorted_rows(loaded.predict(planted(spark, 10)), LABEL, "predicted")
    assert pairs == [(3 * signal, 3 * signal) for signal in range(10)]


def test_forest_is_independent_of_partitioning(spark, as_if_large):
    df = planted(spark, 2000).withColumn(LABEL, F.expr("signal + pmod(hash(noise), 9)"))
    first, second = (
        TrainingSet(train_df, FEATURES).fit(random_forest(2, max_depth=3))
        for train_df in (df, df.repartition(3))
    )
    assert collect_sorted_rows(first.predict(df)) == collect_sorted_rows(
        second.predict(df)
    )
    assert [tree.depth for tree in first.model.trees] == [3, 3]


def test_unsupported_estimators_and_params_fall_back_to_mllib(spark):
    unsupported = [
        build_gbt_regressor(),
        random_forest(max_depth=20),
        random_forest().setBootstrap(False),
    ]
    assert supports_large_forest(random_forest(), 22)
    assert not any(supports_large_forest(estimator, 22) for estimator in unsupported)


@pytest.mark.parametrize("min_leaf_rows", [1, 20])
def test_node_totals_and_splits_match_brute_force(min_leaf_rows):
    rng = np.random.default_rng(1)
    num_rows = 600
    salt = 12345
    hashes = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    bins = rng.integers(8, size=(num_rows, 3), dtype=np.uint8)
    labels = rng.poisson(bins[:, 0] * bins[:, 1]).astype(float)
    blocks = list(
        map(
            histograms.BinnedBlock,
            *(np.split(a, [250]) for a in (hashes, labels, bins)),
        )
    )
    bootstrap_counts = histograms._POISSON_LOOKUP[
        hashes * np.uint64(salt) >> np.uint64(48)
    ]
    assert (
        histograms._POISSON_LOOKUP.mean(),
        histograms._POISSON_LOOKUP.var(),
    ) == pytest.approx((1, 1), abs=1e-3)

    def compute_gain(rows: np.ndarray, feature: int, split_bin: int) -> float:
        left = bins[rows, feature] <= split_bin
        child_labels = [labels[rows[left]], labels[rows[~left]]]
        if min(map(len, child_labels)) < min_leaf_rows:
            return 0
        return labels[rows].var() - sum(y.var() * len(y) for y in child_labels) / len(
            rows
        )

    levels = []
    parent_histograms = None
    node_rows = [np.arange(num_rows).repeat(bootstrap_counts)]
    for _ in range(6):
        histogram = histograms.tally(blocks, levels, salt, 8)
        if levels:
            histogram = histograms.add_sibling_histograms(
                histogram, parent_histograms, levels[-1]
            )
        levels.append(histograms.find_best_splits(histogram, min_leaf_rows))
        parent_histograms = histogram[:, levels[-1]["feature"] != histograms.LEAF]
        child_rows = []
        for node, rows in zip(levels[-1], node_rows, strict=True):
            best_gain = max(
                compute_gain(rows, *candidate) for candidate in np.ndindex(3, 8)
            )
            assert node["total"] == complex(len(rows), labels[rows].sum())
            assert node["gain"] == pytest.approx(best_gain)
            if node["feature"] != histograms.LEAF:
                assert compute_gain(
                    rows, node["feature"], node["bin"]
                ) == pytest.approx(best_gain)
                left = bins[rows, node["feature"]] <= node["bin"]
                child_rows += [rows[left], rows[~left]]
        node_rows = child_rows


def random_rows(num_rows: int, scale: float = 1):
    rng = np.random.default_rng(2)
    bins = rng.integers([64, 64, 64, 12, 7, 1], size=(num_rows, 6)).astype(np.uint8)
    labels = scale * rng.poisson((bins[:, 0] / 40) ** 9 + bins[:, 3] / 9).astype(float)
    return rng.integers(2**64, size=num_rows, dtype=np.uint64), labels, bins


def test_sampled_rows_are_aggregated_once_per_feature_group():
    hashes, labels, bins = random_rows(10_000)
    bootstrap_counts = histograms._POISSON_LOOKUP[hashes >> np.uint64(48)]
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        histogram = histograms.tally(
            [histograms.BinnedBlock(hashes, labels, bins)], [], 1, 64
        )
    assert [len(call.args[0]) for call in bincount_spy.call_args_list] == [
        np.count_nonzero(bootstrap_counts)
    ] * 3
    assert set(histogram.sum(axis=(1, 2))) == {
        complex(bootstrap_counts.sum(), bootstrap_counts @ labels)
    }


@pytest.mark.parametrize("scale", [1, -1, 0.25, 2**30])
def test_joint_histograms_match_row_by_row_aggregation(scale):
    hashes, labels, bins = random_rows(70_001, scale)
    row_stats = histograms._POISSON_LOOKUP[hashes >> np.uint64(48)] * (1 + 1j * labels)
    levels = []
    parent_histograms = None
    node_rows = [np.arange(len(labels))]
    for _ in range(7):
        order = histograms.order_by_path(bins, levels)
        block = histograms.BinnedBlock(hashes[order], labels[order], bins[order])
        histogram = histograms.tally([block], levels, 1, 64)
        if levels:
            histogram = histograms.add_sibling_histograms(
                histogram, parent_histograms, levels[-1]
            )
        levels.append(histograms.find_best_splits(histogram, 300))
        parent_histograms = histogram[:, levels[-1]["feature"] != histograms.LEAF]
        child_rows = []
        for node, rows, actual in zip(
            levels[-1], node_rows, histogram.swapaxes(0, 1), strict=True
        ):
            expected = np.zeros((6, 64), complex)
            np.add.at(expected, (np.arange(6), bins[rows]), row_stats[rows, None])
            assert np.array_equal(actual, expected)
            if node["feature"] != histograms.LEAF:
                left = bins[rows, node["feature"]] <= node["bin"]
                child_rows += [rows[left], rows[~left]]
        node_rows = child_rows


def test_value_on_bin_edge_is_assigned_to_lower_bin():
    values = np.array([-1, 0, 0.5, 254, 300], np.float32)
    assert histograms.bin_numbers(np.arange(255.0), values).tolist() == [
        0,
        0,
        1,
        254,
        255,
    ]


def test_rejects_null_feature_values(spark, as_if_large):
    df = planted(spark, 100).withColumn("noise", F.expr("if(signal > 0, noise, null)"))
    with pytest.raises(Exception, match="must not be null, NaN or infinite"):
        TrainingSet(df, FEATURES).fit(random_forest(1, max_depth=1))


def test_forests_differing_only_in_depth_are_trained_once(spark, as_if_large):
    df = planted(spark, 2000).withColumn(LABEL, F.expr("signal + pmod(hash(noise), 9)"))
    training_set = TrainingSet(df, FEATURES)
    forests = [
        random_forest(2, *params) for params in [(1, 1), (2, 600), (2, 1), (0, 1)]
    ]
    with patch.object(large_forest, "_grow", wraps=large_forest._grow) as grow_spy:
        forecasters = training_set.fit_forests(forests)
    assert grow_spy.call_count == 2
    assert [fitted.model.trees[0].numNodes for fitted in forecasters] == [3, 5, 7, 1]
    for fitted, forest in zip(forecasters[:2], forests):
        assert collect_sorted_rows(fitted.predict(df)) == collect_sorted_rows(
            training_set.fit(forest).predict(df)
        )


def make_noisy_data(spark):
    return planted(spark, 2000).withColumn(
        LABEL, F.expr("signal + pmod(hash(noise), 9)")
    )


def test_vectorized_predictions_match_mllib(spark, as_if_large):
    df = make_noisy_data(spark)
    forests = [random_forest(3, depth) for depth in (0, 3)]
    for fitted in TrainingSet(df, FEATURES).fit_forests(forests):
        assert "ArrowEvalPython" in get_query_plan(fitted.predict(df))
        assert collect_sorted_rows(fitted.predict(df)) == collect_sorted_rows(
            replace(fitted, trees=None).predict(df)
        )


def test_binning_is_reused_across_feature_subsets(spark, as_if_large):
    df = make_noisy_data(spark)
    forest = random_forest(2, 2)
    subsets = [["signal", "noise"], ["noise"]]
    training_set = TrainingSet(df, FEATURES)
    with patch.object(
        large_forest, "_binned", wraps=large_forest._binned
    ) as binning_spy:
        with training_set.sharing_bins():
            forecasters = [training_set.fit(forest, subset) for subset in subsets]
    assert binning_spy.call_count == 1
    for fitted, subset in zip(forecasters, subsets):
        assert collect_sorted_rows(fitted.predict(df)) == collect_sorted_rows(
            training_set.fit(forest, subset).predict(df)
        )


def test_binning_is_reused_across_leaf_sizes(spark, as_if_large):
    forests = [random_forest(1, 1, min_leaf_rows) for min_leaf_rows in (1, 2000)]
    with patch.object(
        large_forest, "_binned", wraps=large_forest._binned
    ) as binning_spy:
        forecasters = TrainingSet(make_noisy_data(spark), FEATURES).fit_forests(forests)
    assert binning_spy.call_count == 1
    assert [fitted.model.totalNumNodes for fitted in forecasters] == [3, 1]


def test_histogram_gbt_matches_mllib_when_binning_is_lossless(spark, request):
    df = make_noisy_data(spark).withColumn("noise", F.round("noise", 1))
    gbt = build_gbt_regressor(3, max_depth=3)
    training_set = TrainingSet(df, FEATURES)

    def fit_and_predict(dataset: TrainingSet) -> list[float]:
        scored_df = dataset.fit(gbt).predict(df)
        return [
            row[-1]
            for row in collect_sorted_rows(
                scored_df, "municipality", "day", "predicted"
            )
        ]

    expected = fit_and_predict(training_set)
    request.getfixturevalue("as_if_large")
    with patch.object(GBTRegressor, "_fit", side_effect=AssertionError("too slow")):
        actual = fit_and_predict(training_set)
        assert actual == fit_and_predict(TrainingSet(df.repartition(3), FEATURES))
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("scale", [1, -0.25])
def test_batched_root_histograms_match_per_tree_histograms(scale):
    hashes, labels, bins = random_rows(70_001, scale)
    # Give these rows the maximum bootstrap count in the first tree.
    hashes[:40_000], labels[:40_000] = 2**64 - 1, 0
    block = histograms.BinnedBlock(hashes, labels, bins)
    salts = [1, 2**62 + 1, 2**63 + 5, 77]
    expected = [histograms.tally([block], [], salt, 64) for salt in salts]
    assert np.array_equal(block.roots(salts, 64), expected)


def test_large_backtest_avoids_row_by_row_scoring(spark, tiny_data, as_if_large):
    with patch.object(
        RandomForestRegressionModel, "transform", side_effect=AssertionError("slow")
    ):
        backtest_df = rolling_origin_backtest(
            spark, tiny_data, forest=random_forest(1, max_depth=1)
        )
    assert set(collect_sorted_rows(backtest_df, "fold")) == {(1,), (2,), (3,)}


def test_large_folds_train_concurrently_with_small_heap(spark, tiny_data, as_if_large):
    barrier = Barrier(3, timeout=60)
    original_grow = large_forest._grow

    def grow_after_barrier(*args):
        barrier.wait()
        return original_grow(*args)

    with (
        patch("casetide.models.forecaster._heap_mb", return_value=750),
        patch.object(large_forest, "_grow", grow_after_barrier),
    ):
        backtest_df = rolling_origin_backtest(
            spark, tiny_data, forest=random_forest(1, max_depth=1)
        )
    assert set(collect_sorted_rows(backtest_df, "fold")) == {(1,), (2,), (3,)}


@pytest.mark.parametrize("scale", [1, -0.25])
def test_slowly_changing_features_are_aggregated_once_per_run_of_rows(scale):
    hashes, labels, bins = random_rows(10_000, scale)
    bins[:, :2] = bins[::100, :2].repeat(100, axis=0)
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        histogram = histograms.tally(
            [histograms.BinnedBlock(hashes, labels, bins)], [], 1, 64
        )
    assert min(len(call.args[0]) for call in bincount_spy.call_args_list) <= 100
    row_stats = histograms._POISSON_LOOKUP[hashes >> np.uint64(48)] * (1 + 1j * labels)
    expected = np.zeros((6, 64), complex)
    np.add.at(expected, (np.arange(6), bins), row_stats[:, None])
    assert np.array_equal(histogram[:, 0], expected)
