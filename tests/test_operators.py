"""Test DataFrame transforms against hand-computed values and pandas reference results."""

import math
from datetime import date, timedelta
from random import Random

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from casetide.columns import LABEL, LAG_FEATURES
from casetide.operators import cleaning
from casetide.operators.joins import null_safe_join, get_latest_per_key
from casetide.operators.ordering import (
    add_row_numbers,
    split_by_order,
    rank_correlation,
    add_running_total,
)
from casetide.operators.panel import build_features
from casetide.operators.scaling import Scaler
from casetide.operators.weather import compute_filled_means
from casetide.runtime import create_small_dataframe
from tests.support import as_pandas, collect_sorted_rows, spearman


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


RUNS = st.lists(
    st.tuples(st.none() | st.integers(-50, 50), st.integers(1, 13)), min_size=1
)


@given(series=st.lists(RUNS, min_size=2, max_size=8))
@example(
    series=[[(1, 1)], [(None, 3)], [(None, 12), (4, 1), (None, 13), (6, 1), (None, 13)]]
)
def test_filled_means_match_pandas_for_each_series(spark, series):
    values = {
        str(key): [v for v, n in runs for _ in range(n)]
        for key, runs in enumerate(series)
    }
    rows = [
        (key, day(3 * i), v) for key, rain in values.items() for i, v in enumerate(rain)
    ]
    Random(1).shuffle(rows)
    readings_df = create_small_dataframe(
        spark, rows, "municipality string, day date, rain double"
    )
    for key, group in (
        as_pandas(compute_filled_means(readings_df))
        .sort_values("day")
        .groupby("municipality")
    ):
        for size in (7, 10):
            rain_series = pd.Series(values[key], dtype=float)
            windows = [
                rain_series[max(0, i - size) : i] for i in range(len(rain_series))
            ]
            expected_means = (
                pd.Series([window.mean() for window in windows]).bfill().ffill()
            )
            actual_means = list(group[f"rain_media_movel_{size}d"])
            assert actual_means == pytest.approx(list(expected_means), nan_ok=True)


def test_lags_and_label_are_computed_per_municipality(spark):
    rows = [("a", day(i), 10 + i) for i in range(10)] + [
        ("b", day(i), 99) for i in range(8)
    ]
    panel_df = create_small_dataframe(
        spark, rows, "municipality string, day date, cases bigint"
    )
    assert collect_sorted_rows(
        build_features(panel_df), "municipality", *LAG_FEATURES, LABEL
    ) == [
        ("a", 15, 13, 10, 18),
        ("a", 16, 14, 11, 19),
    ]


def test_non_finite_values_become_null_and_then_zero(spark):
    df = create_small_dataframe(
        spark, zip([math.inf, -math.inf, math.nan, None, 2.5]), "x double"
    )
    assert collect_sorted_rows(cleaning.nullify_non_finite(df)) == [(None,)] * 4 + [
        (2.5,)
    ]
    assert collect_sorted_rows(cleaning.fill_missing(df)) == [(0.0,)] * 4 + [(2.5,)]


@pytest.mark.parametrize("titles", [("a.b", "AB"), ("(%)", "fine")])
def test_rejects_empty_or_duplicate_normalized_column_names(spark, titles):
    with pytest.raises(ValueError, match="clean to nothing or to the same name"):
        cleaning.normalize_column_names(spark.sql("SELECT 1, 2").toDF(*titles))


def test_null_keys_match_and_sort_lowest(spark):
    df = create_small_dataframe(
        spark, [(None, None), (None, 1), ("a", 2), ("a", 3)], "key string, n int"
    )
    latest_df = get_latest_per_key(df, ["key"], ["n"])
    assert collect_sorted_rows(latest_df) == [(None, 1), ("a", 3)]
    assert null_safe_join(df, latest_df, ["key"], "left_anti").isEmpty()


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    keys = Random(2).sample(range(10**6), 500)
    numbered_df, row_count = add_row_numbers(
        create_small_dataframe(spark, zip(keys), "key int"), ["key"]
    )
    assert row_count == 500
    assert collect_sorted_rows(numbered_df, "position", "key") == list(
        enumerate(sorted(keys), start=1)
    )


@pytest.mark.parametrize(
    ("total", "train"), [(0, 0), (1, 0), (10, 8), (11, 8), (15, 12), (277, 221)]
)
def test_split_holds_out_last_20_percent(spark, many_ranges, total, train):
    rows = sorted((str(i % 3), day(i)) for i in range(total))
    split = split_by_order(
        create_small_dataframe(spark, rows[::-1], "municipality string, day date")
    )
    assert (split.train_rows, split.holdout_rows) == (train, total - train)
    assert (collect_sorted_rows(split.train), collect_sorted_rows(split.holdout)) == (
        rows[:train],
        rows[train:],
    )


def test_running_total_handles_skewed_key_across_range_partitions(spark, many_ranges):
    rng = Random(3)
    keys = rng.choices(["hot", "a", None], weights=[8, 1, 1], k=600)
    rows = [(key, i, rng.randrange(9)) for i, key in enumerate(keys)]
    df = create_small_dataframe(spark, rows, "key string, at int, n bigint")
    actual_pdf = as_pandas(add_running_total(df, ["key"], ["at"], "n")).sort_values(
        "at"
    )
    by_key = actual_pdf.groupby("key", dropna=False)["n"]
    assert len(actual_pdf) == 600
    assert list(actual_pdf["running"]) == list(by_key.cumsum())
    assert list(actual_pdf["total"]) == list(by_key.transform("sum"))


def test_rank_correlation_averages_ties(spark, many_ranges):
    rng = Random(4)
    rows = [
        ("tied", x, x // 3 + rng.randrange(4)) for x in rng.choices(range(30), k=300)
    ]
    df = create_small_dataframe(
        spark, [*rows, ("flat", 1, 5), ("flat", 2, 5)], "g string, a int, b int"
    )
    pdf = pd.DataFrame(rows)
    assert dict(rank_correlation(df, "g", "a", "b").collect()) == {
        "tied": pytest.approx(spearman(pdf[1], pdf[2])),
        "flat": None,
    }


def test_scaler_uses_population_stddev_and_leaves_constants_unscaled(spark):
    train_df = create_small_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "x bigint, flat double"
    )
    holdout_df = create_small_dataframe(
        spark, [(1, 0.1), (5, 2.1)], "x bigint, flat double"
    )
    scaler = Scaler.fit(train_df, ["x", "flat"])
    first, second = collect_sorted_rows(scaler.transform(holdout_df))
    assert first == (pytest.approx(-1.224745), 0.0)
    assert second == pytest.approx((3.674235, 2))
    assert Scaler.from_json(scaler.to_json()) == scaler
