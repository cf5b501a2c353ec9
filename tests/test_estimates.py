"""Test that approximate reports stay within their documented error bounds."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from casetide.plans import reporting
from casetide.plans.profiling import approx_feature_quantiles
from tests.support import as_pandas, expected, collect_sorted_rows, write_tables

PERIODS = {
    "week": lambda day: day - timedelta(day.weekday()),
    "month": lambda day: day.replace(day=1),
    "year": lambda day: day.replace(month=1, day=1),
}


def make_high_cardinality_rows() -> list[dict]:
    """Generate one week with more municipalities and cases than any sketch can track exactly."""
    rng = np.random.default_rng(8)
    codes = np.r_[rng.zipf(1.5, 30_000), rng.integers(10**5, 10**6, 30_000)]
    return [
        {
            "notification_no": i,
            "dt_notific": f"2024010{i % 7 + 1}",
            "id_municip": str(code),
            "unit_id": i // 2,
            "file_name": "cases.csv",
            "received_at": datetime(2024, 1, 4) + timedelta(hours=rng.exponential(100)),
        }
        for i, code in enumerate(rng.permutation(codes))
    ]


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("crowded"), notifications=make_high_cardinality_rows()
    )


@pytest.fixture(params=["awkward_data", "crowded_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def is_percentile(estimate: float, values, quantile: float, rank_error: float) -> bool:
    values = np.asarray(values, dtype=float)
    count_lt = (values < estimate - 1e-7).sum()
    count_le = (values <= estimate + 1e-7).sum()
    min_rank = (quantile - rank_error) * len(values) - 1
    max_rank = (quantile + rank_error) * len(values) + 1
    return count_lt < count_le and count_lt <= max_rank and count_le >= min_rank


def test_coverage_is_within_five_percent(spark, data):
    actual = as_pandas(reporting.approx_reporting_coverage(spark, data))
    notifications = expected("dated_notifications", data).to_pandas()
    for period, truncate_date in PERIODS.items():
        groups = notifications.groupby(notifications["day"].map(truncate_date))
        exact = (
            groups[["municipality", "unit_id", "notification_no"]].nunique().to_numpy()
        )
        estimates = (
            actual[actual["period"] == period].set_index("period_start").sort_index()
        )
        assert dict(estimates["notifications"]) == dict(groups.size())
        counts = estimates[["municipalities", "units", "distinct_cases"]].to_numpy()
        assert (abs(counts - exact) <= 0.05 * exact).all()


def test_duplicate_rows_do_not_change_coverage_estimates(spark, crowded_data, tmp_path):
    duplicated_data = write_tables(
        tmp_path,
        notifications=make_high_cardinality_rows()[::-1]
        + make_high_cardinality_rows()[::3],
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            reporting.approx_reporting_coverage(spark, data).drop("notifications")
        )
        for data in (crowded_data, duplicated_data)
    )
    assert baseline == with_duplicates


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data):
    actual = as_pandas(reporting.approx_reporting_delays(spark, data))
    delays = {}
    for row in expected("dated_notifications", data).to_pylist():
        if row["municipality"] is not None and row["delay"] >= 0:
            delay = row["received_at"] - datetime.combine(
                row["day"], datetime.min.time()
            )
            delays.setdefault(row["municipality"], []).append(
                delay / timedelta(hours=1)
            )

    assert sorted(actual["municipality"]) == sorted(delays)
    for code, count, *estimates in actual.itertuples(index=False):
        assert count == len(delays[code]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert is_percentile(estimate, delays[code], quantile, 0.005)


def test_heavy_hitters_include_frequent_and_exclude_rare_municipalities(spark, data):
    actual = as_pandas(reporting.approx_heavy_municipalities(spark, data))
    notifications = (
        expected("dated_notifications", data).to_pandas().dropna(subset="municipality")
    )
    for month, cases in notifications.groupby(
        notifications["day"].map(PERIODS["month"])
    ):
        exact = cases["municipality"].value_counts()
        reported = actual[actual["month"] == month].set_index("municipality")
        required, allowed = (
            set(exact.index[exact >= s * len(cases)]) for s in (0.01, 0.005)
        )
        assert required <= set(reported.index) <= allowed
        assert set(reported["month_cases"]) == {len(cases)}
        assert max(
            abs(reported["estimated_cases"] - exact[reported.index])
        ) <= 0.005 * len(cases)


@pytest.mark.parametrize(
    "job",
    [
        approx_feature_quantiles,
        reporting.approx_heavy_municipalities,
        reporting.approx_reporting_coverage,
        reporting.approx_reporting_delays,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
