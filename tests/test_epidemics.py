"""Test the endemic channel and outbreak alert evaluation against hand-calculated examples."""

import re
from datetime import date, timedelta

import pytest

from casetide.plans.epidemics import endemic_channel, evaluate_outbreak_alerts
from tests.support import get_query_plan, collect_sorted_rows, write_tables
from tests.worked import cases


def iso_week_start(year: int, week: int) -> date:
    return date.fromisocalendar(year, week, 1)


def test_classifies_weeks_against_prior_reporting_years(spark, tmp_path):
    # 2014 is outside the lookback window and 2017 has no notifications, so 2020 has four
    # reference years. 2015 has 53 ISO weeks.
    historical_counts = {(2014, 52): 99, (2015, 52): 1, (2015, 53): 20, (2016, 52): 2}
    historical_counts |= {(2018, 52): 4, (2019, 1): 8}
    current_counts = {(2020, 1): 3, (2020, 52): 2, (2020, 53): 1}
    history, notifications = (
        [
            case
            for week, count in weeks.items()
            for case in cases("1", iso_week_start(*week), count)
        ]
        for weeks in (historical_counts, current_counts)
    )
    notifications += cases(None, iso_week_start(2020, 1)) + cases(
        "1", iso_week_start(2021, 9), delay=-100
    )
    data = write_tables(
        tmp_path, notification_history=history, notifications=notifications
    )

    weeks = {
        row[1]: row[2:] for row in collect_sorted_rows(endemic_channel(spark, data))
    }

    assert list(weeks) == [
        iso_week_start(2018, 1) + timedelta(weeks=n) for n in range(52 + 52 + 53)
    ]
    assert weeks[iso_week_start(2018, 52)] == (4, 3, 1.5, 2, 50.5, "alert")
    assert weeks[iso_week_start(2020, 1)] == (3, 4, 0, 0, 2, "epidemic")
    assert weeks[iso_week_start(2020, 2)] == (0, 4, 0, 0, 0, "safe")
    assert weeks[iso_week_start(2020, 52)] == (2, 4, 0.75, 1.5, 2.5, "alert")
    assert weeks[iso_week_start(2020, 53)] == (1, 4, 1.5, 3, 8, "low")


def test_classifies_alerts_as_early_late_or_missed(spark, tmp_path):
    start = iso_week_start(2023, 51)
    counts_by_offset = {
        "early": {-34: 10, 0: 1, 7: 2, 14: 2},
        "late": {0: 1, 7: 1, 20: 10},
        "missed": {-35: 10, 0: 1, 7: 1, 14: 1, 28: 50},
        "too short": {0: 10, 7: 10, 21: 10},
    }
    notifications = [
        case
        for municipality, counts in counts_by_offset.items()
        for offset, count in counts.items()
        for case in cases(municipality, start + timedelta(offset), count)
    ]
    years = (2020, 2021, 2022)
    history = [
        cases(municipality, iso_week_start(year, 20))[0]
        for municipality in counts_by_offset
        for year in years
    ]
    data = write_tables(
        tmp_path, notification_history=history, notifications=notifications
    )
    end = start + timedelta(20)
    assert collect_sorted_rows(evaluate_outbreak_alerts(spark, data)) == [
        (
            "early",
            start,
            end,
            5,
            5,
            start + timedelta(7),
            start - timedelta(28),
            28,
            "early",
        ),
        ("late", start, end, 12, 12, start + timedelta(14), end, -20, "late"),
        ("missed", start, end, 3, 3, start, None, None, "missed"),
    ]


@pytest.mark.parametrize("job", [endemic_channel, evaluate_outbreak_alerts])
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


@pytest.mark.parametrize("count", [24, 48])
def test_shuffle_partitions_scale_with_notification_count(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr("casetide.plans.epidemics._NOTIFICATIONS_PER_TASK", 2)
    rows = cases("1", iso_week_start(2020, 1), count)
    data = write_tables(tmp_path, notification_history=rows, notifications=rows)
    plan = get_query_plan(endemic_channel(spark, data))
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == [str(count)] * 2
    )
