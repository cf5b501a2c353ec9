"""Test against results computed by hand, independently of the jobs and their SQL statements.

Municipality A has d cases and d mm of rain on each day d from 1 to 13, with a three-day reporting
delay. Municipality B has valid readings on days 1 and 4 only, and 12 cases on day 2, split across
two files.
"""

from datetime import datetime
from math import sqrt

import pytest
from pytest import approx
from casetide.plans.reporting import nowcast_recent_counts
from casetide.plans.requests import validate_requests
from tests.support import (
    WEATHER_HEADER,
    make_delivered_file,
    collect_sorted_rows,
    write_tables,
)
from tests.worked import cases, day_of_2024, reading, make_request

A, B = "100001", "200002"
IN_A = f"municipality = '{A}'"
IN_B = f"municipality = '{B}'"
RAIN_7 = "rain_mm_media_movel_7d"
RAIN_10 = "rain_mm_media_movel_10d"


@pytest.fixture(scope="module")
def two_towns(tmp_path_factory) -> str:
    notification_csv = f"ID_MUNICIP,DT_NOTIFIC\n{B},20240102\n{B},20240104\n{B},soon\n"
    return write_tables(
        tmp_path_factory.mktemp("two_towns"),
        notifications=[
            *(
                case
                for day in range(1, 14)
                for case in cases(A, day_of_2024(day), day, delay=3)
            ),
            *cases(B, day_of_2024(2), 10, notification_no=1),
            *cases(f"{B}.0", day_of_2024(2), 2, notification_no=2, file_name="b.csv"),
            *cases(None, day_of_2024(1), notification_no=3),
            *cases(A, day_of_2024(1), dt_notific="20240230"),
        ],
        weather_readings=[
            *(reading(A, day, rain_mm=day) for day in range(1, 14)),
            reading(B, 1, rain_mm="1,5"),
            reading(B, 2, rain_mm="wet"),
            reading(B, 4, rain_mm=99) | {"line_no": 1},
            reading(B, 4, rain_mm=2.5),
        ],
        municipal_indicators=[
            {
                "codigo_ibge": 1000011,
                "uf": "AA",
                "population": 1000,
                "income": "$ 1.234,56",
            },
            {"codigo_ibge": 2000027, "population": 100, "income": "about 5"},
        ],
        notification_files=[make_delivered_file("late.csv", notification_csv)],
        weather_files=[
            make_delivered_file(
                f"{B}.csv", "Rain (mm);Data Medicao\n3;2024-01-01\n5;2024-01-02"
            )
        ],
        forecast_requests=[make_request(1)],
    )


def test_reject_reason_is_first_failed_validation_rule(spark, tmp_path):
    csv_without_wind = make_request(0)["csv_text"].replace("Wind", "Sun")
    violations_last_to_first = [
        (None, {}),
        ("missing_measure", {"csv_text": csv_without_wind}),
        ("short_history", {"csv_text": csv_without_wind.rpartition("\n")[0]}),
        ("invalid_count_d7", {"cases_d7": "-1"}),
        ("missing_count_d2", {"cases_d2": ""}),
        ("invalid_count_d1", {"cases_d1": " "}),
        ("malformed_history", {"csv_text": f"{WEATHER_HEADER}\nyesterday;1;1;1;1"}),
        ("missing_history", {"csv_name": ""}),
        ("invalid_code", {"ibge_code": "1.5"}),
        ("missing_code", {"ibge_code": None}),
    ]
    requests, overrides = [], {}
    for request_id, (_, invalid_fields) in enumerate(violations_last_to_first):
        overrides |= invalid_fields
        requests.append(make_request(request_id, **overrides))
    validated_df = validate_requests(
        spark, write_tables(tmp_path, forecast_requests=requests)
    )
    expected_rows = [
        (request_id, reason)
        for request_id, (reason, _) in enumerate(violations_last_to_first)
    ]
    assert (
        collect_sorted_rows(validated_df, "request_id", "reject_reason")
        == expected_rows
    )


def test_nowcast_scales_recent_counts_by_reporting_completeness(spark, tmp_path):
    mature_cases = (
        cases(None, day_of_2024(1))
        + cases(A, day_of_2024(1), 3, delay=5)
        + cases(A, day_of_2024(1), 9, delay=29)
    )
    recent_cases = cases(A, day_of_2024(55), 3) + cases(
        B, day_of_2024(59), 2, received_at=datetime(2024, 2, 29)
    )
    nowcast_df = nowcast_recent_counts(
        spark, write_tables(tmp_path, notifications=mature_cases + recent_cases)
    )
    assert collect_sorted_rows(nowcast_df) == [
        (A, day_of_2024(55), 5, 3, 1, 3),
        (B, day_of_2024(59), 1, 2, 0.25, 8),
    ]
