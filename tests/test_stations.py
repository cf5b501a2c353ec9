"""Test sensor fault detection, regional imputation and folder sync with hand-computed examples."""

import re

import pytest
from casetide.plans.stations import (
    forecast_without_station,
    impute_regional_weather,
    means_without_sensor_faults,
    sync_weather_folder,
    weather_sensor_faults,
)
from tests.support import get_query_plan, collect_sorted_rows, write_tables
from tests.worked import cases, day_of_2024, reading


def test_stuck_value_runs_span_gaps_number_formats_and_tables(spark, tmp_path):
    temps_by_day = {
        1: "20",
        2: "20,0",
        3: None,
        4: "2e1",
        5: "20",
        6: "20",
        7: "20",
        20: "20",
        21: "50",
    }
    history = [
        reading(
            "1",
            day,
            rain_mm=0,
            temp_c=temps_by_day.get(day),
            wind_ms=3 if day < 8 else None,
        )
        for day in range(1, 25)
    ]
    archive = [
        reading("1", 7, temp_c=20, wind_ms=4),
        reading("1", 23, humidity_pct="100,1"),
    ]
    data_dir = write_tables(tmp_path, weather_history=history, weather_readings=archive)
    assert collect_sorted_rows(weather_sensor_faults(spark, data_dir)) == [
        (
            "1",
            "humidity_pct",
            day_of_2024(23),
            day_of_2024(23),
            "implausible",
            100.1,
            1,
            1,
        ),
        (
            "1",
            "temp_c",
            day_of_2024(1),
            day_of_2024(20),
            "stuck",
            20,
            7,
            len([*range(2, 18), *range(21, 25)]),
        ),
    ]


def test_means_exclude_faulty_values_but_keep_zero_rainfall_runs(spark, tmp_path):
    temperatures = [10, "-9999", 20, 30, 30, 30, 24]
    readings = [
        reading("1", day, temp_c=value, rain_mm=0)
        for day, value in enumerate(temperatures, 1)
    ]
    data_dir = write_tables(
        tmp_path, weather_history=readings[:4], weather_readings=readings[4:]
    )
    means_df = means_without_sensor_faults(spark, data_dir, stuck_after=3)
    assert collect_sorted_rows(
        means_df, "day", "temp_c_media_movel_7d", "rain_mm_media_movel_7d", "blanked"
    ) == [
        (day_of_2024(1), 10, 0, 0),
        (day_of_2024(2), 10, 0, 1),
        (day_of_2024(3), 10, 0, 0),
        (day_of_2024(4), 15, 0, 1),
        (day_of_2024(5), 15, 0, 1),
        (day_of_2024(6), 15, 0, 1),
        (day_of_2024(7), 15, 0, 0),
    ]


def test_forecast_beats_baseline_for_municipalities_without_station(
    spark, sample_data, few_trees
):
    metrics_pdf = forecast_without_station(spark, sample_data, few_trees).toPandas()
    assert metrics_pdf["municipality"].is_unique
    assert metrics_pdf["has_station"].any()
    no_station_pdf = metrics_pdf[~metrics_pdf["has_station"]]
    assert (no_station_pdf["rmse"] < no_station_pdf["baseline_rmse"]).mean() > 0.75


def test_missing_weather_is_imputed_with_state_median(spark, tmp_path):
    states = {1: "AA", 2: "AA", 3: "AA", 4: "BB", 5: None}
    data_dir = write_tables(
        tmp_path,
        municipal_indicators=[
            {"codigo_ibge": 10 * code, "uf": uf} for code, uf in states.items()
        ],
        weather_readings=[
            reading("1", 1, rain_mm=1, temp_c=20),
            reading("2", 1, rain_mm=4),
            reading("5", 1, rain_mm=99),
            reading("6", 2, rain_mm=99),
        ],
        notifications=cases("3", day_of_2024(1), 2) + cases("4", day_of_2024(1)),
    )
    assert collect_sorted_rows(impute_regional_weather(spark, data_dir)) == [
        ("1", day_of_2024(1), "AA", 2, True, 1, 20, None, None, 0, 0),
        ("2", day_of_2024(1), "AA", 2, True, 4, 20, None, None, 1, 0),
        ("3", day_of_2024(1), "AA", 2, False, 2.5, 20, None, None, 2, 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        weather_sensor_faults,
        means_without_sensor_faults,
        impute_regional_weather,
        sync_weather_folder,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


@pytest.mark.parametrize("job", [weather_sensor_faults, means_without_sensor_faults])
@pytest.mark.parametrize("days", [48, 96])
def test_partition_count_scales_with_number_of_readings(
    spark, tmp_path, monkeypatch, job, days
):
    monkeypatch.setattr("casetide.plans.stations._DAYS_PER_TASK", 2)
    readings = [reading("1", day, temp_c=20) for day in range(1, days + 1)]
    data_dir = write_tables(
        tmp_path, weather_history=readings[:24], weather_readings=readings[24:]
    )
    assert re.search(
        rf"\(municipality#\d+, {days // 2}\)", get_query_plan(job(spark, data_dir))
    )
