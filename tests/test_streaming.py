"""Test that streams match batch results regardless of batching, arrival order and restarts."""

from datetime import date, timedelta
from random import Random

import pytest
from casetide.models.forecaster import random_forest
from casetide.models.registry import ModelRegistry
from casetide.plans import tables
from casetide.plans.requests import score_requests
from casetide.runtime import materialize
from casetide.sources import folders
from casetide.sources.inputs import Inputs
from casetide.streaming.cases import stream_daily_case_counts
from casetide.streaming.requests import stream_score_requests
from casetide.streaming.retraining import (
    train_and_evaluate_challenger,
    continuous_retraining,
)
from casetide.streaming.weather import (
    stream_weather_case_join,
    stream_weather_file_upserts,
)
from tests import awkward
from tests.support import (
    assert_frames_equal,
    expected,
    append_table_file,
    collect_sorted_rows,
    write_files,
    write_tables,
)

SOURCES = {
    "stream_daily_case_counts": "notifications",
    "stream_case_register": "notifications",
    "stream_seven_day_incidence": "notifications",
    "stream_weather_file_upserts": "weather_files",
    "stream_current_weather_means": "weather_readings",
}


@pytest.mark.parametrize(
    ("ahead", "behind"),
    [("notifications", "weather_readings"), ("weather_readings", "notifications")],
)
def test_stream_join_handles_either_source_arriving_first(
    spark, awkward_data, tmp_path, ahead, behind
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    rows_by_table = awkward.tables()
    append_table_file(data_dir, ahead, rows_by_table[ahead])
    append_table_file(data_dir, behind, [])
    stream_weather_case_join(spark, str(data_dir), output_dir)
    append_table_file(data_dir, behind, rows_by_table[behind])
    joined_df = stream_weather_case_join(spark, str(data_dir), output_dir)
    assert_frames_equal(joined_df, expected("stream_weather_case_join", awkward_data))


def test_stream_reads_files_exceeding_binary_file_max_length(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.sources.binaryFile.maxLength": "200"})
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 200)
    monkeypatch.setattr(folders, "PIECE_LINES", 7)
    rain_readings = [(date(2024, 1, 1) + timedelta(mm), mm) for mm in range(30)]
    lines = ["Data Medicao;Rain (mm)", *(f"{day};{mm}" for day, mm in rain_readings)]
    files = {
        "1-long [a,b].csv": "\n".join(lines),
        "2-{50%+}*.csv": "\n".join(lines[:2]),
    }
    write_files(tmp_path / "weather_files", files)
    upserted_df = stream_weather_file_upserts(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    expected_rows = [("1", *reading) for reading in rain_readings] + [
        ("2", *rain_readings[0])
    ]
    assert (
        collect_sorted_rows(upserted_df, "municipality", "day", "rain_mm")
        == expected_rows
    )


def test_request_scoring_is_deferred_until_upload_arrives(
    spark, awkward_data, model_dir, tmp_path
):
    requests = awkward.tables()["forecast_requests"]
    output_dir = str(tmp_path / "output")
    uploads = [
        (f"{r['request_id']}.csv", r["csv_text"]) for r in requests if r["csv_text"]
    ]
    append_table_file(tmp_path, "municipal_indicators", awkward.municipal_indicators())
    append_table_file(
        tmp_path,
        "forecast_requests",
        [request | {"csv_text": None} for request in requests],
    )
    for upload_batch in (uploads[:100], uploads[100:]):
        write_files(tmp_path / "request_uploads", dict(upload_batch))
        scored_df = stream_score_requests(spark, str(tmp_path), output_dir, model_dir)
    expected_table = expected("validate_requests", awkward_data)
    assert_frames_equal(scored_df.select(expected_table.column_names), expected_table)


def test_rejects_modified_single_file_source(spark, tmp_path):
    rows = awkward.tables()["notifications"]
    output_dir = str(tmp_path / "output")
    stream_daily_case_counts(
        spark, write_tables(tmp_path, notifications=rows[:1]), output_dir
    )
    with pytest.raises(ValueError, match="has changed since"):
        stream_daily_case_counts(
            spark, write_tables(tmp_path, notifications=rows[:2]), output_dir
        )


def test_promotes_only_better_models_and_supports_rollback(
    spark, sample_data, tmp_path
):
    panel_df = materialize(tables.panel(Inputs(spark, sample_data)))
    registry = ModelRegistry(spark, str(tmp_path))
    for delivery_count, depth in enumerate([0, 5, 0]):
        train_and_evaluate_challenger(
            registry, panel_df, delivery_count, random_forest(trees=2, max_depth=depth)
        )
    assert [record["promoted"] for record in registry.versions] == [True, True, False]
    assert registry.serving_version == 2

    registry.roll_back(1)
    assert ModelRegistry(spark, str(tmp_path)).load_serving().model.getMaxDepth() == 0
    with pytest.raises(ValueError, match="no version 4"):
        registry.roll_back(4)
