"""Test that full, incremental, replayed and interrupted loads produce the same stored tables."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from casetide.jobs import all_jobs
from casetide.plans.incremental import (
    backfill_training_features,
    refresh_panel,
    upsert_weather_readings,
)
from tests import awkward
from tests.support import (
    assert_frames_equal,
    make_delivered_file,
    expected,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)

MERGE_JOBS = ["merge_late_case_counts", "upsert_weather_readings", "refresh_panel"]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.mark.parametrize("name", ["merge_late_case_counts", "refresh_panel"])
def test_merge_is_independent_of_file_order_and_batching(
    spark, awkward_data, tmp_path, name
):
    tables = awkward.tables()
    for batch in (0, 1):
        files = {
            table: tables[table][batch::2]
            for table in ("notification_files", "weather_files")
        }
        data = write_tables(tmp_path / f"part{batch}", **tables | files)
        result_df = all_jobs()[name](spark, data, str(tmp_path / "store"))
    assert_frames_equal(result_df, expected(name, awkward_data))


def test_weather_upsert_is_independent_of_batch_order(spark, awkward_data, tmp_path):
    tables = awkward.tables()
    for batch in (1, 0):
        batch_tables = tables | {"weather_files": tables["weather_files"][batch::2]}
        data = write_tables(tmp_path / f"part{batch}", **batch_tables)
        result_df = upsert_weather_readings(spark, data, str(tmp_path / "store"))
    expected_table = expected("upsert_weather_readings", awkward_data)
    assert_frames_equal(result_df.drop("action"), expected_table.drop_columns("action"))


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        (upsert_weather_readings, "rain_mm", [9, 2]),
        (refresh_panel, "rain_mm_media_movel_7d", [9, 9]),
    ],
)
def test_ingests_station_file_redelivered_with_same_name(
    spark, tmp_path, job, column, values
):
    for day, lines in enumerate(
        ["2024-01-01;1", "2024-01-01;9\n2024-01-02;2"], start=1
    ):
        file = make_delivered_file(
            "111111.csv", f"Data Medicao;Rain (mm)\n{lines}", day
        )
        data = write_tables(tmp_path / f"day{day}", weather_files=[file])
        result_df = job(spark, data, str(tmp_path / "store"))
    assert [
        value for _, value in collect_sorted_rows(result_df, "day", column)
    ] == values


def test_refresh_writes_only_changed_panel_rows(spark, tmp_path):
    base_tables = awkward.tables() | {"notification_files": [], "weather_files": []}
    output_dir = tmp_path / "output"
    panel_df = refresh_panel(
        spark, write_tables(tmp_path / "before", **base_tables), str(output_dir)
    )
    day, cases = collect_sorted_rows(
        panel_df.filter("municipality = '100002'"), "day", "cases"
    )[0]
    existing_files = list_data_files(output_dir / "panel_store" / "panel")

    late_file = make_delivered_file(
        "late.csv", f"DT_NOTIFIC,ID_MUNICIP\n{day:%Y%m%d},100002\n"
    )
    incremental_tables = base_tables | {
        "notification_files": [late_file],
        "notifications": [],
        "weather_readings": [],
    }
    refresh_panel(
        spark, write_tables(tmp_path / "after", **incremental_tables), str(output_dir)
    )

    new_files = map(
        str, list_data_files(output_dir / "panel_store" / "panel") - existing_files
    )
    written_rows = collect_sorted_rows(
        spark.read.parquet(*new_files), "municipality", "day", "cases"
    )
    assert written_rows == [("100002", day, cases + 1)]


def test_panel_rows_are_written_without_shuffle(
    spark, configure, awkward_data, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parquet = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=parquet
    ) as write_spy:
        refresh_panel(spark, awkward_data, str(tmp_path))
    plans = "".join(
        get_query_plan(call.args[0]._df, "formatted")
        for call in write_spy.call_args_list
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "media_movel" in columns
    ]
    partition_dirs = tmp_path.glob("panel_store/panel/*/_division=*")
    assert {
        len(list_data_files(partition_dir)) for partition_dir in partition_dirs
    } == {1}
