"""Test stage outputs, keyed tables and scratch space."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from casetide.plans.preparation import build_panel
from casetide.plans.quality import quarantine_weather_lines
from casetide.plans.requests import read_request_uploads
from casetide.runtime import (
    materialize,
    scratch_scope,
    get_shared_folder,
    create_small_dataframe,
)
from casetide.sources.filesystem import Journal
from casetide.sources.stages import read_panel, write_stage
from tests.support import (
    BOM,
    assert_frames_equal,
    expected,
    read_csv_stage,
    write_files,
)

TEXT = st.none() | st.text(f' ;,"\\\r\n\t#a0é{BOM}', max_size=5)
NUMBER = st.none() | st.floats(allow_nan=False)


@given(rows=st.lists(st.tuples(TEXT, st.dates(), NUMBER), min_size=50))
@example(rows=[])
def test_stage_round_trip_is_lossless(spark, tmp_path, rows):
    df = create_small_dataframe(spark, rows, "municipality string, day date, x double")
    written_df = write_stage(df, str(tmp_path / "stage"))
    assert written_df.exceptAll(df).isEmpty() and written_df.count() == len(rows)


def test_rerun_overwrites_all_stages_and_report(
    spark, tiny_data, awkward_data, tmp_path
):
    build_panel(spark, awkward_data, str(tmp_path))
    build_panel(spark, tiny_data, str(tmp_path))

    expected_panel = expected("build_panel", tiny_data)
    assert_frames_equal(read_panel(spark, str(tmp_path / "panel")), expected_panel)
    assert len(read_csv_stage(tmp_path / "weather_means")) == expected_panel.num_rows
    counts_pdf = read_csv_stage(tmp_path / "daily_counts")
    assert len(counts_pdf) == expected("daily_case_counts", tiny_data).num_rows
    assert counts_pdf["day"].str.fullmatch(r"\d{4}-\d\d-\d\d").all()
    reasons = expected("quarantine_weather_lines", tiny_data)["reason"].to_pylist()
    assert json.loads((tmp_path / "weather_lines.json").read_text()) == {
        "kept": expected_panel.num_rows,
        "superseded": reasons.count("superseded"),
        "bad": len(reasons) - reasons.count("superseded"),
    }


def test_quarantined_lines_preserve_raw_values(spark, awkward_data, tmp_path):
    quarantined_df = quarantine_weather_lines(spark, awkward_data, str(tmp_path))
    raw_df = spark.read.parquet(f"{awkward_data}/weather_readings.parquet").drop(
        "received_at"
    )
    written_df = spark.read.parquet(str(tmp_path / "quarantine")).select(raw_df.columns)
    assert_frames_equal(
        written_df, raw_df.join(quarantined_df, ["file_name", "line_no"], "left_semi")
    )


def test_rejected_uploads_are_reported_per_request(spark, awkward_data, tmp_path):
    read_request_uploads(spark, awkward_data, str(tmp_path))
    reject_reasons = dict(
        spark.read.parquet(str(tmp_path / "rejected_uploads")).collect()
    )
    is_valid = (
        expected("upload_verdicts", awkward_data)
        .to_pandas()
        .set_index("request_id")["sound"]
    )
    assert reject_reasons == {
        request_id: "malformed_history" if request_id in is_valid else "missing_history"
        for request_id in range(300)
        if not is_valid.get(request_id)
    }


@pytest.mark.parametrize("name", ["thesis.txt", "panel.csv"])
def test_write_stage_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    folder = write_files(tmp_path / "mine [1]", {name: "keep me"})
    for target in (folder, f"{folder}/{name}"):
        with pytest.raises(FileExistsError):
            write_stage(spark.range(1), target)
    assert Path(folder, name).read_text() == "keep me"


def test_rejects_partially_written_panel(spark, tmp_path):
    folder = write_files(
        tmp_path, {"part-0.csv": "municipality;day;cases\n1;2024-01-01;2\n"}
    )
    with pytest.raises(FileNotFoundError, match="no finished output"):
        read_panel(spark, folder)


def test_journal_detects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "first"})
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.append({"by": "second"})
    assert Journal(spark, str(tmp_path)).latest == {"by": "first"}


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert outer_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared/casetide"


def test_shared_folder_uses_default_checkpoint_dir_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert Path(folder).parent == Path(checkpoint_dirs[-1])
