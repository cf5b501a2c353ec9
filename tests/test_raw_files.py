"""Test jobs on folders of raw CSV files. All files, including malformed ones, are synthetic."""

import csv
import io
import os
from datetime import UTC, date
from pathlib import Path
from random import Random

import pytest

from casetide.columns import KEY_COLUMNS
from casetide.jobs import all_jobs
from casetide.plans.deliveries import (
    audit_delivered_files,
    build_panel_from_files,
    case_counts_from_files,
    read_weather_files,
    weather_means_from_files,
)
from casetide.plans.preparation import load_indicators
from casetide.plans.requests import validate_requests
from casetide.sources.folders import read_folder
from casetide.sources.notification_files import read_notifications
from casetide.sources.pieces import split_into_chunks
from casetide.sources.stages import read_panel
from casetide.sources.weather_files import parse_column_headers, read_measurements
from tests import awkward
from tests.support import (
    BOM,
    assert_frames_equal,
    expected,
    read_csv_stage,
    collect_sorted_rows,
    write_files,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward_folders(tmp_path_factory, awkward_data) -> dict[str, str]:
    """Write the edge-case tables' delivered files to disk, with mtime set to ``received_at``."""
    input_paths = {
        "municipal_indicators": f"{awkward_data}/municipal_indicators.parquet"
    }
    for name in ("notification_files", "weather_files"):
        folder, files = tmp_path_factory.mktemp(name), awkward.tables()[name]
        input_paths[name] = write_files(
            folder, {file["file_name"]: file["content"] for file in files}
        )
        write_files(folder, {"notes.txt": "not a delivery"})
        for file in files:
            received_at = file["received_at"].replace(tzinfo=UTC).timestamp()
            os.utime(folder / file["file_name"], (received_at, received_at))
    return input_paths


@pytest.mark.parametrize(
    "name",
    [
        "audit_delivered_files",
        "normalize_column_titles",
        "case_counts_from_files",
        "read_weather_files",
        "weather_means_from_files",
        "stream_weather_file_upserts",
    ],
)
def test_folder_and_table_inputs_produce_same_result(
    spark, awkward_folders, awkward_data, name
):
    assert_frames_equal(
        all_jobs()[name](spark, awkward_folders), expected(name, awkward_data)
    )


def test_builds_panel_from_files_with_different_headers(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "output"
    notification_files = {
        "a.csv": "DT_NOTIFIC,ID_MUNICIP,OTHER\n"
        + "20240101,317010,x\n" * 2
        + "20240230,317010,x\n20240105,317010,x\n",
        "b.csv": "ID_MUNICIP,DT_NOTIFIC\n317010,20240101\n355030,20240102\n,20240102\n",
        "c.csv": "DT_NOTIFIC\n20240101\n",
    }
    weather_files = {
        "317010-north side.csv": "Data Medicao;CHUVA (mm);TEMP. MEDIA (°C)\n"
        "2024-01-01;1,5;20\n2024-01-02;null;22\n2024-01-03;1 mm;22\n",
        "355030.csv": "Data Medicao;TEMP. MEDIA (°C);CHUVA (mm);VENTO\n"
        "2024-01-01;30;0,5;3\n2024-01-02;31;;4\n",
    }
    indicators_csv = (
        'Código IBGE,Nome,Índice (%)\n3170107,Alfa,"65,5 pts"\n9999999,Beta,10\n'
    )
    write_files(raw_dir / "notification_files", notification_files)
    write_files(raw_dir / "weather_files", weather_files)
    write_files(raw_dir, {"municipal_indicators.csv": indicators_csv})

    build_panel_from_files(spark, str(raw_dir), str(output_dir))

    panel_df = read_panel(spark, str(output_dir / "panel"))
    mean_columns = [
        f"{name}_media_movel_7d" for name in ("chuva_mm", "temp_media_c", "vento")
    ]
    assert collect_sorted_rows(
        panel_df, *KEY_COLUMNS, *mean_columns, "cases", "Nome", "Índice_"
    ) == [
        ("317010", date(2024, 1, 1), 1.5, 20, 0, 3, 0, 65.5),
        ("317010", date(2024, 1, 2), 1.5, 20, 0, 0, 0, 65.5),
        ("355030", date(2024, 1, 1), 0.5, 30, 3, 0, 0, 0),
        ("355030", date(2024, 1, 2), 0.5, 30, 3, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "rejected_notification_files"))
    ) == [("c.csv", "missing_column")]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "rejected_weather"))
    ) == [("317010-north side.csv", 4, "bad_measure", "2024-01-03;1 mm;22")]


def test_means_include_only_measures_reported_by_each_station(spark, tmp_path):
    weather_files = {
        f"{n}.csv": f"Data Medicao;Title {n}\n2024-01-01;{n}\n2024-01-02;0\n"
        for n in range(300)
    }
    weather_files["999.csv"] = ";".join(
        ["Data Medicao", *(f"Unused {n}" for n in range(10_001))]
    )
    write_files(tmp_path / "weather_files", weather_files)

    means_df = weather_means_from_files(spark, str(tmp_path), str(tmp_path / "output"))

    expected_rows = [(str(n), f"title_{n}", n) for n in range(300)] * 2
    assert collect_sorted_rows(
        means_df, "municipality", "measure", "mean_7d"
    ) == sorted(expected_rows)
    assert read_csv_stage(tmp_path / "output" / "weather_means").shape == (
        600,
        2 + 2 * 300,
    )


@pytest.fixture(params=["while scanning", "in a cell"])
def cut(spark, configure, request):
    """Return a reader that splits files into small chunks, either during or after the scan."""
    configure({"spark.sql.files.maxPartitionBytes": "700"})

    def read_chunks(folder: str, quoted: bool, chunk_lines: int):
        if request.param == "in a cell":
            return split_into_chunks(read_folder(spark, folder), quoted, chunk_lines)
        return read_folder(
            spark, folder, quoted=quoted, whole_file_bytes=100, piece_lines=chunk_lines
        )

    return read_chunks


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_export_is_split_only_at_record_boundaries(
    spark, cut, tmp_path, line_end
):
    rng = Random(5)
    remarks = ["", "plain", '"a, ""b"""', '"two\n20240101,9,lines"', '"\n\n""x""\n"']
    records = [f"202401{n % 28 + 1:02d},{rng.choice(remarks)},{n}" for n in range(400)]
    content = BOM + line_end.join(
        [""] * 9 + ["DT_NOTIFIC,REMARKS,ID_MUNICIP", *records]
    )
    folder = write_files(
        tmp_path,
        {"large.csv": content, "blank.csv": "\n" * 300, "small.csv": "DT_NOTIFIC"},
    )

    chunks_df = cut(folder, quoted=True, chunk_lines=7)

    assert chunks_df.count() > 50
    assert_frames_equal(
        read_notifications(chunks_df), read_notifications(read_folder(spark, folder))
    )


def test_quoted_fields_of_any_length_match_python_csv_reader(cut, tmp_path):
    rng = Random(8)
    remarks = [
        '5" tall',
        '"a\n,"',
        '"\n"",""\n"',
        '"a\n","b\n"',
        '"' + "20240101,9,\n" * 90 + '"',
    ]
    records = [f"20240102,{n},{rng.choice(remarks)}" for n in range(60)]
    content = "\n".join(['DT_NOTIFIC,ID_MUNICIP,"RE\nMARKS"', *records])
    folder = write_files(tmp_path, {"large.csv": content})
    expected_rows = [tuple(record[:2]) for record in csv.reader(io.StringIO(content))][
        1:
    ]
    actual_df = read_notifications(cut(folder, quoted=True, chunk_lines=2)).filter(
        "is_record"
    )
    assert collect_sorted_rows(actual_df, "dt_notific", "id_municip") == sorted(
        expected_rows
    )


def test_underscore_prefixed_files_are_counted_and_audited(spark, tmp_path):
    notification_csv = "DT_NOTIFIC,ID_MUNICIP\n20240101,1\n"
    weather_template = "Data Medicao;Rain\n2024-01-01;{}\n"
    write_files(
        tmp_path / "notification_files",
        {"a.csv": notification_csv, "_late.csv": notification_csv, "_ok": ""},
    )
    weather_files = {
        "_1-a.csv": weather_template.format(1),
        "_1.csv": weather_template.format(2),
    }
    write_files(tmp_path / "weather_files", weather_files)
    os.utime(tmp_path / "weather_files" / "_1.csv", (0, 0))

    assert collect_sorted_rows(
        case_counts_from_files(spark, str(tmp_path)), "cases"
    ) == [(2,)]
    assert collect_sorted_rows(
        read_weather_files(spark, str(tmp_path)), "file_name"
    ) == [("_1-a.csv",)]
    audit_rows = collect_sorted_rows(
        audit_delivered_files(spark, str(tmp_path)), "file_name", "status"
    )
    assert audit_rows == [
        (name, "ok") for name in ("_1-a.csv", "_1.csv", "_late.csv", "a.csv")
    ]


def test_unmatched_quote_does_not_prevent_chunking(cut, tmp_path):
    content = (
        'DT_NOTIFIC,ID_MUNICIP,REMARKS\n20240101,1,5" tall\n' + "20240102,2,\n" * 200
    )
    folder = write_files(tmp_path, {"large.csv": content})
    chunks_df = cut(folder, quoted=True, chunk_lines=10)
    assert chunks_df.count() >= 20
    assert read_notifications(chunks_df).filter("is_record").count() == 201


def test_chunked_weather_file_preserves_header_and_line_numbers(spark, cut, tmp_path):
    lines = [f"2024-01-{n % 35:02d};{n}" if n % 11 else "" for n in range(300)]
    folder = write_files(
        tmp_path, {"1.csv": "\r\n".join(["", "Data Medicao;Rain", *lines])}
    )
    whole_file_df = read_folder(spark, folder)
    chunks_df = cut(folder, quoted=False, chunk_lines=9)

    assert_frames_equal(
        parse_column_headers(chunks_df), parse_column_headers(whole_file_df)
    )
    columns = ("line_no", "line", "day", "values", "fault")
    actual_rows, expected_rows = (
        collect_sorted_rows(read_measurements(df), *columns)
        for df in (chunks_df, whole_file_df)
    )
    assert actual_rows == expected_rows


def test_load_indicators_distinguishes_numeric_and_text_columns(spark, tmp_path):
    content = (
        f"{BOM}Name,Código IBGE,Pop.,Income,Capital,Nothing\n"
        '"Alfa,\n""26""",3170107,1e5,1e5,True,\n'
        'Beta,3550308.0,NA,"987,10",false,\n'
        "Gama,1000011,inf,n/d,,\n"
        "No code,,1,1,true,\n"
    )
    write_files(tmp_path, {"municipal_indicators.csv": content})
    indicators_df = load_indicators(spark, str(tmp_path))
    assert indicators_df.columns == [
        "municipality",
        "Name",
        "Pop",
        "Income",
        "Capital",
        "Nothing",
    ]
    assert collect_sorted_rows(indicators_df) == [
        ("100001", None, None, None, None, None),
        ("317010", 26, 100000, 1, 1, None),
        ("355030", None, None, 987.1, 0, None),
    ]


def test_column_with_infinity_is_inferred_as_numeric(spark, tmp_path):
    content = "codigo_ibge,index\n11,Infinity\n21,5.0E-4\n31,-INFINITY\n41,1e2\n"
    write_files(tmp_path, {"municipal_indicators.csv": content})
    actual_rows = collect_sorted_rows(load_indicators(spark, str(tmp_path)))
    assert actual_rows == [("1", None), ("2", 0.0005), ("3", None), ("4", 100)]


def test_indicators_from_spark_written_csv_match_parquet(spark, sample_data, tmp_path):
    indicators_df = spark.read.parquet(f"{sample_data}/municipal_indicators.parquet")
    indicators_df.write.csv(
        f"{tmp_path}/municipal_indicators.csv", header=True, escape='"'
    )
    assert_frames_equal(
        load_indicators(spark, str(tmp_path)), load_indicators(spark, sample_data)
    )


def test_reads_uploads_from_folder_next_to_request_log(
    spark, awkward_data, tmp_path: Path
):
    requests = awkward.tables()["forecast_requests"]
    uploads = {
        f"{r['request_id']}.csv": r["csv_text"] for r in requests if r["csv_text"]
    }
    write_files(tmp_path / "request_uploads", uploads)
    data_dir = write_tables(
        tmp_path, forecast_requests=[r | {"csv_text": None} for r in requests]
    )
    assert_frames_equal(
        validate_requests(spark, data_dir), expected("validate_requests", awkward_data)
    )


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="municipal_indicators"):
        load_indicators(spark, str(tmp_path))


def test_missing_column_error_includes_column_names(spark, tmp_path):
    spark.sql("SELECT 1L AS codigo_ibge").write.parquet(
        f"{tmp_path}/municipal_indicators.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns town_name, uf"):
        load_indicators(spark, str(tmp_path))
