import pytest

from casetide.cli import main
from casetide.jobs import all_jobs
from tests.support import assert_frames_equal, expected


def test_runs_job_with_named_inputs_and_writes_result(
    spark, tiny_data, tmp_path, capsys
):
    arguments = [
        "daily_case_counts",
        "--input",
        f"notifications={tiny_data}/notifications.parquet",
    ]
    main(
        [
            *arguments,
            "--output-dir",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_frames_equal(result_df, expected("daily_case_counts", tiny_data))
    assert (tmp_path / "daily_counts" / "_SUCCESS").exists()
    assert "municipality" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments",
    [
        ["load_indicators"],
        ["load_indicators", "--input", "towns=towns.csv"],
        ["load_indicators", "--data", "tables", "--model-dir", "model"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
