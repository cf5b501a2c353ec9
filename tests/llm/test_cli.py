import pandas as pd
import pytest

from casetide.llm.cli import main
from tests.llm.corpora import generate_text


def test_job_writes_result_to_parquet(spark, tmp_path):
    docs_pdf = pd.DataFrame(
        {
            "doc_id": [1, 2, 3],
            "text": [generate_text(1), generate_text(2), generate_text(1)],
        }
    )
    docs_pdf.to_parquet(tmp_path / "documents.parquet")
    main(
        [
            "near_duplicates",
            "--data",
            str(tmp_path),
            "--result",
            str(tmp_path / "groups"),
        ]
    )
    groups_pdf = pd.read_parquet(tmp_path / "groups").sort_values("doc_id")
    assert list(groups_pdf["component_id"]) == [1, 2, 1]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["main_texts", "--data=in"],
        ["main_texts", "--data=in", "--result=out", "--index-dir=x"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
