import pandas as pd
import pytest

import corpus_pipeline
from casetide.llm.token_shards import read_sequences
from casetide.sources.filesystem import Journal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import as_pandas, collect_sorted_rows, stopped_at

GOOD, JUNK = range(100), range(100, 140)
COPY, NEAR_COPY, LEAK = 200, 201, 202


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write synthetic tables with prose, junk, an exact and a near duplicate, and a benchmark leak."""
    data_dir = tmp_path_factory.mktemp("planted")
    passage = generate_text(7000, 20)
    texts = {n: generate_text(n, 60 + 10 * n) for n in GOOD} | {
        n: f"BUY{n}!!! " * n for n in JUNK
    }
    texts |= {
        COPY: texts[3],
        NEAR_COPY: f"{texts[99]} end",
        LEAK: f"{generate_text(7001)} {passage}",
    }
    rows = [(n, text, "xx", f"source{n % 3}", len(text)) for n, text in texts.items()]
    tables = {
        "documents": pd.DataFrame(
            rows, columns=["doc_id", "text", "lang", "source", "n_chars"]
        ),
        "labels": pd.DataFrame(
            {"doc_id": [*GOOD, *JUNK], "quality": [1] * 100 + [0] * 40}
        ),
        "benchmark": pd.DataFrame({"item_id": [1], "text": [passage]}),
    }
    for name, table in tables.items():
        table.to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


def test_interrupted_run_resumes_and_each_stage_drops_expected_rows(
    spark, planted, tmp_path
):
    with stopped_at(Journal, "append", call=3):
        corpus_pipeline.run(spark, planted, str(tmp_path))
    index_pdf = as_pandas(corpus_pipeline.run(spark, planted, str(tmp_path)))
    assert len(list(tmp_path.glob("quality_classifier-*"))) == 1

    stage_paths = Journal(spark, str(tmp_path / "journal")).latest
    filtered_pdf, deduplicated_pdf, decontaminated_pdf, mixed_pdf = (
        pd.read_parquet(tmp_path / stage_paths[name])
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert sorted(filtered_pdf["doc_id"]) == [*GOOD, COPY, NEAR_COPY, LEAK]
    assert sorted(deduplicated_pdf["doc_id"]) == [*GOOD, LEAK]
    assert sorted(decontaminated_pdf["doc_id"]) == [*GOOD]
    assert list(mixed_pdf.columns) == list(filtered_pdf.columns) and len(
        mixed_pdf.merge(decontaminated_pdf)
    ) == len(mixed_pdf)
    assert mixed_pdf["n_chars"].sum() == pytest.approx(
        1.5 * decontaminated_pdf["n_chars"].sum(), rel=0.02
    )

    packed_doc_ids = index_pdf.sort_values("sequence")["doc_ids"].explode()
    assert list(packed_doc_ids.drop_duplicates()) == list(
        mixed_pdf["doc_id"].drop_duplicates()
    )
    assert index_pdf["slot"].corr(index_pdf["sequence"]) > 0.99
    assert (index_pdf["slot"] != index_pdf["sequence"]).mean() > 0.5
    assert len(list(read_sequences(index_pdf["folder"][0]))) == len(index_pdf)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, planted, name, stage, rows
):
    docs_df = documents(
        spark, rows and [*rows, (1, generate_text(1), "a"), (2, generate_text(2), "b")]
    )
    result_df = stage(spark, docs_df, planted)
    actual = collect_sorted_rows(result_df)
    assert bool(actual) == bool(rows)
    if name != "token_output":
        assert result_df.dtypes == docs_df.dtypes
        assert set(actual) <= set(collect_sorted_rows(docs_df))
