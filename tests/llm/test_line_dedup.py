from collections import Counter
from random import Random

import pytest

from casetide.llm.cuckoo import CuckooFilter
from casetide.llm.line_dedup import LineIndex, LineSettings
from casetide.llm.queries import line_dedup
from casetide.llm.specification import FREQUENT_LINE_REMOVAL
from casetide.sources.filesystem import Journal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, run_reference_sql
from tests.support import assert_frames_equal, collect_sorted_rows, stopped_at

# Use 2-bit fingerprints to force a high false positive rate in the cuckoo filter.
COLLISION_SETTINGS = LineSettings(min_documents=3, shards=2, fingerprint_bits=2)


def key(line: str) -> bytes:
    return line.encode().strip().lower()


def brute_force(indexed_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    distinct_docs = {(doc_id, text or "") for doc_id, text in indexed_rows}
    doc_frequencies = Counter(
        k for _, text in distinct_docs for k in set(map(key, text.split("\n"))) if k
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[key(line)] < COLLISION_SETTINGS.min_documents
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def make_docs_with_shared_lines(doc_ids: range, num_base_lines: int) -> list[tuple]:
    rng = Random(doc_ids.start)
    templates = ("line {}", " LINE {}\r", "Line {}\xa0", "")
    lines = [
        template.format(number)
        for number in range(num_base_lines)
        for template in templates
    ]
    return [(doc_id, "\n".join(rng.choices(lines, k=8))) for doc_id in doc_ids]


def test_cuckoo_filter_membership_reflects_inserts_and_deletes():
    digests = [Random(seed).randbytes(16) for seed in range(6000)]
    cuckoo_filter = CuckooFilter(
        CuckooFilter.holding(digests[:2800], 32).to_bytes(), 32
    )
    assert cuckoo_filter.insert(digests[2800:3700])
    cuckoo_filter.delete(digests[:1000])
    assert (
        cuckoo_filter.contains(digests).tolist()
        == [False] * 1000 + [True] * 2700 + [False] * 2300
    )
    assert not cuckoo_filter.insert(digests[3700:])


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    first_batch = make_docs_with_shared_lines(range(8), 4) + EDGE_CASE_ROWS
    second_batch = make_docs_with_shared_lines(range(10, 160), 200)
    all_docs_df = documents(spark, first_batch + second_batch)
    index = LineIndex(spark, str(tmp_path), COLLISION_SETTINGS)
    index.insert(documents(spark, first_batch))
    initial_counts = collect_sorted_rows(index.reference_counts())

    index.insert(all_docs_df)
    expected = brute_force(first_batch + second_batch, first_batch + second_batch)
    assert collect_sorted_rows(index.strip(all_docs_df)) == expected
    assert collect_sorted_rows(index.strip(all_docs_df, filter_bytes=0)) == expected

    delete_ids_df = documents(spark, [*second_batch, (5000, "never inserted")]).select(
        "doc_id"
    )
    with stopped_at(Journal, "append"):
        index.delete(delete_ids_df)
    index = LineIndex(spark, str(tmp_path))
    index.compact()
    index.delete(delete_ids_df)
    assert collect_sorted_rows(index.reference_counts()) == initial_counts
    assert collect_sorted_rows(index.strip(all_docs_df)) == brute_force(
        first_batch, first_batch + second_batch
    )


def test_empty_input_returns_no_rows_and_settings_are_persisted(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.insert(documents(spark, []))
    assert collect_sorted_rows(index.strip(documents(spark, []))) == []
    with pytest.raises(ValueError, match="was made with"):
        LineIndex(spark, str(tmp_path), COLLISION_SETTINGS)


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_reference_sql(FREQUENT_LINE_REMOVAL, sample_data)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_frames_equal(line_dedup(spark, sample_data), expected)
