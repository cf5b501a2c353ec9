import re
from collections import defaultdict
from random import Random

import pytest

from casetide.llm.decontamination import find_contamination
from casetide.llm.queries import benchmark_overlap
from casetide.llm.specification import BENCHMARK_WINDOW_HITS
from casetide.runtime import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_frames_equal, get_query_plan, collect_sorted_rows


def benchmark(spark, items):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_window, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_window.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(map(str, item_ids - {None}))
        results.append((doc_id, len(words), len(hit_positions), sorted(matched_ids)))
    return sort_rows(results)


@pytest.mark.parametrize(
    ("lengths", "broadcast_bytes"),
    [((10, 11, 30), 2**20), ((7, 9, 14), 0), ((3, 4, 5, 12), 2**20)],
)
def test_winnowing_finds_all_matching_windows(spark, lengths, broadcast_bytes):
    rng = Random(lengths[0])

    def make_random_text(num_words):
        # Use a tiny vocabulary so that windows overlap, repeat and have tied hashes.
        return "".join(rng.choices(["a ", "A_", "é, "], k=num_words))

    items = [(5 * n, make_random_text(length)) for n, length in enumerate(lengths * 2)]
    items += [
        (7, None),
        (8, "?!"),
        (None, generate_text(907)),
        (5, generate_text(905, 60_000)[-200:]),
        items[0],
    ]
    rows = [(n, make_random_text(n % 45)) for n in range(150)] + EDGE_CASE_ROWS
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "items"
    ) == brute_force(rows, items)


def test_hits_are_merged_into_spans(spark):
    passage = "a b c d e f g h i j k"
    rows = [(1, f"x {passage.upper()} y y z"), (2, "b c d e f g h i j")]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(9, passage), (10, "Z")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans", "items") == [
        (1, [(2, 12), (15, 15)], ["10", "9"]),
        (2, [], []),
    ]


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "two words")])
    benchmark_df = benchmark(spark, [(1, "two words")])
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert collect_sorted_rows(find_contamination(docs_df.limit(0), benchmark_df)) == []


def test_query_matches_reference_sql_and_tokenizes_once(spark, sample_data):
    result_df = benchmark_overlap(spark, sample_data)
    plan = get_query_plan(result_df)
    expected = run_reference_sql(BENCHMARK_WINDOW_HITS, sample_data)
    assert plan.count("regexp_extract_all") == 1 and not re.search("Python|Arrow", plan)
    assert any(expected["contaminated"].to_pylist())
    assert_frames_equal(result_df, expected)
