import pytest
import xxhash

from casetide.llm.fingerprints import (
    as_hex,
    fingerprint_texts,
    estimate_jaccard_similarity,
    phrases,
)
from casetide.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows


def test_phrases_follow_lempel_ziv_parsing():
    assert phrases("abababaé🙂éé") == {"a", "b", "ab", "aba", "é", "🙂", "éé"}
    assert phrases("aaaa") == {"a", "aa"}
    assert phrases("") == set()


def test_fingerprint_is_bottom_k_phrase_hashes_of_full_text(spark):
    def compute_reference_fingerprint(text):
        hashes = {
            xxhash.xxh64_intdigest(phrase.encode()) % 2**32
            for phrase in phrases(text or "")
        }
        return "".join(f"{value:08x}" for value in sorted(hashes)[:128])

    fingerprints_df = fingerprint_texts(
        documents(spark, EDGE_CASE_ROWS), keep=["doc_id", "fingerprint"]
    )
    actual = collect_sorted_rows(
        fingerprints_df.select("doc_id", as_hex("fingerprint"))
    )
    assert actual == sort_rows(
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(fingerprint_texts(documents(spark, []))) == []


def test_jaccard_estimate_approximates_exact_phrase_set_similarity(spark):
    text = generate_text(1, 2000)
    other_texts = [
        text,
        text[:9000] + generate_text(2, 500),
        text[:3000] + generate_text(3, 1500),
        "0123456789" * 300,
    ]
    pairs = [
        (None, ""),
        ("", "a"),
        ("abc", "abd"),
        *((text, other) for other in other_texts),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_small_dataframe(spark, rows, "n int, a string, b string")
    fingerprints_df = fingerprint_texts(pairs_df, {"a": "a", "b": "b"}, keep=["n"])
    estimates = [
        value
        for _, value in collect_sorted_rows(
            fingerprints_df.select("n", estimate_jaccard_similarity("a", "b"))
        )
    ]
    exact = [
        len(phrases(text) & phrase_set) / len(phrases(text) | phrase_set)
        for phrase_set in map(phrases, other_texts)
    ]
    assert estimates[:4] == [1, 0, 0.5, 1]
    assert estimates[3:] == pytest.approx(exact, abs=0.12)
