import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetide.llm.automaton import (
    EOS_TOKEN_ID,
    BackoffAutomaton,
    Smoothing,
    index_ngrams,
)
from casetide.llm.language_model import score_documents
from casetide.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import as_pandas, collect_sorted_rows


def brute_force(rows: list[tuple], order: int) -> list[tuple]:
    """Score rows using the recursive n-gram model definition, with no automaton, blocks or hashing."""

    def extract_ngrams(text):
        tokens = [b"", *(text or "").encode().lower().split(), b""]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 5 != 0

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for ngram in extract_ngrams(text)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    smoothed_total = len(train_ngrams) + 0.5 * (
        len({ngram[-1] for ngram in train_ngrams}) + 1
    )

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / smoothed_total
        backoff_mass = 4 * max(context_counts[ngram[:-1]], 1) ** 0.8
        return (ngram_counts[ngram] + backoff_mass * compute_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + backoff_mass
        )

    return sort_rows(
        (
            doc_id,
            is_training_doc(doc_id),
            len(extract_ngrams(text)),
            sum(ngram[-1:] in ngram_counts for ngram in extract_ngrams(text)),
            sum(
                math.log10(compute_probability(ngram[-1:]))
                for ngram in extract_ngrams(text)
            ),
            sum(
                math.log10(compute_probability(ngram)) for ngram in extract_ngrams(text)
            ),
            len(train_ngrams),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_sharded_scores_match_brute_force(spark, order):
    rows = [(n, generate_text(n % 40, 1 + n)) for n in range(60)] + EDGE_CASE_ROWS
    scores_df = score_documents(
        documents(spark, rows),
        F.col("doc_id") % 5 != 0,
        order,
        block_bytes=2000,
        shard_grams=5000,
    )
    for actual, expected in zip(
        collect_sorted_rows(scores_df), brute_force(rows, order), strict=True
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-9
        )


def test_probabilities_from_every_state_sum_to_one():
    tokens = np.append(
        np.random.default_rng(1).integers(6, size=80), EOS_TOKEN_ID
    ).astype(np.int32)
    levels = index_ngrams(tokens, 3)
    counts = [np.bincount(ngrams.at[ngrams.at >= 0]) for ngrams in levels]
    automaton = BackoffAutomaton(levels, counts, counts[0] / len(tokens), Smoothing())
    reachable_states = [0]
    for state in reachable_states:
        log_probs, next_states = automaton.step(np.full(6, state), np.arange(6))
        assert (10**log_probs).sum() == pytest.approx(1)
        reachable_states += set(next_states) - set(reachable_states)
    assert len(reachable_states) == 1 + 6 + np.count_nonzero(
        levels[1].word != EOS_TOKEN_ID
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        documents(spark, [(1, "two words")]), F.lit(False), order=2
    )
    assert collect_sorted_rows(untrained_scores_df) == [(1, False, 3, 0, 0, 0, 0)]
    assert (
        collect_sorted_rows(score_documents(documents(spark, []), F.lit(True), order=2))
        == []
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample_data):
    scores_pdf = as_pandas(language_model_scores(spark, sample_data))
    train_pdf = scores_pdf[~scores_pdf["held_out"]]
    held_out_pdf = scores_pdf[scores_pdf["held_out"]]
    assert (
        set(scores_pdf["train_tokens"])
        == {train_pdf["n_tokens"].sum()}
        == {train_pdf["n_known"].sum()}
    )
    assert (held_out_pdf["score"] > held_out_pdf["base_score"]).mean() > 0.8
