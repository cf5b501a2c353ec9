"""Tests for the quality and toxicity classifiers. All junk text and insults here are synthetic."""

import zlib
from random import Random

import numpy as np
import pandas as pd
import pytest

from casetide.llm.factorization import FactorizationMachine, TrainingConfig
from casetide.llm.persistence import load_classifier, save_classifier
from casetide.llm.quality import (
    FourierMap,
    compute_document_statistics,
    fit_quality_model,
    isotonic_fit,
)
from casetide.llm.queries import quality_scores, toxicity_scores
from casetide.llm.text_statistics import text_statistics
from casetide.llm.toxicity import fit_toxicity_model, hashed_terms
from casetide.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import as_pandas, collect_sorted_rows

EDGE_CASE_LABELS = [(None, 1), (900, None), (901, 7), (5000, 1)]


def labels(spark, rows):
    label_rows = [(doc_id, label, label) for doc_id, label in rows]
    return create_small_dataframe(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    )


def junk(seed: int) -> str:
    words = generate_text(seed).split()
    return " ".join(words[:3] * 30) if seed % 2 else "#% ".join(words).upper()


def assert_scores_all_edge_case_rows(scores_df):
    actual = collect_sorted_rows(scores_df, "doc_id", "score")
    assert [row[0] for row in actual] == [row[0] for row in sort_rows(EDGE_CASE_ROWS)]
    assert all(0 <= score <= 1 for _, score in actual)
    assert dict(actual)[900] == dict(actual)[901]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    features = FourierMap.draw(np.zeros(5), np.ones(5), 20_000, bandwidth=2.0, seed=1)(
        points
    )
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_fit_pools_violators_by_weight():
    curve = isotonic_fit(
        [(0, 0.0, 1), (1, 0.8, 1), (2, 0.4, 3), (3, 0.0, 1), (4, 1.0, 2)]
    )
    assert curve[:, 1] == pytest.approx([0, 0.4, 0.4, 0.4, 1])


def test_quality_model_matches_ridge_solution_and_detects_held_out_junk(spark):
    rows = [(n, generate_text(n, 40 + n) if n % 3 else junk(n)) for n in range(240)]
    label_rows = [(n, int(n % 3 > 0)) for n in range(180)]
    stats_df = compute_document_statistics(documents(spark, rows + EDGE_CASE_ROWS))
    model = fit_quality_model(
        stats_df, labels(spark, label_rows + label_rows[:5] + EDGE_CASE_LABELS)
    )

    features = model.fourier(
        np.array([text_statistics(text.encode()) for _, text in rows[:180]])
    )
    centred_labels = np.array([label for _, label in label_rows]) - 2 / 3
    assert features.T @ (centred_labels - features @ model.weights) == pytest.approx(
        0.01 * model.weights
    )
    scores_df = model.score(stats_df)
    held_out_scores = collect_sorted_rows(
        scores_df.where("doc_id BETWEEN 180 AND 239"), "doc_id", "score"
    )
    assert [score >= 0.7 for _, score in held_out_scores] == [
        n % 3 > 0 for n in range(180, 240)
    ]
    assert_scores_all_edge_case_rows(scores_df.where("doc_id IS NULL OR doc_id >= 900"))


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    stats_df = compute_document_statistics(
        documents(spark, [(1, generate_text(1)), (2, junk(2)), (3, None)])
    )
    model = fit_quality_model(stats_df, labels(spark, known))
    assert collect_sorted_rows(model.score(stats_df), "score") == [(score,)] * 3


def test_factorization_machine_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    parameters = [rng.normal(size=shape) for shape in (1, 4, (4, 3))]
    model = FactorizationMachine(*parameters)
    features = rng.integers(2, size=(9, 4)).astype(float)
    targets = rng.integers(2, size=9)

    def compute_log_loss():
        return -np.log(np.abs(1 - targets - model.probabilities(features))).mean()

    for values, gradient in zip(parameters, model.gradients(features, targets)):
        for index in np.ndindex(values.shape):
            base_loss = compute_log_loss()
            values[index] += 1e-7
            assert (compute_log_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each word is equally frequent in both classes; only two of the four word pairs are toxic.
    rng, rows, label_rows = Random(3), [], []
    for doc_id in range(800):
        insult = rng.randrange(2)
        target = rng.randrange(2)
        pair = f"{('Vermin', 'Weeds')[insult]}, {('elves', 'gnomes')[target]}!"
        rows.append((doc_id, f"{generate_text(doc_id, 12)} {pair}"))
        label_rows.append((doc_id, int(insult == target)))
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    labels_df = labels(spark, label_rows[:600] * 2 + EDGE_CASE_LABELS)

    def compute_accuracy(model):
        scores = collect_sorted_rows(
            model.score(documents(spark, rows[600:])), "doc_id", "score"
        )
        return np.mean(
            [(score >= 0.5) == label_rows[doc_id][1] for doc_id, score in scores]
        )

    model = fit_toxicity_model(docs_df, labels_df)
    assert compute_accuracy(model) > 0.95
    assert (
        compute_accuracy(
            fit_toxicity_model(docs_df, labels_df, training=TrainingConfig(factors=0))
        )
        < 0.7
    )
    assert_scores_all_edge_case_rows(model.score(documents(spark, EDGE_CASE_ROWS)))


def test_learns_rare_word_pairs_in_large_vocabulary(spark):
    # The four words are neutral individually, and each is rarer in toxic texts than 600 benign words.
    rng, rows, label_rows = Random(4), [], []
    pair_labels = {"rats elf": 1, "weed imp": 1, "rats imp": 0, "weed elf": 0}
    for doc_id in range(9000):
        words = [f"c{n}" for n in rng.sample(range(600), 24)]
        rows.append((doc_id, " ".join([*words, *map(str, rng.sample(range(9000), 4))])))
        label_rows.append((doc_id, doc_id % 2))
    for doc_id, pair in enumerate(list(pair_labels) * 80, 9000):
        rows.append((doc_id, " ".join([pair, *map(str, rng.sample(range(9000), 4))])))
        label_rows.append((doc_id, pair_labels[pair]))
    model = fit_toxicity_model(documents(spark, rows), labels(spark, label_rows))
    scores = collect_sorted_rows(
        model.score(documents(spark, list(enumerate(pair_labels)))), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        list(pair_labels.values()), abs=0.3
    )
    assert len(model.vocabulary) > 8000


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark):
    rows = [(n, generate_text(n) + " numbskull" * (n % 10 == 0)) for n in range(300)]
    rows += [
        (n, f"{generate_text(1000)} numbskull quince marmalade {n}")
        for n in range(300, 330)
    ]
    labels_df = labels(spark, [(n, int("numbskull" in text)) for n, text in rows])
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    held_out_df = documents(
        spark, [(1, f"{generate_text(2000)} quince marmalade"), (2, "You numbskull!")]
    )
    (_, benign_score), (_, toxic_score) = collect_sorted_rows(
        model.score(held_out_df), "doc_id", "score"
    )
    assert benign_score < 0.5 < toxic_score


def test_training_keeps_unrelated_texts_with_same_min_hashes(spark):
    min_hash_words = " ".join(
        sorted(map(str, range(9999)), key=lambda word: hashed_terms(word)[0])[:8]
    )
    insults = ["numbskull", "dunderhead", "nincompoop", ""]
    rows = [
        (n, f"{min_hash_words} {generate_text(n, 30)} {insults[min(n % 10, 3)]}")
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 10 < 3)) for n, _ in rows])
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    held_out_df = documents(
        spark, [(n, f"{generate_text(500 + n, 30)} {insults[n]}") for n in range(4)]
    )
    scores = collect_sorted_rows(model.score(held_out_df), "doc_id", "score")
    assert [score > 0.5 for _, score in scores] == [True, True, True, False]


def test_unseen_inflections_are_flagged_only_when_stem_repeats(spark):
    def make_text(n: int) -> str:
        inflections = (
            f"blockhead{n}x{form}" for form in range(4 if n % 10 == 0 else 1)
        )
        return " ".join([generate_text(n), *inflections])

    rows = [(n, make_text(n)) for n in range(400)]
    labels_df = labels(spark, [(n, int(n % 10 == 0)) for n in range(300)])
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    scores = collect_sorted_rows(
        model.score(documents(spark, rows[300:])), "doc_id", "score"
    )
    assert [n for n, score in scores if score >= 0.5] == list(range(300, 400, 10))


@pytest.mark.parametrize("labelled", [0, 60])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, labelled):
    docs_df = documents(
        spark, [(n, generate_text(n) if n % 3 else junk(n)) for n in range(80)]
    )
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n in range(labelled)])
    with pytest.raises(FileNotFoundError, match="no classifier"):
        load_classifier(spark, str(tmp_path))
    inputs = {
        fit_quality_model: compute_document_statistics(docs_df),
        fit_toxicity_model: docs_df,
    }
    for fit, input_df in inputs.items():
        model = fit(input_df, labels_df)
        save_classifier(spark, model, str(tmp_path))
        loaded_model = load_classifier(spark, str(tmp_path))
        assert collect_sorted_rows(loaded_model.score(input_df)) == collect_sorted_rows(
            model.score(input_df)
        )


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    labels_df = labels(spark, EDGE_CASE_LABELS)
    stats_df = compute_document_statistics(empty_df)
    toxicity_model = fit_toxicity_model(empty_df, labels_df)
    assert (
        collect_sorted_rows(fit_quality_model(stats_df, labels_df).score(stats_df))
        == []
    )
    assert collect_sorted_rows(toxicity_model.score(empty_df)) == []
    assert collect_sorted_rows(
        toxicity_model.score(documents(spark, [(1, "any words")])), "score"
    ) == [(0.5,)]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least"),
    [(quality_scores, "quality", 2, 4, 0.97), (toxicity_scores, "toxic", 0, 5, 0.94)],
)
def test_query_meets_held_out_accuracy_without_label_leakage(
    spark, sample_data, tmp_path, query, label, fold, folds, least
):
    labels_pdf = pd.read_parquet(f"{sample_data}/labels.parquet")
    labels_pdf["hidden"] = [
        zlib.crc32(str(n).encode()) % folds == fold for n in labels_pdf["doc_id"]
    ]
    labels_pdf.assign(
        **{label: labels_pdf[label] ^ labels_pdf["hidden"].astype("int32")}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")

    scores_pdf = as_pandas(query(spark, str(tmp_path))).merge(labels_pdf)
    assert (scores_pdf["held_out"] == scores_pdf["hidden"]).all()
    assert (scores_pdf["predicted"] == scores_pdf[label])[
        scores_pdf["hidden"]
    ].mean() >= least
