"""Score the toxicity of documents with a factorization machine over hashed terms.

A term is the hash of a word, a stem, or a stem that recurs in the text. Recurring stems distinguish
unseen inflections of abusive words from coincidental matches in long documents. Each term has a
linear weight and a few latent factors, whose inner products model pairwise interactions: an insult
and a group name can be harmless separately but toxic together, which a linear model cannot capture.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.corpus import binary_labels, select_keyed_texts, select_texts
from casetide.llm.execution import broadcast_if_small, map_slices, store
from casetide.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from casetide.llm.hashing import hash_strings

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (4, 6)

# A stem is recurring if it prefixes at least this fraction of a text's words, and at least two.
_RECURRING_FRACTION = 0.005

# Texts whose smallest hashes match in any band are candidate pairs. A pair is a near-duplicate if
# the Jaccard similarity of their terms reaches the threshold.
_SKETCH_BANDS = 8
_SKETCH_TERMS = 4
_DUPLICATE_JACCARD_THRESHOLD = 0.8


def hashed_terms(text: str) -> np.ndarray:
    """Return the sorted hashes of the text's distinct words, short stems and recurring stems.

    Case-insensitive. Only words get negative hashes, so the smallest are specific to the text.
    """
    words = _WORD_PATTERN.findall(text.lower())
    stem_counts = [
        Counter([word[:n] for word in words if len(word) > n]) for n in _STEM_LENGTHS
    ]
    min_count = max(2, len(words) * _RECURRING_FRACTION)
    recurring = [
        stem
        for counts in stem_counts
        for stem, count in counts.items()
        if count >= min_count
    ]
    word_hashes, *stem_hashes = (
        (hash_strings(strings, seed) >> 33).astype(np.int32)
        for seed, strings in enumerate([set(words), stem_counts[0], recurring])
    )
    terms = np.sort(np.concatenate([~word_hashes, *stem_hashes]))
    return np.concatenate([terms[:1], terms[1:][terms[1:] != terms[:-1]]])


def _places(terms: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map sorted ``terms`` to indices in the sorted ``vocabulary``, dropping unknown terms."""
    indices = np.searchsorted(vocabulary, terms)
    indices = indices[indices < len(vocabulary)]
    return indices[vocabulary[indices] == terms[: len(indices)]].astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``score`` (toxicity probability) for each input row.

        Texts are never truncated; null and empty texts are scored by the bias alone. Null ids and
        duplicate rows are preserved, and empty input produces empty output. Requires no shuffle.
        """

        def score_batch(batch):
            doc_terms = map(hashed_terms, batch["text"].to_pylist())
            indices = [_places(terms, self.vocabulary) for terms in doc_terms]
            scores = self.machine.probabilities(
                SparseRows(indices, len(self.vocabulary))
            ).round(9)
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "score": scores,
            }

        schema = "doc_id bigint, text_hash bigint, score double"
        return map_slices(select_keyed_texts(documents), score_batch, schema)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 50_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    At most ``max_rows`` are sampled by id hash. Terms are hashed in Spark, and training holds four
    bytes per term per row in memory. The vocabulary is uncapped: every term in at least two rows
    gets a weight and factors. A term found in a single row could only memorize that row.

    Exact and near-duplicates count once; otherwise every word of a heavily duplicated toxic text
    would be learned as toxic. A row is dropped only if a retained row has the same label and their
    terms have a Jaccard similarity of at least 0.8. Null ids and other label values are ignored,
    and multiple labels for an id are averaged. With no labelled rows, every score is 0.5.
    """
    sample = store(
        binary_labels(labels, label)
        .join(select_texts(documents).select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id", F.lit(training.seed)), "doc_id")
        .limit(max_rows)
    )

    def extract_terms(batch):
        terms = [hashed_terms(text) for text in batch["text"].to_pylist()]
        return {"label": batch["label"], "terms": terms}

    labelled = select_texts(documents).join(broadcast_if_small(sample), "doc_id")
    examples = map_slices(labelled, extract_terms, "label double, terms array<int>")
    rows, targets = _deduplicate_examples(*_collect_examples(examples))
    vocabulary = _find_shared_terms(rows)
    rows = [_places(terms, vocabulary) for terms in rows]
    doc_counts, toxic_counts = np.zeros((2, len(vocabulary)))
    for indices, target in zip(rows, targets):
        doc_counts[indices] += 1
        toxic_counts[indices] += target
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(rows, targets, doc_counts, toxic_counts, training),
    )


def _collect_examples(examples: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect terms and labels to the driver, in an order independent of partitioning."""
    table = examples.toArrow()
    rows = [terms.values.to_numpy() for terms in table["terms"]]
    labels = table["label"].to_numpy()
    order = np.lexsort([labels, hash_strings(terms.tobytes() for terms in rows)])
    return [rows[index] for index in order], labels[order]


def _deduplicate_examples(
    rows: list[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Drop rows that are near-duplicates of the last retained row in any of their sketch buckets."""
    latest_by_sketch, retained_indices = {}, []
    for index, (terms, label) in enumerate(zip(rows, labels.tolist())):
        bands = terms % _SKETCH_BANDS
        sketches = [
            hash((label, band, *terms[bands == band][:_SKETCH_TERMS].tolist()))
            for band in range(_SKETCH_BANDS)
        ]
        candidates = {
            latest_by_sketch[sketch]
            for sketch in sketches
            if sketch in latest_by_sketch
        }
        if not any(
            _are_near_duplicates(terms, rows[candidate]) for candidate in candidates
        ):
            retained_indices.append(index)
            latest_by_sketch.update(dict.fromkeys(sketches, index))
    return [rows[index] for index in retained_indices], labels[retained_indices]


def _are_near_duplicates(first: np.ndarray, second: np.ndarray) -> bool:
    overlap = len(np.intersect1d(first, second, assume_unique=True))
    return overlap >= _DUPLICATE_JACCARD_THRESHOLD * (
        len(first) + len(second) - overlap
    )


def _find_shared_terms(rows: list[np.ndarray]) -> np.ndarray:
    """Return the sorted terms that occur in more than one row."""
    terms, doc_counts = pa.chunked_array(rows, pa.int32()).value_counts().flatten()
    return np.sort(terms.to_numpy()[doc_counts.to_numpy() > 1])
