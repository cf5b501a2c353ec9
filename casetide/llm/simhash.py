"""Group near-duplicate documents by the SimHash (Charikar, 2002) of their word shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.components import connected_components
from casetide.llm.corpus import ROW_KEY, select_keyed_texts, row_struct, exclude_rows
from casetide.llm.execution import broadcast_if_small, map_slices, store
from casetide.llm.hashing import hash_strings
from casetide.llm.popcount_grid import find_hamming_links
from casetide.operators.joins import null_safe_join

_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = hash_strings(map(b" ".join, shingles), _SEED)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each input row to a connected component of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``leads``. Fingerprints
    are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the component, and ``leads`` flags that document as the representative, with ties
    broken by ``text_hash``. Null ids sort last, so ``component_id`` is null only if all ids in the
    component are null.

    Texts are never truncated; null and empty texts have fingerprint 0. Duplicate rows get identical
    results, and empty input produces empty output. Fingerprints are deduplicated before the
    similarity search, so exact duplicates do not increase its cost.
    """

    def compute_fingerprints(batch):
        fingerprints = [
            simhash(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.binary())
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": fingerprints,
        }

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    fingerprinted = store(
        map_slices(select_keyed_texts(documents), compute_fingerprints, schema)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), *ROW_KEY)
    vertices = store(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    roots = connected_components(find_hamming_links(vertices, max_distance)).toDF(
        "fingerprint", "root"
    )
    vertices = store(
        vertices.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives = vertices.groupBy("root").agg(F.min("leader").alias("leader"))
    assignments = null_safe_join(
        vertices.drop("leader"), representatives, ["root"], "inner"
    )
    return null_safe_join(fingerprinted, assignments, ["fingerprint"], "inner").select(
        *ROW_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    If several rows share the representative's id and text, keep the one whose JSON sorts first.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = store(
        groups.groupBy(*ROW_KEY, "leads")
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_rows = exclude_rows(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("leads").select(*ROW_KEY)
    if tied_keys.isEmpty():
        return unique_rows
    keyed_rows = select_keyed_texts(documents, row_struct(documents)).drop("text")
    deduplicated = (
        null_safe_join(keyed_rows, broadcast_if_small(tied_keys), ROW_KEY, "semi")
        .groupBy(*ROW_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))
