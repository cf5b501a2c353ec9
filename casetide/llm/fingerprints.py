"""Fingerprint documents by their Lempel-Ziv phrases (Raff and Nicholas, 2017).

Each text is parsed into LZ78 phrases. Two texts that compress well together share many phrases,
and bottom-k MinHash signatures of their phrase sets estimate that overlap.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.corpus import sanitize_text
from casetide.llm.execution import map_slices
from casetide.llm.hashing import hash_strings

SIGNATURE_SIZE = 128


def phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of ``text`` by repeatedly consuming the shortest unseen prefix."""
    seen, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def phrase_signature(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the ``size`` smallest distinct 32-bit phrase hashes in ascending order."""
    hashes = np.sort(hash_strings(phrases(text)).astype(np.uint32))
    distinct_hashes = np.concatenate(
        [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
    )
    return distinct_hashes[:size].astype(np.int64)


def fingerprint_texts(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Return the ``keep`` columns and the ``phrase_signature`` of each text column for every row.

    ``columns`` maps text columns to output column names, by default ``text`` to ``fingerprint``.
    An output column replaces a ``keep`` column of the same name. Texts are never truncated, and
    identical texts get identical fingerprints. Null or empty text gives an empty fingerprint. Null
    ids and duplicate rows are preserved, and empty input gives empty output. No shuffle is needed.
    """
    columns = columns or {"text": "fingerprint"}
    output_cols = list(columns.values())
    keep = [name for name in keep if name not in output_cols]
    input_df = df.select(
        *keep,
        *(sanitize_text(text_col).alias(name) for text_col, name in columns.items())
    )

    def fingerprint_batch(batch):
        encoded = pa.concat_arrays(
            [batch[name] for name in output_cols]
        ).dictionary_encode()
        signatures = [
            phrase_signature(text.as_py(), size) for text in encoded.dictionary
        ]
        row_signatures = pa.array(signatures).take(encoded.indices)
        num_rows = len(batch)
        fingerprints = {
            name: row_signatures.slice(i * num_rows, num_rows)
            for i, name in enumerate(output_cols)
        }
        return {name: batch[name] for name in keep} | fingerprints

    schema_df = input_df.withColumns(
        {name: F.lit(None).cast("array<bigint>") for name in output_cols}
    )
    return map_slices(
        input_df,
        fingerprint_batch,
        schema_df.schema.toNullable().toDDL(),
        column=output_cols[0],
    )


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given ``size``.

    The result is exact when the union has at most ``size`` phrases, and is 1 for two empty texts.
    """
    min_hashes = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    shared_hashes = F.array_intersect(min_hashes, F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(F.size(shared_hashes), F.size(min_hashes)), F.lit(1.0)
    )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per hash."""
    digits = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(digits, ""))
