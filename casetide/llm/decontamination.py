"""Detect benchmark contamination with winnowing (Schleimer et al., 2003) in pure Spark SQL.

Winnowing selects the minimum of every ``window_size - ngram_size + 1`` consecutive k-gram hashes.
A benchmark window that occurs in a document produces the same hashes there, so both sides select
the same fingerprint and no shared span of ``window_size`` words is missed. Candidate matches from
the join are verified word by word against the full window, so hash collisions do not affect results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    select_keyed_texts,
    repeat_rows,
    sanitize_text,
)
from casetide.llm.execution import BROADCAST_BYTES, measure_size_bytes, store

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Fingerprints pack the hash into the high bits and the position into the low bits, so ties between
# equal hashes resolve to the leftmost position.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1

# The Bloom filter has 2 ** 21 blocks of 64 bits, which is ample for ten million fingerprints.
_BLOCK_BITS = 21


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute the overlap between each document and the benchmark.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each
    input row. A window is any ``window_size`` consecutive words of a ``benchmark_df`` item
    (``item_id``, ``text``); a shorter item forms a single window. ``n_hit`` counts the document
    words covered by a matching window, ``spans`` holds their contiguous ranges (``first``,
    ``last``, 1-based), and ``items`` lists the matching item IDs as sorted strings.

    Texts are never truncated; null and empty texts have no words. Duplicate documents get identical
    results, and rows with a null ``doc_id`` are kept. Rows sharing an ``item_id`` count as one
    item. An item with a null ID contributes matches but is not listed. An empty benchmark matches
    nothing. The benchmark index is broadcast if it fits in ``broadcast_bytes``. Otherwise, document
    fingerprints are prefiltered with a fixed-size Bloom filter before a shuffle join.
    """
    windows_df = store(_build_benchmark_windows(benchmark_df, window_size, ngram_size))
    # Shortest window that must be detected for each k. Collects at most ``ngram_size`` rows.
    min_window_sizes = (
        windows_df.groupBy(F.least(F.size("window"), F.lit(ngram_size)))
        .agg(F.min(F.size("window")))
        .collect()
    )
    row_bytes = 64 + F.aggregate(
        F.concat("window", "items"),
        F.lit(0),
        lambda acc, s: acc + 16 + F.octet_length(s),
    )
    fingerprints_df = _fingerprint_documents(
        documents_df, min_window_sizes, window_size
    )
    if measure_size_bytes(windows_df, row_bytes) <= broadcast_bytes:
        windows_df = F.broadcast(windows_df)
    else:
        fingerprints_df = _prefilter_fingerprints(fingerprints_df, windows_df)

    start = F.col("position") - F.col("offset")
    length = F.size("window")
    relative_start = F.greatest(start - F.col("context_start") + 1, F.lit(1))
    is_exact_match = (start >= 1) & (
        F.slice("context", relative_start, length) == F.col("window")
    )
    is_hit = F.col("window").isNotNull()
    is_sentinel = F.col("position").isNull()
    overlap_df = (
        fingerprints_df.join(windows_df, F.col("hash") == F.col("window_hash"), "left")
        # Use two filters so the context is sliced only for fingerprints that matched in the join.
        .filter(is_sentinel | is_hit)
        .filter(F.when(is_hit, is_exact_match).otherwise(True))
        .groupBy(*ROW_KEY, "n_words")
        .agg(
            F.count_if(is_sentinel).alias("repeats"),
            F.collect_set(F.when(is_hit, F.sequence(start, start + length - 1))).alias(
                "hit"
            ),
            F.collect_set("items").alias("items"),
        )
        .withColumns(
            {
                name: F.sort_array(F.array_distinct(F.flatten(name)))
                for name in ("hit", "items")
            }
        )
    )
    return repeat_rows(overlap_df, "repeats").select(
        *ROW_KEY,
        "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        _runs(F.col("hit")).alias("spans"),
        "items",
    )


def hash_ngrams(words: Column, ngram_size: Column) -> Column:
    """Compute a fingerprint for every ``ngram_size`` consecutive ``words``."""

    def compute_fingerprint(position):
        digest = F.xxhash64(F.slice(words, position, ngram_size))
        return digest.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

    return F.transform(_starts(words, ngram_size), compute_fingerprint)


def winnow(hashes: Column, width: int) -> Column:
    """Return the minimum of each sliding window of ``width`` hashes, deduplicated."""
    if width == 1:
        return hashes
    starts = _starts(hashes, F.lit(width))
    return F.array_distinct(
        F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, width)))
    )


def _starts(values: Column, length: Column) -> Column:
    last_start = F.size(values) - length + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(
        F.array()
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


def _extract_position(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(_POSITION_MASK).cast("int")


def _build_benchmark_windows(
    benchmark_df: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return each distinct ``window``, its ``items``, and its selected k-gram's hash and offset."""
    words, window = F.col("words"), F.col("window")
    length = F.least(F.size(words), F.lit(window_size))
    fingerprint = F.array_min(
        hash_ngrams(window, F.least(F.size(window), F.lit(ngram_size)))
    )
    return (
        benchmark_df.select(
            F.col("item_id").cast("string"), _words(sanitize_text()).alias("words")
        )
        .withColumn("start", F.explode_outer(_starts(words, length)))
        .groupBy(F.slice(words, "start", length).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .filter(F.size(window) > 0)
        .withColumns(
            {
                "window_hash": F.shiftright(fingerprint, _POSITION_BITS),
                "offset": _extract_position(fingerprint) - 1,
            }
        )
    )


def _fingerprint_documents(
    documents_df: DataFrame, min_window_sizes: list[tuple[int, int]], window_size: int
) -> DataFrame:
    """Return winnowed k-grams with context, plus a null-position sentinel row per document."""
    words = F.col("words")
    ngram_hashes = {
        f"grams_{k}": hash_ngrams(words, F.lit(k)) for k, _ in min_window_sizes
    }
    winnowed = [
        winnow(F.col(f"grams_{k}"), min_size - k + 1)
        for k, min_size in min_window_sizes
    ]
    position = _extract_position(F.col("fingerprint"))
    sentinel_hash = F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 2) + 2**62
    context_start = F.greatest(position - window_size + 1, F.lit(1))
    fingerprints = F.concat(F.array(F.lit(None).cast("bigint")), *winnowed)
    # Exploding a precomputed column stays in whole-stage codegen, avoiding a per-row copy of words.
    # explode_outer stops the optimizer from re-evaluating the column in an inferred non-empty filter.
    return (
        select_keyed_texts(documents_df)
        .select(*ROW_KEY, _words(F.col("text")).alias("words"))
        .withColumns(ngram_hashes)
        .select(*ROW_KEY, words, fingerprints.alias("fingerprints"))
        .select(*ROW_KEY, words, F.explode_outer("fingerprints").alias("fingerprint"))
        .select(
            *ROW_KEY,
            F.size(words).cast("bigint").alias("n_words"),
            F.coalesce(
                F.shiftright("fingerprint", _POSITION_BITS), sentinel_hash
            ).alias("hash"),
            position.alias("position"),
            context_start.alias("context_start"),
            F.slice(words, context_start, 2 * window_size - 1).alias("context"),
        )
    )


def _prefilter_fingerprints(
    fingerprints_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Use a Bloom filter to drop most fingerprints that match no benchmark window."""

    def block_index(column: str) -> Column:
        return F.pmod(column, F.lit(2**_BLOCK_BITS))

    def bit_mask(column: str) -> Column:
        bit_template = "shiftleft(1L, int(shiftright({}, {}) & 63))"
        return F.expr(
            " | ".join(
                bit_template.format(column, _BLOCK_BITS + shift) for shift in (0, 6)
            )
        )

    bloom_df = windows_df.groupBy(block_index("window_hash").alias("block")).agg(
        F.bit_or(bit_mask("window_hash")).alias("bits")
    )
    might_match = F.col("bits").bitwiseAND(bit_mask("hash")) == bit_mask("hash")
    return (
        fingerprints_df.join(
            F.broadcast(bloom_df), block_index("hash") == F.col("block"), "left"
        )
        .filter(might_match | F.col("position").isNull())
        .select(fingerprints_df.columns)
    )


def _runs(positions: Column) -> Column:
    """Merge sorted, distinct ``positions`` into contiguous ranges."""
    starts = F.array_except(
        positions, F.transform(positions, lambda position: position + 1)
    )
    ends = F.array_except(
        positions, F.transform(positions, lambda position: position - 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
