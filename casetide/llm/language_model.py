"""Score documents with a distributed n-gram model of the corpus, with no limit on model size.

The model is never pruned, collected or broadcast. Documents are stored in blocks of a few
megabytes. Each block sends its distinct n-grams and local counts to the shards that own them, so
even the most frequent word costs one entry per block. The shards respond with corpus-wide counts,
which the block uses to build and traverse the part of the backoff automaton that it needs.

Words and n-grams are identified across blocks by 64-bit hashes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.automaton import (
    EOS_TOKEN_ID,
    BackoffAutomaton,
    Smoothing,
    hash_ngrams,
    index_ngrams,
)
from casetide.llm.corpus import select_texts
from casetide.llm.execution import (
    arrow_schema,
    pack_binary_array,
    unpack_binary_array,
    map_batches,
    map_slices,
    store,
)
from casetide.llm.hashing import hash_strings

_PSEUDOCOUNT = 0.5
_LARGE_COUNT = 255

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, tokens binary, word_hashes binary, "
    "n_tokens bigint"
)
_MESSAGE_SCHEMA = "block bigint, shard int, counts binary, large_counts binary"
_REQUEST_SCHEMA = f"{_MESSAGE_SCHEMA}, hashes binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, seen_grams bigint, sightings bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, "
    "score double"
)


def score_documents(
    documents: DataFrame,
    is_train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 3 * 2**20,
    shard_grams: int = 1_000_000,
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score all documents.

    Text is ASCII-lowercased and split on ASCII whitespace, with one EOS token per document. Each
    input row produces ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (unigram log10 probability with add-0.5 smoothing), ``score`` (log10 probability
    under the n-gram model of the given ``order``) and ``train_tokens``.

    Texts are never truncated; null or empty text is scored as a single EOS token. Null ids are
    preserved, a null ``is_train`` is treated as false, and duplicate rows are counted separately.
    Without training documents every score is 0, and empty input gives empty output.

    ``block_bytes`` and ``shard_grams`` bound task memory to roughly 50 and 80 times their values,
    respectively, and do not affect the result. Larger values produce fewer, larger messages.
    """
    input_df = select_texts(
        documents, F.coalesce(is_train, F.lit(False)).alias("trains")
    )
    blocks = map_slices(input_df, _encode_block, _BLOCK_SCHEMA, slice_bytes=block_bytes)
    blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
    total_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    num_shards = max(
        total_tokens // shard_grams,
        documents.sparkSession.sparkContext.defaultParallelism,
    )

    response_dfs = [
        store(_lookup_corpus_counts(blocks, length, num_shards))
        for length in range(1, order + 1)
    ]
    totals = response_dfs[0].agg(F.sum("seen_grams"), F.sum("sightings")).first()
    vocab_size, train_tokens = (total or 0 for total in totals)
    normalizer = train_tokens + _PSEUDOCOUNT * (vocab_size + 1)
    schema = arrow_schema(_SCORE_SCHEMA)

    def score_block(block, responses):
        tokens, _ = unpack_binary_array(block["tokens"], np.int32)
        levels = index_ngrams(tokens, order)
        counts = _align_ngram_counts(
            levels, unpack_binary_array(block["word_hashes"], np.uint64)[0], responses
        )
        unigram_probs = (counts[0] + _PSEUDOCOUNT) / normalizer
        log_probs = BackoffAutomaton(levels, counts, unigram_probs, smoothing).traverse(
            tokens
        )
        lengths = _document_lengths(tokens)
        starts = np.cumsum(lengths) - lengths
        columns = {
            "doc_id": block["doc_ids"][0].values,
            "trains": block["trains"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[0][tokens] > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs)[tokens], starts),
            "score": np.add.reduceat(log_probs, starts),
        }
        return pa.table(columns, schema)

    responses = reduce(DataFrame.union, response_dfs).drop("seen_grams", "sightings")
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))


def _encode_block(rows: pa.RecordBatch) -> dict[str, list]:
    """Encode a batch of documents as a single row with block-local token ids."""
    # Appending a space to each text produces a trailing empty word, which serves as the EOS token.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(rows["text"].cast(pa.string())))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, "", " ")
    )
    words = pa.concat_arrays(
        [pa.array([""]), pc.ascii_split_whitespace(terminated).flatten()]
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return {
        "doc_ids": [rows["doc_id"].to_pylist()],
        "trains": [rows["trains"].to_pylist()],
        "tokens": [encoded.indices.to_numpy()[1:].tobytes()],
        "word_hashes": [hash_strings(vocabulary).tobytes()],
        "n_tokens": [len(words) - 1],
    }


def _document_lengths(tokens: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(tokens == EOS_TOKEN_ID), prepend=-1)


def _lookup_corpus_counts(blocks: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return the training counts of each block's n-grams, split by shard and sorted by hash.

    Shards are range-partitioned by hash. ``seen_grams`` sums to the number of distinct n-grams in
    the training data, and ``sightings`` to their total number of occurrences.
    """
    schema = arrow_schema(_RESPONSE_SCHEMA)

    def build_requests(batches):
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            tokens, _ = unpack_binary_array(block["tokens"], np.int32)
            levels = index_ngrams(tokens, length)
            hashes = hash_ngrams(
                levels, unpack_binary_array(block["word_hashes"], np.uint64)[0]
            )
            train_mask = np.repeat(
                block["trains"][0].as_py(), _document_lengths(tokens)
            )
            train_ngram_ids = levels[-1].at[train_mask]
            counts = np.bincount(
                train_ngram_ids[train_ngram_ids >= 0], minlength=len(hashes)
            )
            sort_indices = np.argsort(hashes)
            hashes = hashes[sort_indices]
            counts = counts[sort_indices]
            shard_ids = ((hashes >> 32) * num_shards >> 32).astype(np.int32)
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
            yield {
                "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "shard": shard_ids[offsets[:-1]],
                "hashes": pack_binary_array(hashes, offsets),
                **_pack_counts(counts, offsets),
            }

    def build_responses(requests):
        hashes, offsets = unpack_binary_array(requests["hashes"], np.uint64)
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        totals = np.bincount(ngram_ids, _unpack_counts(requests)).astype(np.int64)
        is_first = np.arange(len(requests)) == 0
        columns = {
            "block": requests["block"],
            "shard": requests["shard"],
            **_pack_counts(totals[ngram_ids], offsets),
            "seen_grams": is_first * np.count_nonzero(totals),
            "sightings": is_first * totals.sum(),
        }
        return pa.table(columns, schema)

    requests = map_batches(blocks.drop("doc_ids"), build_requests, _REQUEST_SCHEMA)
    by_shard = requests.repartitionById(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(build_responses, _RESPONSE_SCHEMA).withColumn(
        "length", F.lit(length)
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, storing the few that overflow in ``large_counts``."""
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "counts": pack_binary_array(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets
        ),
        "large_counts": pack_binary_array(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = unpack_binary_array(messages["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = unpack_binary_array(
        messages["large_counts"], np.int64
    )[0]
    return counts


def _align_ngram_counts(
    levels: list, word_hashes: np.ndarray, responses: pa.Table
) -> list[np.ndarray]:
    """Reorder hash-sorted corpus counts by block-local n-gram id, with one array per length."""
    sorted_responses = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    flat_counts = _unpack_counts(sorted_responses)
    offsets = np.cumsum([len(level.word) for level in levels])
    counts = []
    for length, level_counts in enumerate(np.split(flat_counts, offsets[:-1]), start=1):
        counts.append(np.empty_like(level_counts))
        counts[-1][np.argsort(hash_ngrams(levels[:length], word_hashes))] = level_counts
    return counts
