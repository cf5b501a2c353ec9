"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Document tokens are concatenated and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot, its position in training order. Each shard stores a range of slots at a fixed
stride, so a trainer can read the files sequentially and resume from just a slot number.
"""

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.corpus import select_texts
from casetide.llm.execution import (
    frugal_writes,
    map_batches,
    runs,
    slice_batches,
    store,
)
from casetide.llm.permutation import training_slots
from casetide.llm.tokenization import Vocabulary
from casetide.sources import filesystem

_MANIFEST_FILE = "manifest.json"
_MAX_SHARD_BYTES = 512 * 2**20
_RUN_BYTES = 8 * 2**20

_RUN_SCHEMA = (
    "part string, start bigint, n_tokens bigint, tokens binary, doc_ids array<bigint>, "
    "stops array<bigint>"
)
_FRAGMENT_SCHEMA = (
    "slot bigint, sequence bigint, start bigint, tokens binary, doc_ids array<bigint>"
)
_INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard string, byte_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, sha256 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for locating a slot's tokens, saved as the output directory's manifest."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str
    phases: int
    vocabulary_sha256: str
    index: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard_id, position = divmod(slot, self.shard_sequences)
        return f"shard-{shard_id:07d}.bin", position * self.stride


def file_order_key(documents: DataFrame) -> Column | None:
    """Return a ``part`` sort key that preserves file order, or None without file metadata."""
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return F.format_string("%s %020d", metadata.file_path, metadata.file_block_start)


def write_token_shards(
    documents: DataFrame,
    shard_dir: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    key: str = "casetide",
    phases: int = 1,
    part: Column | None = None,
    shard_sequences: int | None = None,
    num_passes: int = 2,
) -> DataFrame:
    """Write the shards, their index and then the manifest to a new ``shard_dir``; return the index.

    The index has one row per sequence: ``slot``, ``sequence`` (its position before shuffling),
    ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), ``doc_ids`` and ``sha256``.

    Documents are packed in input order: by the string column ``part`` if given (see
    ``file_order_key``), then by partition. Sequences are shuffled globally by default. With several
    ``phases``, each contiguous phase is shuffled independently, which preserves a curriculum.
    Shards are written in up to ``num_passes`` passes, each shuffling only its own shards' tokens.

    Every row is written without truncation, including null ids and duplicate rows. A null or empty
    text produces only the end-of-document token, which also pads the last sequence. Empty input
    produces no shards. Executors write each shard to a temporary file through Arrow's filesystem
    API and rename it once complete.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, f"{shard_dir}/{_MANIFEST_FILE}"):
        raise FileExistsError(f"{shard_dir} already holds token shards")
    partition_id = F.format_string("%010d", F.spark_partition_id())
    part = partition_id if part is None else F.concat_ws(" ", part, partition_id)
    token_runs = store(
        _tokenize(select_texts(documents, part.alias("part")), vocabulary)
    )

    # Only one value per input split is collected and broadcast, regardless of split size.
    part_sizes = dict(
        sorted(token_runs.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    part_offsets = spark.sparkContext.broadcast(
        dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    )
    num_tokens = sum(part_sizes.values())
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokens_per_shard = min(
        num_tokens // num_partitions, _MAX_SHARD_BYTES // vocabulary.dtype.itemsize
    )
    layout = ShardLayout(
        tokens=num_tokens,
        sequence_length=sequence_length,
        shard_sequences=shard_sequences or tokens_per_shard // sequence_length + 1,
        dtype=vocabulary.dtype.str,
        end_id=vocabulary.end_id,
        key=key,
        phases=phases,
        vocabulary_sha256=vocabulary.sha256,
        index=f"index-{uuid.uuid4().hex}",
    )

    uri = filesystem.qualify_path(spark, shard_dir)
    index_path = f"{shard_dir}/{layout.index}"
    all_shard_ids = np.arange(max(layout.shards, 1))
    for shard_ids in np.array_split(all_shard_ids, min(num_passes, len(all_shard_ids))):
        shard_range = range(shard_ids[0], shard_ids[-1] + 1)
        target_partition = (
            F.expr(f"slot div {layout.shard_sequences}") - shard_range.start
        )
        fragments = (
            _split_into_fragments(token_runs, part_offsets, layout, shard_range)
            .repartitionById(len(shard_range), target_partition.cast("int"))
            .sortWithinPartitions("slot", "start")
        )
        entries = map_batches(
            fragments,
            lambda batches: _write_shards(batches, uri, layout),
            _INDEX_SCHEMA,
        )
        with frugal_writes(spark):
            entries.write.mode("append").parquet(index_path)
    filesystem.write_json(spark, f"{shard_dir}/{_MANIFEST_FILE}", asdict(layout))
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_layout(shard_dir: str) -> ShardLayout:
    fs, path = pyarrow.fs.FileSystem.from_uri(shard_dir)
    with fs.open_input_stream(f"{path}/{_MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``."""
    fs, path = pyarrow.fs.FileSystem.from_uri(shard_dir)
    layout = read_layout(shard_dir)
    locations = map(layout.locate, range(first_slot, layout.sequences))
    for name, shard_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{path}/{name}") as shard:
            for _, offset in shard_locations:
                yield np.frombuffer(shard.read_at(layout.stride, offset), layout.dtype)


def _tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each run of consecutive documents into a row with its ``start`` offset in its part."""
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches):
        next_offsets = Counter()
        for batch in slice_batches(batches, "text", _RUN_BYTES):
            for run in runs(
                batch, batch["part"].dictionary_encode().indices.to_numpy()
            ):
                part = run["part"][0].as_py()
                token_ids, end_offsets = broadcast_vocabulary.value.encode(run["text"])
                yield {
                    "part": [part],
                    "start": [next_offsets[part]],
                    "n_tokens": [len(token_ids)],
                    "tokens": [token_ids.tobytes()],
                    "doc_ids": [run["doc_id"].to_pylist()],
                    "stops": [end_offsets],
                }
                next_offsets[part] += len(token_ids)

    return map_batches(documents, tokenize, _RUN_SCHEMA)


def _split_into_fragments(
    token_runs: DataFrame,
    part_offsets: Broadcast,
    layout: ShardLayout,
    shard_range: range,
) -> DataFrame:
    """Split token runs at sequence boundaries, keeping the fragments in ``shard_range``."""
    length = layout.sequence_length

    def split_runs(batches):
        for run in _iter_records(batches):
            token_ids = np.frombuffer(run["tokens"], layout.dtype)
            run_offset = part_offsets.value[run["part"]] + run["start"]
            sequences = np.arange(
                run_offset // length, (run_offset + len(token_ids) - 1) // length + 1
            )
            slots = training_slots(
                sequences, layout.sequences, layout.key, layout.phases
            )
            shard_ids = slots // layout.shard_sequences
            in_range = (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
            starts = np.maximum(sequences[in_range] * length - run_offset, 0)
            stops = np.minimum(
                (sequences[in_range] + 1) * length - run_offset, len(token_ids)
            )
            first_docs = np.searchsorted(run["stops"], starts, "right")
            last_docs = np.searchsorted(run["stops"], stops, "left")
            yield {
                "slot": slots[in_range],
                "sequence": sequences[in_range],
                "start": run_offset + starts,
                "tokens": [
                    token_ids[start:stop].tobytes()
                    for start, stop in zip(starts, stops)
                ],
                "doc_ids": [
                    run["doc_ids"][first : last + 1]
                    for first, last in zip(first_docs, last_docs)
                ],
            }

    return map_batches(token_runs, split_runs, _FRAGMENT_SCHEMA)


def _write_shards(
    batches: Iterable[pa.RecordBatch], shard_dir: str, layout: ShardLayout
) -> Iterator[dict[str, list]]:
    """Stream sorted fragments into their shards. Idempotent: a retry writes the same bytes."""
    fs, path = pyarrow.fs.FileSystem.from_uri(shard_dir)
    for name, fragments in groupby(
        _iter_records(batches), lambda fragment: layout.locate(fragment["slot"])[0]
    ):
        temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=2**20) as shard:
            sequences = (
                list(group) for _, group in groupby(fragments, itemgetter("slot"))
            )
            for sequence_batch in batched(sequences, 1024):
                entries = [
                    _write_sequence(shard, sequence, layout)
                    for sequence in sequence_batch
                ]
                yield {
                    column: [entry[column] for entry in entries]
                    for column in entries[0]
                }
        fs.move(temp_path, f"{path}/{name}")


def _write_sequence(
    shard: pa.NativeFile, fragments: list[dict], layout: ShardLayout
) -> dict:
    token_ids = np.frombuffer(
        b"".join(fragment["tokens"] for fragment in fragments), layout.dtype
    )
    padded = np.full(layout.sequence_length, layout.end_id, layout.dtype)
    padded[: len(token_ids)] = token_ids
    shard.write(padded.tobytes())
    name, offset = layout.locate(fragments[0]["slot"])
    return {
        "slot": fragments[0]["slot"],
        "sequence": fragments[0]["sequence"],
        "shard": name,
        "byte_offset": offset,
        "n_tokens": len(token_ids),
        "doc_ids": [doc_id for fragment in fragments for doc_id in fragment["doc_ids"]],
        "sha256": hashlib.sha256(padded).hexdigest(),
    }


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, "tokens"):
        yield from batch.to_pylist()
