"""Remove lines shared by many documents, using an index that supports inserts and deletes.

The index has three tables. ``members`` lists the line digests of each document, so that a document
can be deleted by id alone. ``references`` holds the exact document frequency of each line.
``filters`` has one cuckoo filter per shard, containing the lines that have reached the threshold.

Each commit appends signed deltas to the first two tables, and updates the filters only for lines
that cross the threshold. Texts are probed against broadcast filters map-side, and only the matches
are shuffled and joined with the exact counts to eliminate false positives.
"""

import hashlib
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.corpus import ROW_KEY, select_keyed_texts
from casetide.llm.cuckoo import CuckooFilter
from casetide.llm.execution import (
    BROADCAST_BYTES,
    arrow_schema,
    broadcast_if_small,
    add_to_worker_pythonpath,
    frugal_writes,
    map_slices,
    store,
)
from casetide.operators.joins import null_safe_join
from casetide.runtime import create_small_dataframe
from casetide.sources.filesystem import Journal

_TABLE_SCHEMAS = {
    "members": "doc_id bigint, text_hash bigint, digests array<binary>, sign int",
    "references": "digest binary, documents bigint",
    "filters": "shard int, content binary",
}


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. A line is removed if it
    then has at least ``min_length`` code points and occurs in at least ``min_documents`` documents.
    One task updates each shard's filter, so size ``shards`` for a few million frequent lines each.
    """

    min_documents: int = 10
    min_length: int = 1
    shards: int = 256
    fingerprint_bits: int = 32

    def __post_init__(self):
        if (
            self.min_documents < 1
            or self.shards < 1
            or not 1 <= self.fingerprint_bits <= 32
        ):
            raise ValueError(f"unusable settings: {self}")

    def digests(self, text: str) -> list[bytes | None]:
        """Return the 128-bit SHA-256 prefix of each normalised line, or None if it is too short."""
        keys = (line.strip(" \t\n\v\f\r") for line in text.split("\n"))
        return [
            (
                hashlib.sha256(key.encode().lower()).digest()[:16]
                if len(key) >= self.min_length
                else None
            )
            for key in keys
        ]

    def distinct_digests(self, batch: pa.RecordBatch) -> list[set[bytes]]:
        return [set(self.digests(text)) - {None} for text in batch["text"].to_pylist()]


@dataclass(frozen=True)
class _BroadcastFilters:
    """Per-shard filters broadcast to executors. None marks a filter over the size budget."""

    filters: dict[int, CuckooFilter | None]
    shards: int

    def suspects(self, digests: Iterable[bytes | None]) -> set[bytes]:
        """Return the ``digests`` that may be frequent, with no false negatives."""
        by_shard, candidates = defaultdict(list), set()
        for digest in set(digests) - {None}:
            by_shard[zlib.crc32(digest) % self.shards].append(digest)
        for shard in by_shard.keys() & self.filters.keys():
            probes = by_shard[shard]
            cuckoo = self.filters[shard]
            candidates.update(
                compress(probes, cuckoo.contains(probes)) if cuckoo else probes
            )
        return candidates


class LineIndex:
    """An incremental index of a corpus's lines, stored in ``folder``. Each update is atomic.

    Documents are keyed by id and text: duplicate rows count once, and null is a valid id. An
    existing index keeps the settings it was created with. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: LineSettings | None = None
    ):
        self._spark, self._folder = spark, folder
        self._journal = Journal(spark, f"{folder}/journal")
        saved = self._journal.latest.get("settings")
        self.settings = LineSettings(**saved) if saved else settings or LineSettings()
        if settings not in (None, self.settings):
            raise ValueError(f"{folder} was made with {self.settings}")

    def insert(self, documents: DataFrame) -> None:
        """Index the lines of ``documents``, skipping documents that are already indexed."""
        settings = self.settings

        def hash_lines(batch):
            digests = [
                list(doc_digests) for doc_digests in settings.distinct_digests(batch)
            ]
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digests": digests,
            }

        ddl = "doc_id bigint, text_hash bigint, digests array<binary>"
        incoming = map_slices(
            select_keyed_texts(documents), hash_lines, ddl
        ).dropDuplicates([*ROW_KEY])
        existing = _get_active_documents(self._table("members")).select(*ROW_KEY)
        self._commit(null_safe_join(incoming, existing, ROW_KEY, "anti"), sign=1)

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete documents from the index by ``doc_id``. Unknown ids are ignored."""
        ids = doc_ids.select(F.col("doc_id").cast("bigint")).distinct()
        entries = null_safe_join(self._table("members"), ids, ["doc_id"], "semi")
        self._commit(_get_active_documents(entries), sign=-1)

    def compact(self) -> None:
        """Merge all commits into one, so that reads do not slow down as deltas accumulate."""
        commit_id = f"change-{uuid.uuid4().hex}"
        members = _get_active_documents(self._table("members")).withColumn(
            "sign", F.lit(1)
        )
        self._write("members", commit_id, members)
        self._write("references", commit_id, self.reference_counts())
        self._journal.append(
            self._journal.latest | {"members": [commit_id], "references": [commit_id]}
        )

    def reference_counts(self) -> DataFrame:
        """Return the exact number of ``documents`` currently containing each line ``digest``."""
        return _filter_by_document_frequency(self._table("references"), 1)

    def strip(
        self, documents: DataFrame, filter_bytes: int = 4 * BROADCAST_BYTES
    ) -> DataFrame:
        """Remove frequent lines; return ``doc_id``, ``text``, ``n_lines``, ``n_dropped`` per row.

        The documents need not be indexed. Texts of any length are split on line feeds; a null or
        empty text counts as one empty line. Empty input gives empty output. At most
        ``filter_bytes`` of filters are broadcast; lines in the remaining shards fall back to an
        exact lookup, with the same result.
        """
        settings = self.settings
        keyed_texts = select_keyed_texts(documents)
        filters = self._spark.sparkContext.broadcast(self._screen(filter_bytes))

        def find_candidates(batch):
            digests = settings.distinct_digests(batch)
            candidates = filters.value.suspects(chain.from_iterable(digests))
            matches = [list(doc_digests & candidates) for doc_digests in digests]
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": matches,
            }

        def drop_lines(batch):
            texts = batch["text"].to_pylist()
            digests = [settings.digests(text) for text in texts]
            candidates = filters.value.suspects(chain.from_iterable(digests))
            retained_lines = []
            for text, keys, false_matches in zip(
                texts, digests, batch["refuted"].to_pylist()
            ):
                frequent = candidates.intersection(keys).difference(false_matches or ())
                retained_lines.append(
                    list(
                        compress(
                            text.split("\n"), (key not in frequent for key in keys)
                        )
                    )
                )
            return {
                "doc_id": batch["doc_id"],
                "text": ["\n".join(lines) for lines in retained_lines],
                "n_lines": [len(keys) for keys in digests],
                "n_dropped": [
                    len(keys) - len(lines)
                    for keys, lines in zip(digests, retained_lines)
                ],
            }

        candidates = map_slices(
            keyed_texts,
            find_candidates,
            "doc_id bigint, text_hash bigint, digest array<binary>",
        ).withColumn("digest", F.explode("digest"))
        frequent = _filter_by_document_frequency(
            self._table("references"), settings.min_documents
        )
        false_positives = store(
            null_safe_join(candidates, frequent, ["digest"], "anti")
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("digest").alias("refuted"))
        )
        false_positives = broadcast_if_small(
            false_positives, 64 + 24 * F.size("refuted")
        )
        return map_slices(
            null_safe_join(keyed_texts, false_positives, ROW_KEY, "left"),
            drop_lines,
            "doc_id bigint, text string, n_lines bigint, n_dropped bigint",
        )

    def _commit(self, members: DataFrame, sign: int) -> None:
        commit_id = f"change-{uuid.uuid4().hex}"
        threshold = self.settings.min_documents
        members = self._write(
            "members", commit_id, members.withColumn("sign", F.lit(sign))
        )
        lines = members.select(F.explode("digests").alias("digest"), "sign")
        deltas = self._write(
            "references",
            commit_id,
            lines.groupBy("digest").agg(F.sum("sign").alias("documents")),
        )
        existing = self._table("references")
        counts = _filter_by_document_frequency(
            existing.join(deltas, "digest", "semi"), 1
        ).toDF("digest", "before")
        previous_count = F.coalesce("before", F.lit(0))
        filter_updates = (
            deltas.join(counts, "digest", "left")
            .withColumn("enters", previous_count + F.col("documents") >= threshold)
            .filter(F.col("enters") != (previous_count >= threshold))
        )
        frequent = _filter_by_document_frequency(
            existing.unionByName(deltas), threshold
        )
        self._write("filters", commit_id, self._next_filters(filter_updates, frequent))
        commit_ids = [*self._journal.latest.get("members", []), commit_id]
        state = {
            "members": commit_ids,
            "references": commit_ids,
            "filters": [commit_id],
        }
        self._journal.append(state | {"settings": asdict(self.settings)})

    def _next_filters(self, updates: DataFrame, frequent: DataFrame) -> DataFrame:
        """Apply ``updates``, rebuilding overflowed filters from ``frequent`` with more capacity."""
        filters = store(_update_filters(self._table("filters"), updates, self.settings))
        overflowed = filters.filter(F.col("content").isNull())
        if shards := [row.shard for row in overflowed.collect()]:
            inserts = frequent.filter(
                (F.crc32("digest") % self.settings.shards).isin(shards)
            )
            inserts = inserts.withColumn("enters", F.lit(True))
            return filters.dropna().union(
                _update_filters(overflowed, inserts, self.settings)
            )
        return filters

    def _screen(self, filter_bytes: int) -> _BroadcastFilters:
        stored = self._table("filters")
        sizes = dict(
            sorted(stored.select("shard", F.octet_length("content")).collect())
        )
        broadcast_shards = [
            s
            for s, total in zip(sizes, accumulate(sizes.values()))
            if total <= filter_bytes
        ]
        filters = {
            shard: CuckooFilter(content, self.settings.fingerprint_bits)
            for shard, content in stored.filter(
                F.col("shard").isin(broadcast_shards)
            ).collect()
        }
        return _BroadcastFilters(dict.fromkeys(sizes) | filters, self.settings.shards)

    def _table(self, name: str) -> DataFrame:
        paths = [
            f"{self._folder}/{name}/{commit_id}"
            for commit_id in self._journal.latest.get(name, [])
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], _TABLE_SCHEMAS[name])
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(*paths)

    def _write(self, name: str, commit_id: str, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{name}/{commit_id}"
        with frugal_writes(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(path)


def _get_active_documents(entries: DataFrame) -> DataFrame:
    net_entries = entries.groupBy(*ROW_KEY).agg(
        F.first("digests").alias("digests"), F.sum("sign").alias("sign")
    )
    return net_entries.filter(F.col("sign") > 0).drop("sign")


def _filter_by_document_frequency(
    references: DataFrame, min_documents: int
) -> DataFrame:
    counts = references.groupBy("digest").agg(F.sum("documents").alias("documents"))
    return counts.filter(F.col("documents") >= min_documents)


def _update_filters(
    filters: DataFrame, updates: DataFrame, settings: LineSettings
) -> DataFrame:
    """Insert each ``digest`` if ``enters``, otherwise delete it. Overflowed filters become null."""
    add_to_worker_pythonpath(filters.sparkSession)
    schema = arrow_schema(_TABLE_SCHEMAS["filters"])
    bits = settings.fingerprint_bits

    def update_shard(key, stored, changes):
        inserts = changes["digest"].filter(changes["enters"]).to_pylist()
        if content := next(iter(stored["content"].to_pylist()), None):
            cuckoo = CuckooFilter(content, bits)
            cuckoo.delete(
                changes["digest"].filter(pc.invert(changes["enters"])).to_pylist()
            )
            content = cuckoo.to_bytes() if cuckoo.insert(inserts) else None
        else:
            content = CuckooFilter.holding(inserts, bits).to_bytes()
        return pa.table({"shard": [key[0].as_py()], "content": [content]}, schema)

    shard = (F.crc32("digest") % settings.shards).cast("int").alias("shard")
    changes = updates.select(shard, "digest", "enters").groupBy("shard")
    return (
        filters.groupBy("shard")
        .cogroup(changes)
        .applyInArrow(update_shard, _TABLE_SCHEMAS["filters"])
    )
