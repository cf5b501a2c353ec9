"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casetide.runtime import scratch_scope
from casetide.sources.store import TableStore

BatchHandler = Callable[[TableStore, DataFrame], object]

# Without a watermark, state is unbounded and would exhaust the heap, so default to RocksDB on disk.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    folder: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch, and commit its upserts together with the batch progress.

    Spark may replay the last batch after a restart; already committed batches are skipped by ID.
    The query runs every ``trigger_interval`` (e.g. "5 minutes") or, if omitted, stops after processing
    all available data. The table store and checkpoint are both under ``folder``.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, folder)
        if batch_id < get_stored_batch_count(store):
            # Spark only commits streaming state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            handler(store, batch)
        store.commit(batches=batch_id + 1)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _state_store_defaults(spark):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


def make_upsert_handler(table: str, keys: Sequence[str]) -> BatchHandler:
    """Return a handler that upserts each micro-batch of changed rows into ``table`` on ``keys``."""
    return lambda store, changes: store.upsert(table, changes, keys)


def get_stored_batch_count(store: TableStore) -> int:
    return store.progress.get("batches", 0)


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_when_caught_up(
    spark: SparkSession, query: StreamingQuery, folder: str, table: str
) -> DataFrame:
    await_termination(query)
    return TableStore(spark, folder).read(table)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = dict(_STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and each adds fixed overhead to every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
