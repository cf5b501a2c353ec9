"""Helpers for intermediate tables, size-checked broadcasts and size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.runtime import materialize

BROADCAST_BYTES = 64 * 2**20
SLICE_BYTES = 4 * 2**20

Columns = Mapping[str, object]

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def frugal_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write."""
    original_conf = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    try:
        for key, value in _WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it is computed once and survives executor loss."""
    with frugal_writes(df.sparkSession):
        return materialize(df)


def measure_size_bytes(df: DataFrame, row_bytes: Column | int) -> int:
    return df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; larger ones use a shuffle join."""
    return (
        F.broadcast(df) if measure_size_bytes(df, row_bytes) <= BROADCAST_BYTES else df
    )


def add_to_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library's location on the driver to the Python workers' ``PYTHONPATH``.

    This works for a checkout on one machine or a shared filesystem. Otherwise, use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield named columns matching ``ddl``."""
    add_to_worker_pythonpath(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches):
        for columns in func(batches):
            yield from pa.table(columns, schema).to_batches()

    return df.mapInArrow(process_partition, ddl)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``slice_bytes`` of ``column`` data."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column, slice_bytes)), ddl
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by size. A slice may exceed ``slice_bytes``, but by less than its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        yield from runs(batch, (np.cumsum(sizes) - sizes) // slice_bytes)


def runs(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices of consecutive rows with equal ``keys``."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for start, end in pairwise([0, *boundaries, len(keys)]):
        if end > start:
            yield batch.slice(start, end - start)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and their offsets. Inverse of ``pack_binary_array``."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
