"""Runtime utilities for shared storage, DataFrame materialization and concurrent Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.sources.filesystem import ScratchFolder

T = TypeVar("T")

_scratch_owner: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casetide-"))
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/casetide"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given; otherwise a unique path for the job in the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared folder and reading it back.

    Unlike a cache, the table survives executor loss and gives Spark accurate size statistics for
    planning broadcast joins.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage, cleaned up by the enclosing ``scratch_scope`` if any."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    if (exit_stack := _scratch_owner.get()) is not None:
        exit_stack.callback(scratch.release)
    return scratch.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop tables materialized inside the block on exit, so long-running streams do not leak storage."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scratch_owner.reset, _scratch_owner.set(exit_stack))
        yield


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], width: int = 6
) -> list[T]:
    """Run independent Spark actions on up to ``width`` threads and return results in input order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count for at most ``rows_per_task`` on average, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * rows_per_task)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or metrics via Arrow, without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
