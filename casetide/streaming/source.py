"""Read an input table as a stream."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.sources import filesystem
from casetide.sources.folders import CSV_GLOB, list_hidden_files, read_files
from casetide.sources.inputs import Inputs
from casetide.sources.pieces import split_into_chunks, repartition_chunks

log = logging.getLogger(__name__)

# Config key for the max bytes read from a folder per micro-batch. At least one file is always read.
BATCH_BYTES_KEY = "spark.casetide.maxBytesPerTrigger"
_DEFAULT_BATCH_BYTES = 2**30

DEFAULT_BATCHES = 3
_FILES_PER_BATCH = 6

# By default Spark ignores a file that arrives with a timestamp more than a week old.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNREAD_COLUMN_TYPES = {
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}


def read_stream(
    inputs: Inputs,
    name: str,
    folder: str,
    columns: Sequence[str] = ("*",),
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Read a dataset as a stream with its declared schema.

    A folder is monitored in place for new files, with micro-batch size limited by the
    ``BATCH_BYTES_KEY`` config regardless of the backlog. A file source cannot split a file across
    batches, so a single-file table is first split into landing files under ``folder``, targeting
    ``batches`` micro-batches. The source file must not change afterwards.

    For raw files only ``path`` is populated; ``split_batch_into_chunks`` reads the contents per batch.
    """
    spark, path = inputs.spark, inputs.path(name)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    rate_limit = {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES))
    }
    if not inputs.is_table(name):
        if hidden_files := list_hidden_files(spark, path):
            log.warning(
                "a stream cannot see these files in %s; rename them: %s",
                path,
                hidden_files,
            )
        # Without recursive lookup, brackets in one file name make Spark read the other files twice.
        reader = reader.schema(_BINARY_FILE_SCHEMA).options(
            **rate_limit, recursiveFileLookup=True
        )
        null_columns = (
            F.lit(None).cast(data_type).alias(column)
            for column, data_type in _UNREAD_COLUMN_TYPES.items()
        )
        return reader.load(f"{path}/{CSV_GLOB}", "binaryFile").select(
            "path", *null_columns
        )

    df = inputs.table(name).select(*columns)
    if filesystem.is_file(spark, path):
        path = _ensure_landing_files(
            df, path, f"{folder}/landing/{name}", batches * _FILES_PER_BATCH
        )
        num_files = len(filesystem.names(spark, path, "part-*"))
        rate_limit = {"maxFilesPerTrigger": max(1, math.ceil(num_files / batches))}
    return reader.schema(df.schema).options(**rate_limit).parquet(path)


def split_batch_into_chunks(files: DataFrame, quoted: bool) -> DataFrame:
    """Split a micro-batch of files into chunks and repartition them across all cores.

    Large raw files are scanned by multiple tasks. Only this batch's paths, which the stream has
    already listed, are collected to the driver.
    """
    if "path" in files.columns and (
        path_rows := files.select("path").dropna().collect()
    ):
        return repartition_chunks(
            read_files(
                files.sparkSession, [row.path for row in path_rows], quoted=quoted
            )
        )
    return repartition_chunks(split_into_chunks(files, quoted))


def _ensure_landing_files(
    df: DataFrame, source_path: str, landing_dir: str, num_files: int
) -> str:
    spark = df.sparkSession
    metadata_path = f"{landing_dir}.json"
    fingerprint = [
        filesystem.size_in_bytes(spark, source_path),
        filesystem.get_modification_time(spark, source_path),
    ]
    if not filesystem.is_complete(spark, landing_dir):
        filesystem.write_json(spark, metadata_path, fingerprint)
        rows_per_file = max(1, math.ceil(df.count() / num_files))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir, mode="overwrite"
        )
    elif filesystem.read_json(spark, metadata_path) != fingerprint:
        raise ValueError(
            f"{source_path} has changed since the stream took it in; deliver new rows as further files "
            "of a folder, or start with a new output folder"
        )
    return landing_dir
