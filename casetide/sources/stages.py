"""Stage outputs: CSV with headers for people and tools, Parquet for tables, JSON for reports."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetide.sources import filesystem

log = logging.getLogger(__name__)

# Options that let strings, dates and doubles round-trip without loss.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_CSV_FILE = 1_000_000

# Matches names that do not start with "part-", "_" or ".".
_NON_SPARK_FILES_GLOB = "{[^p_.],p[^a],pa[^r],par[^t],part[^-]}*"

# Panel columns that are not doubles.
_PANEL_TYPES = {"municipality": "string", "day": "date", "cases": "long"}


def write_stage(frame: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Overwrite ``path`` with ``frame`` as CSV with a header, then read it back."""
    _overwrite_writer(frame, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_CSV_FILE
    ).csv(path, sep=sep)
    return read_stage(frame.sparkSession, path, frame.schema, sep)


def read_stage(
    spark: SparkSession, path: str, schema: StructType, sep: str = ";"
) -> DataFrame:
    """Read a CSV stage output, raising FileNotFoundError if it is missing or incomplete."""
    if not filesystem.is_complete(spark, path):
        raise FileNotFoundError(f"no finished output at {path}")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", maxColumns=len(schema) + 1
    )
    # Use a null sentinel that never occurs, so only unquoted empty fields are read as null.
    return reader.csv(path, sep=sep, nullValue="\N{OBJECT REPLACEMENT CHARACTER}null")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved panel, deriving its schema from the measures and indicators in its header."""
    schema = StructType()
    for name in spark.read.options(**_CSV_OPTIONS).csv(path, sep=";").columns:
        schema.add(name, _PANEL_TYPES.get(name, "double"))
    return read_stage(spark, path, schema)


def write_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Write actual and predicted values with their keys as comma-delimited CSV."""
    return write_stage(predictions, path, sep=",")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``frame`` as Parquet, then read it back."""
    _overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, Any]) -> None:
    """Log a job's metrics and write them as JSON alongside its output."""
    log.info("%s: %s", path, dict(metrics))
    filesystem.write_json(spark, path, dict(metrics))


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write a job's rejected records and log their counts by ``reason``."""
    reasons = write_table(rejects, path).groupBy("reason").agg(F.count("*"))
    if counts := dict(reasons.collect()):
        log.warning("set aside in %s: %s", path, counts)


def _overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising FileExistsError if ``path`` has non-Spark files."""
    spark = frame.sparkSession
    if filesystem.is_file(spark, path) or filesystem.find_last_file_name(
        spark, path, _NON_SPARK_FILES_GLOB
    ):
        raise FileExistsError(f"{path} holds files that no job wrote; not replacing it")
    return frame.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
