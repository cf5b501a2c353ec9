"""Shared document helpers for text normalization, tokenization and row keys."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.llm.execution import broadcast_if_small, store
from casetide.operators.joins import null_safe_join
from casetide.sources.filesystem import is_file, size_in_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when IDs are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")

_SMALL_FILE_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning a single small file to avoid processing it in one task."""
    df = read_table(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path) and size_in_bytes(spark, path) < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, converting null to empty and replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_texts(documents_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``."""
    return documents_df.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def select_keyed_texts(documents_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``ROW_KEY`` columns, sanitized ``text`` and ``extra_cols``."""
    return select_texts(documents_df, *extra_cols).withColumn(
        "text_hash", F.xxhash64("text")
    )


def row_struct(documents_df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct(documents_df["*"]).alias("row")


def exclude_rows(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``documents_df`` with ``rejected_df`` on ``ROW_KEY``, keeping all input columns."""
    keys_df = broadcast_if_small(store(rejected_df.select(*ROW_KEY).distinct()))
    rows_df = select_keyed_texts(documents_df, row_struct(documents_df)).drop("text")
    return null_safe_join(rows_df, keys_df, ROW_KEY, "anti").select("row.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    repeats = F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int")))
    return df.withColumn(count_col, repeats).drop(count_col)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Average ``label_col`` per ``doc_id`` as ``label``, ignoring values other than 0 and 1."""
    value = F.col(label_col).try_cast("double")
    return (
        labels_df.filter(F.col("doc_id").isNotNull() & value.isin(0.0, 1.0))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.avg(value).alias("label"))
    )
