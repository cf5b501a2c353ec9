"""Split delivered files into chunks so that large files can be parsed in parallel.

A chunk is a sequence of complete records prefixed with the file's header, so downstream code can
treat it as a small file. Its columns are file_name, received_at, content, ``line_offset``, which
converts a line number in the chunk to one in the file, and ``continued``, which is true for every
chunk of a file except the first. Most files fit in a single chunk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.delimited import split_chunks, extract_through_header

CHUNK_KEYS = ("file_name", "line_offset")


def split_into_chunks(
    files: DataFrame, quoted: bool, records_per_chunk: int = 2000
) -> DataFrame:
    """Split each row's ``content``, which holds a whole file, into chunks.

    Set ``quoted`` if double-quoted fields may contain line breaks.
    """
    content = F.col("content")
    header = F.col("head")
    continued = F.col("index") > 0
    is_large = F.octet_length(content) > 32 * records_per_chunk
    body = F.substr(content, F.length(header) + 1)
    chunks = files.withColumn(
        "head",
        F.when(is_large, extract_through_header(content, quoted)).otherwise(content),
    ).select(
        "file_name",
        "received_at",
        "head",
        F.posexplode_outer(
            F.when(is_large, split_chunks(body, quoted, records_per_chunk))
        ).alias("index", "stretch"),
    )
    return chunks.fillna(0, "index").select(
        "file_name",
        "received_at",
        F.concat_ws("", header, "stretch").alias("content"),
        (F.col("index").cast("bigint") * records_per_chunk).alias("line_offset"),
        continued.alias("continued"),
    )


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition chunks evenly across all cores."""
    return chunks.repartition(
        chunks.sparkSession.sparkContext.defaultParallelism, *CHUNK_KEYS
    )
