"""Small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.runtime import create_small_dataframe

_SYLLABLES = "ka lo mi ne su ta ri vo ën ção".split()
_WORDS = ["the", "of", "and", "a"] + [
    "".join(Random(seed).choices(_SYLLABLES, k=2 + seed % 3)) for seed in range(3000)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_WORDS) + 1)]

# Column names that the operators use internally.
_CLASHING_COLUMNS = """text_hash row score label fingerprint words size position part block host lot shard
    digest items repeats trains count statistics n_lines odd.name""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    words = Random(seed).choices(_WORDS, _FREQUENCIES, k=num_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c "),
    (903, "One"),
    (904, "ÉCOLE Éa\xa0b c \x1c\x00 🙂 İΣ"),
    (905, generate_text(905, 60_000)),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (907, generate_text(907)),
    (907, generate_text(908)),
    (None, generate_text(909)),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in _CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples.

    It is coalesced to three partitions and includes columns that collide with internal column names.
    """
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return with_clashing_columns(df.coalesce(3))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
