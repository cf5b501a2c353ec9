"""Static municipal indicators as one numeric row per municipality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.codes import strip_check_digit
from casetide.functions.statistics import incidence
from casetide.operators.cleaning import coerce_text_columns, nullify_non_finite
from casetide.operators.joins import get_latest_per_key


def deduplicate_indicators(raw_df: DataFrame) -> DataFrame:
    """Keep the row with the highest check digit per municipality, with its values unchanged."""
    keyed_df = raw_df.withColumn(
        "municipality", strip_check_digit(F.col("codigo_ibge"))
    )
    return get_latest_per_key(keyed_df, ["municipality"], ["codigo_ibge"]).drop(
        "codigo_ibge"
    )


def parse_numeric_indicators(raw_df: DataFrame) -> DataFrame:
    """Return ``municipality`` and every indicator parsed as a finite double or null."""
    return nullify_non_finite(
        coerce_text_columns(deduplicate_indicators(raw_df), exclude=["municipality"])
    )


def get_listed_municipalities(raw_df: DataFrame) -> DataFrame:
    """Return the distinct municipalities that have indicators, with ``listed`` set to true."""
    codes_df = raw_df.select(
        strip_check_digit(F.col("codigo_ibge")).alias("municipality")
    )
    return codes_df.distinct().withColumn("listed", F.lit(True))


def get_populations(raw_df: DataFrame) -> DataFrame:
    return parse_numeric_indicators(raw_df.select("codigo_ibge", "population"))


def with_incidence(totals_df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Add ``population`` and ``incidence`` to case totals per municipality and period."""
    return totals_df.join(population_df, "municipality", "left").withColumn(
        "incidence", incidence(F.col("cases"), F.col("population"))
    )
