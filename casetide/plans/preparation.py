"""Prepare the panel from the archive: daily counts, weather means and indicators."""

from pyspark.sql import DataFrame, SparkSession

from casetide.plans import panel_stages, tables
from casetide.runtime import resolve_output_folder
from casetide.sources.inputs import Inputs, Locations


def daily_case_counts(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Count notifications per municipality and day, and write the counts stage.

    Rows without a valid date are dropped. Rows with a null municipality form one group per day.
    """
    folder = resolve_output_folder(spark, output_dir, "counts")
    return panel_stages.any_counts(Inputs(spark, data)).write(folder)


def clean_weather_readings(spark: SparkSession, data: Locations) -> DataFrame:
    """Parse the archived weather lines and deduplicate them by municipality and day.

    Lines with an invalid date or measure are dropped. Among duplicates, the most recently received
    line is kept, with ties broken by the greatest file name and then the highest line number.
    """
    return tables.readings(Inputs(spark, data))


def weather_trailing_means(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Average each measure over the previous 7 and 10 readings, and write the weather stage.

    Null means are backward-filled within each municipality, then forward-filled if still null.
    ``weather_lines.json`` reports how many lines were dropped.
    """
    folder = resolve_output_folder(spark, output_dir, "weather")
    return panel_stages.any_weather(Inputs(spark, data)).write(folder)


def load_indicators(spark: SparkSession, data: Locations) -> DataFrame:
    """Load the municipal indicators keyed by six-digit code, parsing each to a number or null."""
    return tables.indicators(Inputs(spark, data))


def build_panel(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Join weather means, case counts and indicators into the panel, writing all three stages.

    The panel has one row per municipality and day with a weather reading, and contains no nulls.
    """
    return panel_stages.panel(
        Inputs(spark, data), resolve_output_folder(spark, output_dir, "panel")
    )
