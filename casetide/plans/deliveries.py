"""Validate and ingest delivered CSV files, whose schemas vary from file to file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEASURES
from casetide.functions.parsing import parse_compact_date
from casetide.operators.deliveries import (
    parse_station_files,
    get_rejected_lines,
    deduplicate_station_lines,
)
from casetide.operators.panel import conform_measure_columns
from casetide.plans import panel_stages
from casetide.runtime import resolve_output_folder
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.notification_files import read_notifications
from casetide.sources.stages import write_rejects
from casetide.sources.weather_files import parse_column_headers, read_measurements


def audit_delivered_files(spark: SparkSession, data: Locations) -> DataFrame:
    """Report whether each delivered file can be loaded and how many of its records are invalid.

    ``status`` is 'empty', 'missing_column', 'bad_titles', 'header_only' or 'ok'. The counts are
    null for a file that cannot be read.
    """

    def audit_source(
        source: str, df: DataFrame, is_record: Column, is_invalid: Column
    ) -> DataFrame:
        file_counts_df = df.groupBy("file_name", "file_fault").agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & is_invalid).alias("bad_records"),
        )
        is_readable = F.col("file_fault").isNull()
        readable_status = F.when(F.col("records") == 0, "header_only").otherwise("ok")
        return file_counts_df.select(
            F.lit(source).alias("source"),
            "file_name",
            F.coalesce("file_fault", readable_status).alias("status"),
            *[
                F.when(is_readable, F.col(name)).alias(name)
                for name in ("records", "bad_records")
            ],
        )

    inputs = Inputs(spark, data)
    notification_audit_df = audit_source(
        "notifications",
        read_notifications(inputs.notification_files()),
        F.col("is_record"),
        parse_compact_date(F.col("dt_notific")).isNull(),
    )
    weather_audit_df = audit_source(
        "weather",
        read_measurements(inputs.weather_files()),
        F.col("line").isNotNull(),
        F.col("fault").isNotNull(),
    )
    return notification_audit_df.unionByName(weather_audit_df)


def normalize_column_titles(spark: SparkSession, data: Locations) -> DataFrame:
    """List each weather file's headers and normalized names, flagging empty or duplicate names."""
    return parse_column_headers(Inputs(spark, data).weather_files())


def case_counts_from_files(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Count cases across all notification exports and write the counts stage.

    Files that are empty or lack the date or municipality column are listed alongside the output.
    """
    folder = resolve_output_folder(spark, output_dir, "counts")
    return panel_stages.delivered_counts(Inputs(spark, data)).write(folder)


def read_weather_files(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Read station files into one row per municipality, day and measure, aligned by column name.

    Lines are deduplicated by municipality and day. Rejected files and invalid lines are written out.
    """
    folder = resolve_output_folder(spark, output_dir, "weather")
    lines_df = parse_station_files(Inputs(spark, data).weather_files())
    write_rejects(
        get_rejected_lines(lines_df), f"{folder}/{panel_stages.REJECTED_WEATHER}"
    )
    exploded_measures = F.inline(F.arrays_zip("measures", "values")).alias(
        "measure", "value"
    )
    return deduplicate_station_lines(lines_df).select(
        *KEY_COLUMNS, exploded_measures, "file_name"
    )


def weather_means_from_files(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Compute gap-filled trailing means for every measure found in the station files.

    The written stage has two columns per measure. The result has one row per municipality, day and
    measure, limited to the measures that the municipality has on at least one day.
    """
    folder = resolve_output_folder(spark, output_dir, "weather")
    means_df, stage = panel_stages.build_means_from_station_files(Inputs(spark, data))
    stage.write(folder)
    return means_df


def build_panel_from_files(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Build the panel from delivered files only, writing all three stages and the rejects.

    The written panel has means for every measure found. The result is conformed to the archive's
    measures, so that its schema matches ``build_panel``.
    """
    panel_df = panel_stages.panel(
        Inputs(spark, data),
        resolve_output_folder(spark, output_dir, "panel"),
        panel_stages.delivered_weather,
        panel_stages.delivered_counts,
    )
    return conform_measure_columns(panel_df, MEASURES)
