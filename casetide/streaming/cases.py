"""Tables updated incrementally from the stream of case notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.columns import KEY_COLUMNS
from casetide.operators.counts import delay_days, drop_undated, filter_with_municipality
from casetide.operators.indicators import get_populations, with_incidence
from casetide.runtime import resolve_output_folder
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.store import TableStore
from casetide.streaming import sink
from casetide.streaming.source import read_stream

DAILY_COUNTS_TABLE = "daily_counts"
CASE_REGISTER_TABLE = "case_register"
SEVEN_DAY_INCIDENCE_TABLE = "seven_day_incidence"

RAW_KEY_COLUMNS = ("dt_notific", "id_municip")
LATE_AFTER_DAYS = 7


def start_daily_counts(
    notifications: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the case count for each municipality and day affected by a micro-batch."""
    counts = (
        drop_undated(notifications)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("cases"),
            F.count_if(delay_days() > LATE_AFTER_DAYS).alias("late_cases"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return sink.start(
        counts,
        folder,
        sink.make_upsert_handler(DAILY_COUNTS_TABLE, KEY_COLUMNS),
        interval,
    )


def start_case_register(
    notifications: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each new, duplicated, resent or corrected case in a batch."""
    version = F.struct("received_at", "day", "municipality", "classification")
    cases = (
        drop_undated(notifications)
        .groupBy("notification_no")
        .agg(
            F.max(version).alias("current"),
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("rows_received"),
        )
        .select(
            "notification_no",
            "current.municipality",
            "current.day",
            "current.classification",
            "first_received_at",
            F.col("current.received_at").alias("last_received_at"),
            "rows_received",
        )
    )
    return sink.start(
        cases,
        folder,
        sink.make_upsert_handler(CASE_REGISTER_TABLE, ["notification_no"]),
        interval,
    )


def start_seven_day_incidence(
    notifications: DataFrame,
    population: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the seven-day sliding windows affected by a micro-batch (seven windows per case)."""
    keys = ["municipality", "last_day"]
    windows = (
        filter_with_municipality(drop_undated(notifications))
        .withColumn("ahead", F.explode(F.lit(list(range(7)))))
        .groupBy("municipality", F.date_add("day", "ahead").alias("last_day"))
        .agg(F.count("*").alias("cases"))
    )

    def upsert_incidence(store: TableStore, updates: DataFrame) -> None:
        store.upsert(
            SEVEN_DAY_INCIDENCE_TABLE,
            with_incidence(updates, population).drop("population"),
            keys,
        )

    return sink.start(windows, folder, upsert_incidence, interval)


def stream_daily_case_counts(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily case counts, including the number of cases received over a week late."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/daily_counts_stream"
    stream = read_stream(
        Inputs(spark, data), "notifications", folder, [*RAW_KEY_COLUMNS, "received_at"]
    )
    return sink.read_when_caught_up(
        spark, start_daily_counts(stream, folder), folder, DAILY_COUNTS_TABLE
    )


def stream_case_register(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Maintain one record per case with its latest dated version, arrival times and row count."""
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'stream')}/case_register_stream"
    )
    columns = ["notification_no", *RAW_KEY_COLUMNS, "classification", "received_at"]
    stream = read_stream(Inputs(spark, data), "notifications", folder, columns)
    return sink.read_when_caught_up(
        spark, start_case_register(stream, folder), folder, CASE_REGISTER_TABLE
    )


def stream_seven_day_incidence(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Maintain trailing seven-day case counts and incidence for each municipality and date."""
    inputs = Inputs(spark, data)
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/incidence_stream"
    stream = read_stream(inputs, "notifications", folder, RAW_KEY_COLUMNS)
    query = start_seven_day_incidence(
        stream, get_populations(inputs.municipal_indicators()), folder
    )
    return sink.read_when_caught_up(spark, query, folder, SEVEN_DAY_INCIDENCE_TABLE)
