"""Aggregate case notifications into counts per municipality and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS
from casetide.functions.codes import canonical_key
from casetide.functions.parsing import parse_compact_date


def add_key_columns(notifications_df: DataFrame) -> DataFrame:
    """Add ``municipality`` and ``day``; each is null where its source value is invalid."""
    keys = F.struct(
        canonical_key(F.col("id_municip")).alias("municipality"),
        parse_compact_date(F.col("dt_notific")).alias("day"),
    )
    # With plain columns, predicate pushdown would repeat the parsing in every filter on them.
    return notifications_df.select("*", F.inline(F.array(keys)))


def drop_undated(notifications_df: DataFrame) -> DataFrame:
    """Add the key columns and drop notifications without a valid date."""
    return add_key_columns(notifications_df).filter(F.col("day").isNotNull())


def filter_with_municipality(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null municipality."""
    return df.filter(F.col("municipality").isNotNull())


def count_cases_by_period(
    notifications_df: DataFrame, *period: Column | str, tasks: int | None = None
) -> DataFrame:
    """Count dated rows as ``cases`` per municipality and ``period``, including duplicates.

    If ``tasks`` is set, rows are repartitioned by the grouping keys before aggregation, so a task
    holds only its own groups rather than every group in an input file.
    """
    dated_df = drop_undated(notifications_df)
    if tasks:
        dated_df = dated_df.repartition(tasks, "municipality", *period)
    return dated_df.groupBy("municipality", *period).agg(F.count("*").alias("cases"))


def daily_counts(
    notifications_df: DataFrame, also_by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Count ``cases`` grouped by municipality, day and the ``also_by`` columns."""
    counts_df = count_cases_by_period(notifications_df, "day", *also_by, tasks=tasks)
    return counts_df.select(*also_by, *KEY_COLUMNS, "cases")


def received_day() -> Column:
    return F.col("received_at").cast("date")


def delay_days() -> Column:
    """Return the number of days from the notification date to the date it was received."""
    return F.datediff(received_day(), "day")


def get_last_received_day(notifications_df: DataFrame) -> date | None:
    """Return the latest received date in the archive, or None if it is empty."""
    return notifications_df.agg(F.max("received_at").cast("date")).first()[0]
