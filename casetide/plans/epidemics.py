"""Detect epidemics against a historical baseline and measure the lead time of daily alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.operators.counts import (
    daily_counts,
    get_last_received_day,
    filter_with_municipality,
)
from casetide.operators.epidemics import find_alert_days, compute_endemic_channel
from casetide.runtime import materialize, compute_task_count
from casetide.sources.inputs import Inputs, Locations

# Notifications compress so well that tasks sized by bytes would hold gigabytes of aggregation state.
_NOTIFICATIONS_PER_TASK = 2_000_000


def endemic_channel(spark: SparkSession, data: Locations) -> DataFrame:
    """Classify each municipality's weekly cases against the same weeks of the previous five years.

    ``zone`` is 'epidemic' above their third quartile, 'alert' above the median, 'safe' at or above
    the first quartile and otherwise 'low'. A week needs three reporting years as a baseline. Weeks
    that start after the archive's last received day have no data yet and are excluded.
    """
    inputs = Inputs(spark, data)
    num_tasks = _get_task_count(inputs)
    return _get_channel_to_archive_end(
        inputs, _get_all_years_counts(inputs, num_tasks), num_tasks
    )


def evaluate_outbreak_alerts(
    spark: SparkSession, data: Locations, min_weeks: int = 3, notice_days: int = 28
) -> DataFrame:
    """List the epidemics in the endemic channel with the lead time of each one's first alert.

    An epidemic is at least ``min_weeks`` consecutive weeks in the 'epidemic' zone. Alerts count
    from ``notice_days`` before its start through its end. ``outcome`` is 'early' if the first
    alert precedes the start, 'late' if it does not, and 'missed' if there is no alert.
    """
    inputs = Inputs(spark, data)
    num_tasks = _get_task_count(inputs)
    counts_df = materialize(_get_all_years_counts(inputs, num_tasks))
    week_row_number = F.row_number().over(
        Window.partitionBy("municipality").orderBy("week_start")
    )
    epidemics_df = (
        _get_channel_to_archive_end(inputs, counts_df, num_tasks)
        .filter(F.col("zone") == "epidemic")
        .withColumn("run", F.unix_date("week_start") - 7 * week_row_number)
        .groupBy("municipality", "run")
        .agg(
            F.min("week_start").alias("start_day"),
            F.date_add(F.max("week_start"), 6).alias("end_day"),
            F.sum("cases").alias("cases"),
            (F.sum("cases") - F.sum("median")).alias("excess_cases"),
            F.min_by("week_start", F.struct(-F.col("cases"), "week_start")).alias(
                "peak_week"
            ),
        )
        .filter(F.datediff("end_day", "start_day") + 1 >= 7 * min_weeks)
        .drop("run")
    )
    # Union epidemics with alerts and find the next alert in a descending window to avoid a join.
    timeline_df = epidemics_df.withColumn(
        "day", F.date_sub("start_day", notice_days)
    ).unionByName(
        find_alert_days(counts_df).select(
            "municipality", "day", F.col("day").alias("alert")
        ),
        allowMissingColumns=True,
    )
    next_alert = F.min("alert").over(
        Window.partitionBy("municipality").orderBy(F.desc("day"))
    )
    lead_days = F.datediff("start_day", "first_alert")
    outcome = (
        F.when(lead_days > 0, "early")
        .when(lead_days.isNull(), "missed")
        .otherwise("late")
    )
    return (
        timeline_df.withColumn(
            "first_alert", F.when(next_alert <= F.col("end_day"), next_alert)
        )
        .filter(F.col("alert").isNull())
        .select(*epidemics_df.columns, "first_alert")
        .withColumns({"lead_days": lead_days, "outcome": outcome})
    )


def _get_task_count(inputs: Inputs) -> int:
    row_count = (
        inputs.notifications().count() + inputs.table("notification_history").count()
    )
    return compute_task_count(inputs.spark, row_count, _NOTIFICATIONS_PER_TASK)


def _get_all_years_counts(inputs: Inputs, num_tasks: int) -> DataFrame:
    history_df = inputs.table("notification_history")
    notifications_df = (
        inputs.notifications().select(history_df.columns).union(history_df)
    )
    return filter_with_municipality(daily_counts(notifications_df, tasks=num_tasks))


def _get_channel_to_archive_end(
    inputs: Inputs, counts_df: DataFrame, num_tasks: int
) -> DataFrame:
    channel_df = compute_endemic_channel(counts_df, num_tasks)
    archive_end = get_last_received_day(inputs.notifications())
    return (
        channel_df.filter(F.col("week_start") <= archive_end)
        if archive_end
        else channel_df
    )
