"""Case reporting metrics: coverage, reporting delays and nowcasts."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS
from casetide.functions.calendar import month_start, week_start
from casetide.operators.counts import (
    delay_days,
    drop_undated,
    get_last_received_day,
    filter_with_municipality,
)
from casetide.sources.inputs import Inputs, Locations

DELAY_PERCENTILES = (50, 90, 99)

# Sketches keep the 2**14 smallest hashes: exact up to that cardinality, about 0.8% error above it.
_SKETCH_BITS = 14


def reporting_delay_triangle(spark: SparkSession, data: Locations) -> DataFrame:
    """Build the reporting triangle of notification counts by week and days of delay.

    Notifications dated after they were received are excluded.
    """
    week_window = Window.partitionBy("week_start")
    return (
        drop_undated(Inputs(spark, data).notifications())
        .groupBy(
            week_start("day").alias("week_start"), delay_days().alias("delay_days")
        )
        .agg(F.count("*").alias("cases"))
        .filter(F.col("delay_days") >= 0)
        .withColumn(
            "cumulative_cases", F.sum("cases").over(week_window.orderBy("delay_days"))
        )
        .withColumn(
            "share_known", F.col("cumulative_cases") / F.sum("cases").over(week_window)
        )
    )


def nowcast_recent_counts(
    spark: SparkSession, data: Locations, days: int = 28
) -> DataFrame:
    """Nowcast the counts for the last ``days`` days by adjusting for reporting delay.

    ``completeness`` is the fraction of older days' notifications that had arrived at the same age.
    Delays longer than ``days`` are excluded from both the historical and the recent counts.
    """
    notifications = Inputs(spark, data).notifications()
    as_of_date = F.lit(get_last_received_day(notifications)).cast("date")
    age_days = F.datediff(as_of_date, "day")
    timely_df = drop_undated(notifications).filter(delay_days().between(0, days))

    counts_by_delay = dict(
        timely_df.filter(age_days >= days).groupBy(delay_days()).count().collect()
    )
    cumulative_counts = list(
        accumulate(counts_by_delay.get(delay, 0) for delay in range(days + 1))
    )
    completeness = F.try_divide(
        F.get(F.lit(cumulative_counts), "age_days"), F.lit(cumulative_counts[-1])
    )
    # This predicate is implied by the others, but it is the only one that enables data skipping.
    is_recently_received = F.col("received_at") >= F.date_sub(as_of_date, days).cast(
        "timestamp_ntz"
    )
    return (
        filter_with_municipality(
            timely_df.filter(is_recently_received & (age_days < days))
        )
        .groupBy(*KEY_COLUMNS, age_days.alias("age_days"))
        .agg(F.count("*").alias("reported"))
        .withColumn("completeness", completeness)
        .withColumn("nowcast", F.try_divide("reported", "completeness"))
    )


def approx_reporting_coverage(spark: SparkSession, data: Locations) -> DataFrame:
    """Estimate distinct municipalities, health units and cases per week, month and year.

    Sketches are built once per (week, month) pair and then merged to roll up to each period. Theta
    sketches depend only on the set of values, so duplicates do not affect the estimates.
    """
    sketch_cols = {
        "municipalities": "municipality",
        "units": "unit_id",
        "distinct_cases": "notification_no",
    }
    sketches_df = (
        drop_undated(Inputs(spark, data).notifications())
        .groupBy(week_start("day").alias("week"), month_start("day").alias("month"))
        .agg(
            F.count("*").alias("notifications"),
            *[
                F.theta_sketch_agg(source_col, _SKETCH_BITS).alias(name)
                for name, source_col in sketch_cols.items()
            ],
        )
        .withColumn("year", F.trunc("month", "year"))
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in sketch_cols
    ]
    return (
        sketches_df.unpivot(
            ["notifications", *sketch_cols],
            ["week", "month", "year"],
            "period",
            "period_start",
        )
        .groupBy("period", "period_start")
        .agg(F.sum("notifications").alias("notifications"), *estimates)
    )


def approx_reporting_delays(
    spark: SparkSession, data: Locations, accuracy: int = 1000
) -> DataFrame:
    """Estimate each municipality's median, 90th and 99th percentile reporting delay, in hours.

    Delays are measured from the start of the notification day; negative delays are excluded.
    """
    delay_seconds = (F.col("received_at") - F.col("day").cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )
    probabilities = [percent / 100 for percent in DELAY_PERCENTILES]
    return (
        filter_with_municipality(drop_undated(Inputs(spark, data).notifications()))
        .withColumn("hours", delay_seconds.cast("double") / 3600)
        .filter(F.col("hours") >= 0)
        .groupBy("municipality")
        .agg(
            F.count("*").alias("notifications"),
            F.percentile_approx("hours", probabilities, accuracy).alias("delays"),
        )
        .withColumns(
            {f"p{p}_hours": F.get("delays", i) for i, p in enumerate(DELAY_PERCENTILES)}
        )
        .drop("delays")
    )


def approx_heavy_municipalities(
    spark: SparkSession, data: Locations, share: float = 0.01
) -> DataFrame:
    """Find municipalities with at least ``share`` of a month's notifications in a single pass.

    Each task emits one frequent-items sketch per month, sized for an error of at most a tenth of
    ``share``. The threshold is lowered by the same amount so that no heavy hitter is missed.
    """
    max_error = share / 10
    threshold = share - max_error
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("municipality"),
        F.lit(math.ceil(1 / (threshold - max_error))),
        F.lit(math.ceil(4 / max_error)),
    )
    return (
        filter_with_municipality(drop_undated(Inputs(spark, data).notifications()))
        .groupBy(month_start("day").alias("month"))
        .agg(F.count("*").alias("month_cases"), frequent_items.alias("frequent"))
        .select("*", F.inline("frequent").alias("municipality", "estimated_cases"))
        .filter(F.col("estimated_cases") >= F.col("month_cases") * threshold)
        .select("month", "municipality", "month_cases", "estimated_cases")
    )
