"""Disease surveillance reports: incidence, outbreaks and seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.calendar import month_start, week_start
from casetide.functions.statistics import fraction_sort_key
from casetide.models.clustering import cluster_curves
from casetide.operators.counts import count_cases_by_period, filter_with_municipality
from casetide.operators.epidemics import MIN_ALERT_CASES, find_alert_days
from casetide.operators.indicators import (
    get_populations,
    deduplicate_indicators,
    with_incidence,
)
from casetide.operators.windows import series_window
from casetide.plans import tables
from casetide.runtime import materialize
from casetide.sources.inputs import Inputs, Locations


def weekly_incidence(spark: SparkSession, data: Locations) -> DataFrame:
    """Report weekly (Monday to Sunday) cases and incidence per 100,000 for each municipality.

    Includes the previous calendar week's cases and a year-to-date total by ``week_start`` year.
    """
    weekly_window = Window.partitionBy("municipality").orderBy("week_start")
    ytd_window = Window.partitionBy("municipality", F.year("week_start")).orderBy(
        "week_start"
    )
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(weekly_window)) == 7
    )
    return _compute_weekly_incidence(Inputs(spark, data)).select(
        "municipality",
        "week_start",
        "cases",
        F.when(is_consecutive, F.lag("cases").over(weekly_window))
        .otherwise(0)
        .alias("previous_cases"),
        F.sum("cases").over(ytd_window).alias("year_to_date"),
        "incidence",
    )


def top_incidence_by_week(
    spark: SparkSession, data: Locations, top_n: int = 10
) -> DataFrame:
    """Return each week's ``top_n`` municipalities by incidence, with their previous week's rank.

    Ties are broken by higher case count, then by lower municipality code. To avoid sorting a full
    week, each task emits only its local top N, and previous ranks come from counting the rows ahead.
    """
    exact_rate = fraction_sort_key(F.col("cases"), F.ceil("population"))
    candidates = materialize(
        _compute_weekly_incidence(Inputs(spark, data))
        .filter(F.col("incidence").isNotNull())
        .withColumn(
            "standing", F.struct("incidence", exact_rate.alias("exact"), "cases")
        )
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("standing"), "municipality"
    )
    top_ranked = materialize(
        candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= top_n
        )
    )

    previous_keys = top_ranked.select(
        "municipality", F.date_sub("week_start", 7).alias("week_start")
    )
    previous_rows = candidates.join(
        previous_keys, ["municipality", "week_start"], "left_semi"
    ).select("week_start", F.struct("municipality", "standing").alias("leader"))
    sort_key = F.col("standing")
    leader = F.col("leader")
    ranks_at_or_above = (sort_key > leader["standing"]) | (
        (sort_key == leader["standing"])
        & (F.col("municipality") <= leader["municipality"])
    )
    # Safe to broadcast: ``previous_rows`` has at most ``top_n`` rows per week at any input size.
    previous_ranks = (
        candidates.join(F.broadcast(previous_rows), "week_start")
        .groupBy(F.date_add("week_start", 7).alias("week_start"), "leader.municipality")
        .agg(F.count_if(ranks_at_or_above).cast("int").alias("previous_rank"))
    )
    return top_ranked.join(
        previous_ranks, ["week_start", "municipality"], "left"
    ).select(
        "week_start", "rank", "municipality", "cases", "incidence", "previous_rank"
    )


def state_month_rollup(spark: SparkSession, data: Locations) -> DataFrame:
    """Aggregate cases by state and month, with state and month subtotals and a grand total.

    Cases with no matching state are grouped under 'unknown'.
    """
    inputs = Inputs(spark, data)
    monthly_counts = count_cases_by_period(
        inputs.notifications(), month_start("day").alias("month")
    )
    state_lookup = deduplicate_indicators(
        inputs.municipal_indicators().select("codigo_ibge", "uf")
    )
    level = F.lit(["state_month", "state", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        monthly_counts.join(state_lookup, "municipality", "left")
        .fillna("unknown", "uf")
        .cube("uf", "month")
        .agg(
            level.alias("level"),
            F.sum("cases").alias("cases"),
            F.count_distinct("municipality").alias("municipalities"),
        )
        .select("level", "uf", "month", "cases", "municipalities")
    )


def outbreak_episodes(
    spark: SparkSession, data: Locations, min_cases: int = MIN_ALERT_CASES
) -> DataFrame:
    """Find runs of consecutive days when a municipality's weekly cases exceeded twice the baseline.

    Weekly cases are a trailing 7-day sum, and the baseline is the weekly mean of the 28 days before
    that window. A week with fewer than ``min_cases`` raises no alert.
    """
    alerts = find_alert_days(
        filter_with_municipality(tables.counts(Inputs(spark, data))), min_cases
    )
    return (
        alerts.withColumn(
            "run", F.col("day_number") - F.row_number().over(series_window())
        )
        .groupBy("municipality", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").cast("int").alias("days"),
            F.min_by("day", F.struct(-F.col("recent"), "day")).alias("peak_day"),
            F.max("recent").alias("peak_cases"),
        )
        .drop("run")
    )


def seasonal_case_profile(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute mean daily cases by municipality and month of the year.

    ``seasonal_index`` is the ratio of the monthly mean to the municipality's overall mean.
    """
    municipality_window = Window.partitionBy("municipality")
    overall_mean = F.sum("cases").over(municipality_window) / F.sum("days").over(
        municipality_window
    )
    month_rank = F.row_number().over(
        municipality_window.orderBy(F.desc("mean_cases"), "mes")
    )
    return (
        tables.cases_by_panel_day(Inputs(spark, data))
        .groupBy("municipality", F.month("day").alias("mes"))
        .agg(F.count("*").alias("days"), F.sum("cases").alias("cases"))
        .withColumn("mean_cases", F.col("cases") / F.col("days"))
        .withColumns(
            {
                "seasonal_index": F.try_divide("mean_cases", overall_mean),
                "is_peak": month_rank == 1,
            }
        )
    )


def cluster_seasonal_curves(
    spark: SparkSession, data: Locations, num_clusters: int = 4
) -> DataFrame:
    """Cluster the seasonal curves of municipalities that have cases and data for all 12 months."""
    monthly_indices = F.sort_array(F.collect_list(F.struct("mes", "seasonal_index")))
    curves = (
        seasonal_case_profile(spark, data)
        .filter(F.col("seasonal_index").isNotNull())
        .groupBy("municipality")
        .agg(
            F.max_by("mes", "is_peak").alias("peak_mes"),
            monthly_indices["seasonal_index"].alias("curve"),
        )
        .filter(F.size("curve") == 12)
    )
    return cluster_curves(curves, num_clusters)


def _compute_weekly_incidence(inputs: Inputs) -> DataFrame:
    weekly_counts = count_cases_by_period(
        inputs.notifications(), week_start("day").alias("week_start")
    )
    return with_incidence(
        filter_with_municipality(weekly_counts),
        get_populations(inputs.municipal_indicators()),
    )
