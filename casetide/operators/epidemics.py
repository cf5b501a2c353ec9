"""Detect unusual case counts relative to the preceding weeks or the same weeks of past years.

Both methods use daily counts, so a municipality's window partition is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.calendar import week_start
from casetide.operators.windows import day_range_window, series_window, with_day_number

MIN_ALERT_CASES = 10
REFERENCE_YEARS = 5
MIN_REFERENCES = 3


def find_alert_days(
    counts_df: DataFrame, min_cases: int = MIN_ALERT_CASES
) -> DataFrame:
    """Find days whose ``recent`` 7-day total exceeds twice the weekly mean of the prior 28 days."""
    # A 7-day total is nonzero only up to six days after a case, so generate only those days.
    next_case_day = F.lead("day").over(series_window())
    fill_end_day = F.least(F.date_add("day", 6), F.date_sub(next_case_day, 1))
    daily_df = (
        counts_df.withColumn("span", F.datediff(fill_end_day, "day"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "span")))
        .select(
            "municipality",
            F.date_add("day", "step").alias("day"),
            F.when(F.col("step") == 0, F.col("cases")).otherwise(0).alias("cases"),
        )
    )
    recent = F.col("recent")
    baseline = F.col("five_weeks") - F.col("recent")
    return (
        with_day_number(daily_df)
        .withColumns(
            {
                "recent": F.sum("cases").over(day_range_window(-6, 0)),
                "five_weeks": F.sum("cases").over(day_range_window(-34, 0)),
            }
        )
        .filter((recent >= min_cases) & (2 * recent > baseline))
    )


def compute_endemic_channel(
    counts_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute each ISO week's cases, that week's quartiles in earlier years, and its zone.

    A year is included for a municipality only if it has a case, since a whole year without cases
    indicates missing reports. Within an included year, a week without cases counts as 0. Rows are
    repartitioned by municipality into ``num_partitions``, or as many as Spark chooses.
    """
    partitioned_df = counts_df.repartition(
        *([num_partitions] if num_partitions else []), "municipality"
    )
    cases_by_week = F.map_from_entries(F.collect_list(F.struct("week", "cases")))
    last_week = F.weekofyear(F.make_date("year", F.lit(12), F.lit(28)))
    reference_window = (
        Window.partitionBy("municipality")
        .orderBy("year")
        .rangeBetween(-REFERENCE_YEARS, -1)
    )
    yearly_df = (
        partitioned_df.groupBy(
            "municipality",
            F.extract(F.lit("YEAROFWEEK"), "day").alias("year"),
            F.weekofyear("day").alias("week"),
        )
        .agg(F.sum("cases").alias("cases"))
        .groupBy("municipality", "year")
        .agg(
            F.struct(cases_by_week.alias("cases"), last_week.alias("weeks")).alias(
                "own"
            )
        )
        .withColumn("references", F.collect_list("own").over(reference_window))
        .filter(F.size("references") >= MIN_REFERENCES)
    )

    def get_week_cases(year: Column) -> Column:
        return F.coalesce(year.cases[F.least("week", year.weeks)], F.lit(0))

    first_monday = week_start(F.make_date("year", F.lit(1), F.lit(4)))
    weekly_df = yearly_df.withColumn(
        "week", F.explode(F.sequence(F.lit(1), "own.weeks"))
    ).select(
        "municipality",
        F.date_add(first_monday, 7 * (F.col("week") - 1)).alias("week_start"),
        get_week_cases(F.col("own")).alias("cases"),
        F.size("references").alias("years"),
        F.sort_array(F.transform("references", get_week_cases)).alias("usual"),
    )
    reference_cases = F.col("usual")
    cases = F.col("cases")
    quartiles = {
        name: _quartile(reference_cases, k)
        for k, name in enumerate(("q1", "median", "q3"), 1)
    }
    zone = (
        F.when(cases > F.col("q3"), "epidemic")
        .when(cases > F.col("median"), "alert")
        .when(cases >= F.col("q1"), "safe")
        .otherwise("low")
    )
    return weekly_df.withColumns(quartiles).drop("usual").withColumn("zone", zone)


def _quartile(sorted_values: Column, quartile: int) -> Column:
    position = quartile * (F.size(sorted_values) - 1) / 4
    lower, upper = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
