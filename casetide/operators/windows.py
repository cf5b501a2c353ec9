"""Trailing means, null filling, lags and labels over each municipality's daily series.

Every input has at most one row per series and day. Window partition size is therefore bounded by
the date range, regardless of the municipality's raw row count. All windows share the same sort
order, so chaining these operators costs one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.columns import LAGS, MEAN_WINDOWS, lag_name, lead_name, mean_name

BY_MUNICIPALITY = ("municipality",)


def series_window(keys: Sequence[str] = BY_MUNICIPALITY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by day, for row-based offsets."""
    return Window.partitionBy(*keys).orderBy("day")


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window over day offsets ``start`` to ``end``; requires ``with_day_number``."""
    return (
        Window.partitionBy(*BY_MUNICIPALITY)
        .orderBy("day_number")
        .rangeBetween(start, end)
    )


def with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day_number", F.unix_date("day"))


def mean_ignoring_nulls(sql_exprs: Sequence[str]) -> Column:
    """Return the mean of the non-null ``sql_exprs``, summed in the given order.

    Plain arithmetic supports codegen, whereas Spark would interpret higher-order array functions.
    """
    total = " + ".join(f"coalesce({expr}, 0D)" for expr in sql_exprs)
    non_null_count = " + ".join(f"double({expr} IS NOT NULL)" for expr in sql_exprs)
    return F.expr(f"try_divide(0D + {total}, {non_null_count})")


def add_trailing_means(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = BY_MUNICIPALITY,
    window_sizes: Sequence[int] = MEAN_WINDOWS,
) -> DataFrame:
    """Add each measure's mean over the preceding rows. One non-null value is enough.

    Spark recomputes a sliding frame for every row. It is cheaper to fetch each lagged row once
    for all means, and summing them oldest first matches ``avg`` bit for bit.
    """
    if not measures:
        return df
    window = series_window(keys)
    lags = range(1, max(window_sizes, default=0) + 1)
    lag_columns = {f"_back_{lag}": F.lag("_measured", lag).over(window) for lag in lags}
    measures_struct = F.struct(
        *(
            F.col(name).cast("double").alias(f"_{index}")
            for index, name in enumerate(measures)
        )
    )

    def build_mean(index: int, size: int) -> Column:
        return mean_ignoring_nulls(
            [f"_back_{lag}._{index}" for lag in range(size, 0, -1)]
        )

    mean_columns = {
        mean_name(measure, size): build_mean(index, size)
        for index, measure in enumerate(measures)
        for size in window_sizes
    }
    lagged_df = df.withColumn("_measured", measures_struct).withColumns(lag_columns)
    return lagged_df.withColumns(mean_columns).drop("_measured", *lag_columns)


def nearest_non_null_values(
    columns: Sequence[str], keys: Sequence[str] = BY_MUNICIPALITY
) -> dict[str, tuple[Column, Column]]:
    """Map each column to its first non-null value after a row and its last at or before that row.

    The former uses ``lead``, because ``first`` over the following rows takes quadratic time
    and ``last`` over the reversed series requires a second sort.
    """
    window = series_window(keys)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: (
            F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
            F.last(name, ignorenulls=True).over(cumulative_window),
        )
        for name in columns
    }


def fill_backward_then_forward(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = BY_MUNICIPALITY
) -> DataFrame:
    """Fill nulls with the next non-null value in the series, falling back to the previous one.

    Backfilling introduces look-ahead: a series' first mean becomes that day's own measurement.
    """
    fill_values = nearest_non_null_values(columns, keys)
    return df.withColumns(
        {name: F.coalesce(name, *fill_values[name]) for name in columns}
    )


def add_lags(df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add a lagged ``cases`` column for each row offset in ``lags``."""
    window = series_window()
    return df.withColumns(
        {lag_name(lag): F.lag("cases", lag).over(window) for lag in lags}
    )


def add_future_targets(df: DataFrame, horizon: int = 1) -> DataFrame:
    """Add the ``cases`` of each of the next ``horizon`` rows as label columns."""
    window = series_window()
    steps = range(1, horizon + 1)
    return df.withColumns(
        {lead_name(step): F.lead("cases", step).over(window) for step in steps}
    )
