"""Counts and means from delivered files. Each delivery is parsed once, rejects included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEAN_WINDOWS, MEASURES, mean_names
from casetide.operators.counts import add_key_columns
from casetide.operators.weather import deduplicate_daily_lines
from casetide.operators.windows import fill_backward_then_forward, add_trailing_means
from casetide.runtime import materialize
from casetide.sources.notification_files import read_notifications
from casetide.sources.weather_files import read_measurements

_MEAN_COLUMNS = tuple(f"mean_{size}d" for size in MEAN_WINDOWS)


def count_cases_in_exports(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the daily counts across all exports, and the rejected files with their ``reason``."""
    is_rejected = F.col("file_fault").isNotNull()
    counts_df = materialize(
        add_key_columns(read_notifications(files_df))
        .groupBy(
            *KEY_COLUMNS,
            "file_fault",
            F.when(is_rejected, F.col("file_name")).alias("file_name"),
        )
        .agg(F.count("day").alias("cases"))
    )
    return (
        counts_df.filter(F.col("cases") > 0).select(*KEY_COLUMNS, "cases"),
        counts_df.filter(is_rejected).select(
            "file_name", F.col("file_fault").alias("reason")
        ),
    )


def parse_station_files(files_df: DataFrame) -> DataFrame:
    """Parse and materialize station file lines, keeping the raw text only for invalid lines."""
    invalid_line_text = F.when(F.col("fault").isNotNull(), F.col("line"))
    return materialize(
        read_measurements(files_df).withColumn("line", invalid_line_text)
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return file_name, line_no, reason and line for each reject.

    A null ``line_no`` means that the whole file was rejected.
    """
    reason = F.coalesce("file_fault", "fault").alias("reason")
    return (
        lines_df.select("file_name", "line_no", reason, "line")
        .dropna(subset="reason")
        .distinct()
    )


def deduplicate_station_lines(lines_df: DataFrame) -> DataFrame:
    """Keep one line per municipality and day, with all of its ``measures`` and ``values``.

    A day is dropped if its selected line comes from a file with no measures.
    """
    return deduplicate_daily_lines(lines_df, ["measures", "values"]).filter(
        F.size("measures") > 0
    )


def compute_means_by_measure(deduplicated_df: DataFrame) -> DataFrame:
    """Compute gap-filled trailing means per day for each ``measure`` that a municipality reports.

    The long format keeps the query plan and per-station work from growing with other files' columns.
    """
    measures_df = deduplicated_df.select(
        "municipality", F.explode("measures").alias("measure")
    ).distinct()
    value = F.get(
        "values", F.array_position("measures", F.col("measure")).cast("int") - 1
    )
    long_df = deduplicated_df.join(measures_df, "municipality").select(
        *KEY_COLUMNS, "measure", value.alias("value")
    )
    series_keys = ("municipality", "measure")
    mean_columns = mean_names(["value"])
    means_df = add_trailing_means(long_df, ["value"], series_keys).drop("value")
    return fill_backward_then_forward(means_df, mean_columns, series_keys).toDF(
        *KEY_COLUMNS, "measure", *_MEAN_COLUMNS
    )


def pivot_measures(means_df: DataFrame) -> DataFrame:
    """Pivot the materialized output of ``compute_means_by_measure`` to two columns per measure.

    The archive's measures come first, followed by the others sorted by name.
    """
    available = {name for (name,) in means_df.select("measure").distinct().collect()}
    measures = [name for name in MEASURES if name in available] + sorted(
        available - set(MEASURES)
    )
    entries = F.collect_list(F.struct("measure", F.struct(*_MEAN_COLUMNS)))
    daily_df = means_df.groupBy(*KEY_COLUMNS).agg(
        F.map_from_entries(entries).alias("means")
    )
    mean_exprs = [
        f"means['{measure}'].{mean}" for measure in measures for mean in _MEAN_COLUMNS
    ]
    return daily_df.selectExpr(*KEY_COLUMNS, *mean_exprs).toDF(
        *KEY_COLUMNS, *mean_names(measures)
    )
