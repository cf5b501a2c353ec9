"""Data quality reports on the records and values that cleaning drops, imputes or alters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import (
    KEY_COLUMNS,
    LAGS,
    MEAN_WINDOWS,
    MEASURES,
    mean_name,
    mean_names,
)
from casetide.functions.codes import FLOAT_SUFFIX
from casetide.functions.parsing import (
    extract_number,
    extract_first_number,
    is_blank,
    full_match,
)
from casetide.functions.statistics import sum_where
from casetide.operators.counts import (
    daily_counts,
    delay_days,
    drop_undated,
    add_key_columns,
)
from casetide.operators.indicators import get_listed_municipalities
from casetide.operators.joins import null_safe_join, get_latest_per_key
from casetide.operators.panel import outer_join_counts
from casetide.operators.weather import (
    parse_readings,
    get_measure_columns,
    deduplicate_daily_lines,
)
from casetide.operators.windows import nearest_non_null_values, add_trailing_means
from casetide.plans import tables
from casetide.runtime import materialize, resolve_output_folder
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.stages import write_table


def quarantine_weather_lines(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Return the archived weather lines that cleaning drops, and write them with their raw values.

    Invalid lines report their first invalid field. Superseded lines reference the line that was
    kept, and are flagged ``conflicting`` if its values differ.
    """
    lines = parse_readings(Inputs(spark, data).weather_readings())
    measure_values = F.struct(*MEASURES)
    duplicate_winners = (
        deduplicate_daily_lines(lines)
        .filter(F.col("versions") > 1)
        .select(
            *KEY_COLUMNS,
            F.struct("file_name", "line_no", measure_values.alias("values")).alias(
                "winner"
            ),
        )
    )
    winner = F.when(F.col("fault").isNull(), F.col("winner"))
    is_superseded = (winner["file_name"] != F.col("file_name")) | (
        winner["line_no"] != F.col("line_no")
    )
    raw_cols = lines.schema["raw"].dataType.names
    bad_value = F.coalesce(
        *[F.when(F.col("bad_column") == c, F.col("raw")[c]) for c in raw_cols]
    )
    quarantined_df = (
        null_safe_join(lines, duplicate_winners, KEY_COLUMNS, "left")
        .select(
            "file_name",
            "line_no",
            "municipality",
            F.coalesce("fault", F.when(is_superseded, "superseded")).alias("reason"),
            "bad_column",
            bad_value.alias("bad_value"),
            winner["file_name"].alias("winner_file"),
            winner["line_no"].alias("winner_line"),
            (winner["values"] != measure_values).alias("conflicting"),
            "raw.*",
        )
        .filter(F.col("reason").isNotNull())
    )
    folder = resolve_output_folder(spark, output_dir, "quarantine")
    return write_table(quarantined_df, f"{folder}/quarantine").drop(*raw_cols)


def notification_quality_by_file(spark: SparkSession, data: Locations) -> DataFrame:
    """Count invalid dates, invalid municipality codes and exact duplicates per archived export."""
    inputs = Inputs(spark, data)
    notifications = inputs.notifications()
    row_checks = {
        "undated": F.col("day").isNull(),
        "future_dated": delay_days() < 0,
        "no_code": F.col("municipality").isNull(),
        "float_code": F.trim("id_municip").endswith(FLOAT_SUFFIX),
    }
    is_six_digits = full_match(F.col("municipality"), "[0-9]{6}")
    code_checks = {
        "odd_code": ~is_six_digits,
        "unlisted_code": is_six_digits & F.col("listed").isNull(),
    }
    counts_by_code = (
        add_key_columns(notifications)
        .groupBy("file_name", "municipality")
        .agg(
            F.count("*").alias("total_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in row_checks.items()
            ],
        )
    )
    listed_municipalities = get_listed_municipalities(inputs.municipal_indicators())
    return (
        null_safe_join(counts_by_code, listed_municipalities, ["municipality"], "left")
        .groupBy("file_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("total_rows", *row_checks)],
            *[
                sum_where(condition, "total_rows").alias(name)
                for name, condition in code_checks.items()
            ],
        )
        .join(_count_duplicates_by_file(notifications), "file_name", "left")
        .fillna(0, "repeats")
    )


def _count_duplicates_by_file(notifications: DataFrame) -> DataFrame:
    """Count exact duplicate rows per file.

    Full rows are compared only when their hashes match, and remarks are compared by SHA-256 only.
    """
    hashed_df = notifications.withColumn("remarks", F.sha2("remarks", 256))
    hashed_df = hashed_df.withColumn("hash", F.xxhash64(*hashed_df.columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    row_counts = (
        null_safe_join(hashed_df, duplicate_hashes, ["hash"], "left_semi")
        .groupBy(hashed_df.columns)
        .count()
    )
    return row_counts.groupBy("file_name").agg(
        F.sum(F.col("count") - 1).alias("repeats")
    )


def indicator_coercion_report(spark: SparkSession, data: Locations) -> DataFrame:
    """Report what is lost when each string indicator value is coerced to its first number.

    ``outcome`` is 'missing', 'no_number', 'digits_lost', 'text_dropped' or 'whole'.
    """
    raw_df = Inputs(spark, data).municipal_indicators()
    string_cols = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    values_by_column = F.map_from_arrays(
        F.lit(string_cols), F.array(*string_cols)
    ).cast("map<string, string>")
    raw_text = F.col("raw_text")
    number_text = extract_first_number(raw_text)

    def has_dropped_chars(pattern: str) -> Column:
        return F.regexp_count(raw_text, F.lit(pattern)) > F.regexp_count(
            number_text, F.lit(pattern)
        )

    outcome = (
        F.when(is_blank(F.trim(raw_text)), "missing")
        .when(number_text == "", "no_number")
        .when(has_dropped_chars("[0-9]"), "digits_lost")
        .when(has_dropped_chars("[^ ]"), "text_dropped")
        .otherwise("whole")
    )
    return raw_df.select(
        "codigo_ibge", F.explode(values_by_column).alias("column_name", "raw_text")
    ).withColumns({"value": extract_number(raw_text), "outcome": outcome})


def per_file_case_counts(spark: SparkSession, data: Locations) -> DataFrame:
    """Count cases per export, municipality and day, along with the total across all exports."""
    file_counts = daily_counts(
        Inputs(spark, data).notifications(), also_by=["file_name"]
    )
    # Use a join instead of a window because the number of files per day is unbounded.
    totals = file_counts.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("files"), F.sum("cases").alias("total_cases")
    )
    return null_safe_join(file_counts, totals, KEY_COLUMNS, "inner")


def deduplicated_case_counts(spark: SparkSession, data: Locations) -> DataFrame:
    """Return raw daily counts alongside counts deduplicated to each case's latest dated version."""
    notifications = Inputs(spark, data).notifications()
    versions = drop_undated(notifications).select(
        "notification_no", "received_at", *KEY_COLUMNS
    )
    latest_versions = get_latest_per_key(
        versions, ["notification_no"], ["received_at", "day", "municipality"]
    )
    distinct_counts = latest_versions.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("distinct_cases")
    )
    counts = null_safe_join(
        daily_counts(notifications), distinct_counts, KEY_COLUMNS, "left"
    )
    return counts.fillna(0, "distinct_cases")


def reconcile_panel_cases(spark: SparkSession, data: Locations) -> DataFrame:
    """Reconcile notified cases with the panel, per municipality.

    Each case falls in the panel, in a gap in the weather series, or outside the series.
    """
    inputs = Inputs(spark, data)
    has_reading = F.col("has_reading")
    municipality_totals = (
        _get_days_with_adjacent_readings(inputs)
        .groupBy("municipality")
        .agg(
            F.count_if(has_reading).alias("weather_days"),
            F.sum("cases").alias("cases"),
            sum_where(has_reading, "cases").alias("panel_cases"),
            sum_where(~has_reading & F.col("enclosed"), "cases").alias("cases_in_gaps"),
        )
    )
    listed_municipalities = get_listed_municipalities(inputs.municipal_indicators())
    rows_without_lags_or_label = max(LAGS) + 1
    return (
        municipality_totals.join(listed_municipalities, "municipality", "full")
        .fillna(0)
        .fillna(False)
        .select(
            "municipality",
            "listed",
            "weather_days",
            F.greatest(
                F.col("weather_days") - rows_without_lags_or_label, F.lit(0)
            ).alias("feature_rows"),
            "cases",
            "panel_cases",
            "cases_in_gaps",
            (F.col("cases") - F.col("panel_cases") - F.col("cases_in_gaps")).alias(
                "cases_outside"
            ),
        )
    )


def weather_date_gaps(spark: SparkSession, data: Locations) -> DataFrame:
    """List the date gaps within each weather series and the number of cases dropped in each."""
    missing_days = F.datediff("next_reading", "last_reading") - 1
    return (
        _get_days_with_adjacent_readings(Inputs(spark, data))
        .filter(missing_days > 0)
        .groupBy("municipality", "last_reading", "next_reading")
        .agg(sum_where(~F.col("has_reading"), "cases").alias("lost_cases"))
        .select(
            "municipality",
            F.date_add("last_reading", 1).alias("gap_start"),
            F.date_sub("next_reading", 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            "lost_cases",
        )
    )


def weather_fill_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Count trailing means by fill status for each municipality, measure and window.

    ``backfilled`` means come from a later day and so leak future data; ``unfilled`` means are 0 in
    the panel.
    """
    fill_statuses = ("computed", "backfilled", "forward_filled", "unfilled")
    readings = tables.readings(Inputs(spark, data))
    measures = get_measure_columns(readings)
    fill_values = nearest_non_null_values(mean_names(measures))

    def get_fill_status(mean_col: str) -> Column:
        candidates = (F.col(mean_col), *fill_values[mean_col], F.lit(0.0))
        return F.coalesce(
            *[
                F.when(c.isNotNull(), status)
                for c, status in zip(candidates, fill_statuses)
            ]
        )

    def count_fill_statuses(measure: str, window_size: int) -> Column:
        mean_col = mean_name(measure, window_size)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(window_size).alias("window_rows"),
            *[
                F.expr(f"count_if({mean_col} = '{status}') AS {status}")
                for status in fill_statuses
            ],
            F.count_if(F.isnull(measure)).alias("missing_values"),
        )

    status_counts = F.array(
        *[
            count_fill_statuses(measure, window_size)
            for measure in measures
            for window_size in MEAN_WINDOWS
        ]
    )
    return (
        add_trailing_means(readings, measures)
        .withColumns({mean_col: get_fill_status(mean_col) for mean_col in fill_values})
        .groupBy("municipality")
        .agg(status_counts.alias("tallies"))
        .select("municipality", F.inline("tallies"))
    )


def _get_days_with_adjacent_readings(inputs: Inputs) -> DataFrame:
    """Return days with cases or weather, with the nearest reading dates up to and after each."""
    daily_df = outer_join_counts(
        tables.readings(inputs).select(*KEY_COLUMNS), tables.counts(inputs)
    )
    next_reading, last_reading = nearest_non_null_values(["reading"])["reading"]
    return (
        daily_df.withColumn("reading", F.when(F.col("has_reading"), F.col("day")))
        .withColumns({"last_reading": last_reading, "next_reading": next_reading})
        .withColumn("enclosed", F.col("last_reading") < F.col("next_reading"))
    )
