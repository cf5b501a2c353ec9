"""Parse raw weather lines, deduplicate by municipality and day, and compute trailing means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEASURES, mean_names
from casetide.functions.codes import key_from_filename
from casetide.functions.parsing import parse_decimal_comma, parse_iso_date
from casetide.operators.windows import fill_backward_then_forward, add_trailing_means
from casetide.sources.weather_files import DATE_COLUMN

# For each municipality and day, deduplication keeps the valid line that sorts last by these.
PRECEDENCE_COLUMNS = ("received_at", "file_name", "line_no")


def parse_readings(raw_df: DataFrame) -> DataFrame:
    """Parse the archive's raw lines into typed columns.

    ``fault`` is 'bad_date', 'bad_measure' or null. ``bad_column`` names the first invalid column,
    and ``raw`` preserves the original values.
    """
    typed_df = raw_df.select(
        *PRECEDENCE_COLUMNS,
        key_from_filename(F.col("file_name")).alias("municipality"),
        parse_iso_date(F.col(DATE_COLUMN)).alias("day"),
        *[parse_decimal_comma(F.col(measure)).alias(measure) for measure in MEASURES],
        F.struct(DATE_COLUMN, *MEASURES).alias("raw"),
    )
    has_invalid_date = F.col("day").isNull()
    first_invalid_measure = F.coalesce(
        *[F.when(F.isnan(measure), measure) for measure in MEASURES]
    )
    return typed_df.withColumns(
        {
            "fault": F.when(has_invalid_date, "bad_date").when(
                first_invalid_measure.isNotNull(), "bad_measure"
            ),
            "bad_column": F.when(has_invalid_date, DATE_COLUMN).otherwise(
                first_invalid_measure
            ),
        }
    )


def is_valid_line() -> Column:
    return F.col("line_no").isNotNull() & F.col("fault").isNull()


def latest_valid_line(value_columns: Sequence[str] = MEASURES) -> Column:
    """Aggregate to the latest valid line: a struct of ``PRECEDENCE_COLUMNS`` and the values."""
    return F.max(F.when(is_valid_line(), F.struct(*PRECEDENCE_COLUMNS, *value_columns)))


def deduplicate_daily_lines(
    lines_df: DataFrame, value_columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Deduplicate parsed lines, batch or streaming, to one row per municipality and day.

    Each row holds the latest valid line, the valid line count as ``versions``, and ``bad_lines``.
    Partial aggregation runs before the shuffle, so heavily duplicated days stay cheap.
    """
    daily_df = lines_df.groupBy(*KEY_COLUMNS).agg(
        latest_valid_line(value_columns).alias("winner"),
        F.count_if(is_valid_line()).alias("versions"),
        F.count("fault").alias("bad_lines"),
    )
    return daily_df.select(*KEY_COLUMNS, "winner.*", "versions", "bad_lines")


def kept(daily_df: DataFrame) -> DataFrame:
    """Filter deduplicated days to those with at least one valid line."""
    return daily_df.filter(F.col("versions") > 0).drop("bad_lines")


def summarize_line_counts(daily_df: DataFrame) -> dict[str, int]:
    """Count the source lines that deduplication kept, superseded or rejected as invalid."""
    valid_count, kept_count, bad_count = daily_df.agg(
        F.sum("versions"), F.count_if(F.col("versions") > 0), F.sum("bad_lines")
    ).first()
    return {
        "kept": kept_count,
        "superseded": (valid_count or 0) - kept_count,
        "bad": bad_count or 0,
    }


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate the archive's lines into one reading per municipality and day."""
    return kept(deduplicate_daily_lines(parse_readings(raw_df))).select(
        *KEY_COLUMNS, *MEASURES
    )


def get_measure_columns(readings_df: DataFrame) -> list[str]:
    """Return the measure column names: every column except the keys and ``cases``."""
    return [name for name in readings_df.columns if name not in (*KEY_COLUMNS, "cases")]


def compute_filled_means(
    readings_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Replace each measure with its trailing means, backfilling then forward-filling nulls.

    ``passthrough_columns`` are not treated as measures and are left unchanged.
    """
    measures = [
        name
        for name in get_measure_columns(readings_df)
        if name not in passthrough_columns
    ]
    means_df = add_trailing_means(readings_df, measures).drop(*measures)
    return fill_backward_then_forward(means_df, mean_names(measures))
