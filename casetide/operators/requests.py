"""Parse and validate forecast requests: a municipality code, a weather upload and seven counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.columns import MEASURES
from casetide.functions.codes import strip_check_digit
from casetide.functions.parsing import is_blank, parse_integer
from casetide.operators.anchors import MIN_HISTORY_DAYS
from casetide.sources.weather_files import measure_value, parse_files

COUNT_FIELDS = tuple(
    f"cases_d{days_back}" for days_back in range(1, MIN_HISTORY_DAYS + 1)
)


def parse_requests(
    requests_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse and validate logged requests, deduplicating by ``request_id``.

    Columns: request_id, submitted_at, municipality, ``counts`` and ``history`` (both newest first),
    ``upload_fault`` and ``reject_reason``, which is the first validation rule that fails. Parsing
    is row-wise; the only shuffle is for deduplication and excludes the raw upload text.
    """

    def to_reading(line: Column) -> Column:
        values = [measure_value(measure, line["values"]) for measure in measures]
        return F.struct(line["day"].alias("day"), *values)

    upload_text = F.when(~is_blank(F.col("csv_name")), F.col("csv_text"))
    parsed_columns = {
        "municipality": strip_check_digit(parse_integer(F.col("ibge_code"))),
        "counts": F.transform(F.array(*COUNT_FIELDS), parse_integer),
        "history": F.sort_array(F.transform("lines", to_reading), asc=False),
        "upload_fault": _upload_error(),
    }
    return (
        parse_files(requests_df.withColumn("content", upload_text))
        .withColumns(parsed_columns)
        .withColumn("reject_reason", _reject_reason(measures))
        .select("request_id", "submitted_at", *parsed_columns, "reject_reason")
        .dropDuplicates(["request_id"])
    )


def is_accepted() -> Column:
    return F.col("reject_reason").isNull()


def _upload_error() -> Column:
    file_fault = F.col("file_fault")
    has_invalid_line = F.exists("lines", lambda line: line["fault"].isNotNull())
    has_duplicate_days = F.size(F.array_distinct("lines.day")) < F.size("lines")
    return F.when(file_fault == "empty", "missing_history").when(
        file_fault.isNotNull() | has_invalid_line | has_duplicate_days,
        "malformed_history",
    )


def _reject_reason(measures: Sequence[str]) -> Column:
    def get_count_error(raw_count: Column, index: Column) -> Column:
        count = F.get("counts", index)
        error_type = F.when(is_blank(raw_count), "missing").when(
            count.isNull() | (count < 0), "invalid"
        )
        return F.concat(error_type, F.lit("_count_d"), (index + 1).cast("string"))

    missing_measures = F.array_except(
        F.lit(list(measures)).cast("array<string>"), "measures"
    )
    return F.coalesce(
        F.when(is_blank(F.col("ibge_code")), "missing_code"),
        F.when(F.col("municipality").isNull(), "invalid_code"),
        "upload_fault",
        F.get(F.array_compact(F.transform(F.array(*COUNT_FIELDS), get_count_error)), 0),
        F.when(F.size("history") < MIN_HISTORY_DAYS, "short_history"),
        F.when(F.size(missing_measures) > 0, "missing_measure"),
    )
