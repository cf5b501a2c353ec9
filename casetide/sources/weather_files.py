"""Parse semicolon-delimited weather files, using each file's own header.

Station deliveries and forecast request uploads share this layout: a date column and any set of
measures, in any order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.codes import key_from_filename
from casetide.functions.delimited import normalize_title, split_lines
from casetide.functions.parsing import parse_decimal_comma, parse_iso_date

SEPARATOR = ";"
DATE_COLUMN = "data_medicao"


def parse_column_headers(files: DataFrame) -> DataFrame:
    """Return each file's raw and normalized column names, flagging empty or duplicate ones."""
    headers = (
        _with_header(files.filter(~F.col("continued")))
        .select(
            "file_name",
            F.posexplode(F.split("header", SEPARATOR)).alias("index", "title"),
        )
        .withColumn("name", normalize_title(F.col("title")))
    )
    name_count = F.count("*").over(Window.partitionBy("file_name", F.lower("name")))
    problem = F.when(F.col("name") == "", "empty").when(name_count > 1, "collision")
    position = F.col("index") + 1
    return headers.select(
        "file_name",
        position.alias("position"),
        "title",
        "name",
        problem.alias("problem"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each row's ``content`` without exploding it, adding three columns.

    ``file_fault`` is 'empty', 'missing_column', 'bad_titles' or null. ``measures`` holds the
    lowercase names of the file's measures. ``lines`` is null for an invalid file, and otherwise
    has an entry per data line: line_no, line, day, ``values`` in the order of ``measures``, and
    ``fault``, which is 'field_count', 'bad_date', 'bad_measure' or null.
    """
    names = F.col("names")
    date_index = F.col("date_at")
    invalid_header = F.array_contains(names, "") | (
        F.size(F.array_distinct(names)) < F.size(names)
    )
    file_fault = (
        F.when(names.isNull(), "empty")
        .when(date_index < 0, "missing_column")
        .when(invalid_header, "bad_titles")
    )

    def split_line(line: Column) -> Column:
        return line.withField("cells", F.split(line["line"], SEPARATOR))

    def parse_values(line: Column) -> Column:
        measure_fields = F.filter(line["cells"], lambda _, index: index != date_index)
        line_with_day = line.withField(
            "day", parse_iso_date(F.get(line["cells"], date_index))
        )
        return line_with_day.withField(
            "values", F.transform(measure_fields, parse_decimal_comma)
        )

    def validate_line(line: Column) -> Column:
        fault = (
            F.when(F.size(line["cells"]) != F.size(names), "field_count")
            .when(line["day"].isNull(), "bad_date")
            .when(F.exists(line["values"], F.isnan), "bad_measure")
        )
        return line.withField("fault", fault).dropFields("cells")

    lines = F.when(F.col("file_fault").isNull(), F.slice("lines", 2, F.size("lines")))
    for step in (split_line, parse_values, validate_line):
        lines = F.transform(lines, step)
    raw_names = F.split("header", SEPARATOR)
    return (
        _with_header(files)
        .withColumn(
            "names", F.transform(raw_names, lambda name: F.lower(normalize_title(name)))
        )
        .withColumn("date_at", F.array_position(names, DATE_COLUMN).cast("int") - 1)
        .withColumn("file_fault", file_fault)
        .withColumns({"measures": F.array_remove(names, DATE_COLUMN), "lines": lines})
        .drop("header", "names", "date_at")
    )


def read_measurements(chunks: DataFrame) -> DataFrame:
    """Return one row per parsed station file line, with the municipality from the file name.

    An invalid or header-only file still yields one row, with a null ``line``.
    """
    lines = parse_files(chunks).select(
        "file_name",
        "received_at",
        "line_offset",
        "file_fault",
        "measures",
        F.inline_outer("lines"),
    )
    return lines.withColumns(
        {
            "municipality": key_from_filename(F.col("file_name")),
            "line_no": F.col("line_no") + F.col("line_offset"),
        }
    ).drop("line_offset")


def measure_value(measure: str, values: Column | str = "values") -> Column:
    """Return a parsed line's value for ``measure``, or null if the value or column is missing."""
    index = F.array_position("measures", measure).cast("int") - 1
    return F.get(values, index).alias(measure)


def _with_header(files: DataFrame) -> DataFrame:
    """Add the numbered non-empty ``lines`` of each file, and the first of them as ``header``."""
    numbered_lines = F.transform(
        split_lines(F.col("content")),
        lambda line, index: F.struct((index + 1).alias("line_no"), line.alias("line")),
    )
    lines = F.filter(numbered_lines, lambda entry: entry["line"] != "")
    return files.withColumn("lines", lines).withColumn(
        "header", F.get("lines", 0)["line"]
    )
