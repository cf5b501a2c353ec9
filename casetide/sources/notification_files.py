"""Parse delivered notification exports, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.delimited import split_fields, split_records, unquote

# Required columns in every export.
DATE_COLUMN = "DT_NOTIFIC"
CODE_COLUMN = "ID_MUNICIP"


def read_notifications(files: DataFrame) -> DataFrame:
    """Return one row per record: file_name, file_fault, is_record, dt_notific, id_municip.

    A file with no records still yields one row, with ``is_record`` false, so it appears in reports.
    ``file_fault`` is 'empty' or 'missing_column' if the file is invalid.
    """
    parsed_files = _with_header(files)
    records = F.col("records")
    body = F.when(F.col("file_fault").isNull(), F.slice(records, 2, F.size(records)))
    fields = parsed_files.select(
        "file_name",
        "file_fault",
        "date_at",
        "code_at",
        F.explode_outer(body).alias("record"),
    ).withColumn("fields", split_fields(F.col("record")))
    return fields.select(
        "file_name",
        "file_fault",
        F.col("record").isNotNull().alias("is_record"),
        unquote(F.get("fields", "date_at")).alias("dt_notific"),
        unquote(F.get("fields", "code_at")).alias("id_municip"),
    )


def _with_header(files: DataFrame) -> DataFrame:
    def index_of(column_name: str) -> Column:
        return (F.array_position("titles", column_name) - 1).cast("int")

    return (
        files.withColumn("records", split_records(F.col("content")))
        .withColumn("titles", F.transform(split_fields(F.get("records", 0)), unquote))
        .withColumns(
            {"date_at": index_of(DATE_COLUMN), "code_at": index_of(CODE_COLUMN)}
        )
        .withColumn(
            "file_fault",
            F.when(F.col("titles").isNull(), "empty").when(
                F.least("date_at", "code_at") < 0, "missing_column"
            ),
        )
    )
