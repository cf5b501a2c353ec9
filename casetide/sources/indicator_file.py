"""Read the static municipal indicators from a single comma-separated file."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.functions.codes import canonical_key
from casetide.functions.parsing import full_match, parse_decimal_comma, parse_integer
from casetide.operators.cleaning import normalize_column_names

CODE_COLUMN = "codigo_ibge"

_INFINITY_PATTERN = "(?i) *[-+]?inf(?:inity)? *"


def read_indicator_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the indicators with normalized column names and the seven-digit code as ``codigo_ibge``.

    A column is inferred as numeric if every value is a plain number or missing. Boolean columns
    are cast to 1 and 0, and all others remain strings. The type matters downstream: ``1e5`` is
    100000 in a numeric column, but a string is parsed to its first number, 1. Rows without an
    integer code do not identify a municipality and are dropped.
    """
    df = normalize_column_names(
        spark.read.csv(path, header=True, multiLine=True, escape='"')
    )
    code_column = next(
        (name for name in df.columns if _normalize_name(name) == CODE_COLUMN), None
    )
    if code_column is None:
        raise ValueError(f"{path} has no {CODE_COLUMN} column")
    names = [name for name in df.columns if name != code_column]
    dtypes = df.agg(
        F.array(*[_infer_column_type(F.col(name)) for name in names])
    ).first()[0]
    return df.select(
        parse_integer(canonical_key(F.col(code_column))).alias(CODE_COLUMN),
        *[
            _cast_cell(F.col(name), dtype).alias(name)
            for name, dtype in zip(names, dtypes)
        ],
    ).filter(F.col(CODE_COLUMN).isNotNull())


def _infer_column_type(column: Column) -> Column:
    """Build an aggregate expression that classifies a column as 'number', 'flag' or 'text'."""
    is_non_numeric = column.contains(",") | F.isnan(_number(column))
    is_non_boolean = ~full_match(column, "(?i)true|false")
    return (
        F.when(F.count_if(is_non_numeric) == 0, "number")
        .when(F.count_if(is_non_boolean) == 0, "flag")
        .otherwise("text")
    )


def _cast_cell(column: Column, dtype: str) -> Column:
    if dtype == "number":
        return _number(column)
    return column.cast("boolean").cast("double") if dtype == "flag" else column


def _number(column: Column) -> Column:
    """Parse a number, returning null for infinity (numeric but unusable) and NaN for other text."""
    return F.when(~full_match(column, _INFINITY_PATTERN), parse_decimal_comma(column))


def _normalize_name(name: str) -> str:
    """Lowercase a name and strip its accents, so that variants of ``codigo_ibge`` match."""
    return (
        unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode().lower()
    )
