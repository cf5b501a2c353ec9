"""Normalize column names and clean numeric values for use as model input."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.delimited import normalize_title
from casetide.functions.parsing import extract_number, finite_or_null
from casetide.runtime import create_small_dataframe


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize column names like file headers, raising if any become empty or duplicated."""
    headers_df = create_small_dataframe(
        df.sparkSession, zip(df.columns), "title string"
    )
    names = [
        name for (name,) in headers_df.select(normalize_title(F.col("title"))).collect()
    ]
    name_counts = Counter(name.lower() for name in names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names)
        if not name or name_counts[name.lower()] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"these titles clean to nothing or to the same name: {invalid_headers}"
        )
    return df.toDF(*names)


def coerce_text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Convert all columns not in ``exclude`` to double. Strings give their first number or null."""
    return df.withColumns(
        {
            name: (
                extract_number(F.col(name))
                if dtype == "string"
                else F.col(name).cast("double")
            )
            for name, dtype in df.dtypes
            if name not in exclude
        }
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(F.col(name)) for name in _get_double_columns(df)}
    )


def fill_missing(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null, NaN and infinities with ``value`` in every double column."""
    return df.withColumns(
        {
            name: F.coalesce(finite_or_null(F.col(name)), F.lit(value))
            for name in _get_double_columns(df)
        }
    )


def _get_double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]
