"""Joining and deduplicating on keys that may be null or skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Also useful when ``left_df`` has skewed join keys. Adaptive query execution splits a skewed join
    only if both sides come directly from a shuffle, which is not true of a plain join to an
    aggregate. Null-safe keys hash differently from grouping keys, so both sides are shuffled here.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in ``order_by`` order, with nulls sorting first.

    Partial aggregation keeps one row per key in each task, so hot keys do not skew the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
