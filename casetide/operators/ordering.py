"""Exact row numbers, running totals and ranks over tables too large for one task.

An unpartitioned window would sort all rows in a single task. These operators range-partition the
rows, process each partition independently, and combine only one total per partition. The partitions
are materialized first, so losing an executor cannot change their boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.statistics import has_multiple_values
from casetide.operators.joins import null_safe_join
from casetide.runtime import materialize, create_small_dataframe

MUNICIPALITY_ORDER = ("municipality", "day")
TIME_ORDER = ("day", "municipality")
HOLDOUT_SHARE = Fraction(1, 5)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 1 by a unique sort key; return the result and its row count."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    # Only one row per shuffle partition is collected and broadcast, regardless of table size.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=1))
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ],
        "_range int, _shift bigint",
    )
    numbered_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumn(
        output_column, F.col("_slot") + F.col("_shift")
    )
    return numbered_df.drop("_range", "_slot", "_shift"), starts[-1] - 1


def holdout_size(row_count: int, holdout_share: Fraction = HOLDOUT_SHARE) -> int:
    return math.ceil(row_count * holdout_share)


def split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("holdout")


@dataclass(frozen=True)
class TrainHoldoutSplit:
    """A table and the predicate on its keys that splits it into training and holdout rows."""

    rows: DataFrame
    is_train: Column
    train_rows: int
    holdout_rows: int

    @property
    def side(self) -> Column:
        return split_label(self.is_train)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.is_train)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(~self.is_train)


def split_by_order(
    df: DataFrame,
    order_by: Sequence[str] = MUNICIPALITY_ORDER,
    holdout_share: Fraction = HOLDOUT_SHARE,
) -> TrainHoldoutSplit:
    """Hold out exactly the last ``holdout_share`` of rows, rounded up.

    The sort key must be unique and non-null. Rows are counted by its first column, and only the
    group containing the last training row is sorted. Each split is a filter pushed down to the
    scan, so ``df`` should be a stored table rather than a long query plan.
    """
    leading_column = order_by[0]
    group_counts_df = add_running_total(
        df.groupBy(leading_column).count(), (), [leading_column], "count"
    )
    total_rows = df.count()
    train_rows = total_rows - holdout_size(total_rows, holdout_share)
    if not train_rows:
        return TrainHoldoutSplit(df, F.lit(False), 0, total_rows)

    # Collect keys as strings, because Python dates support only a limited range of years.
    def to_typed_literal(name: str, text: str) -> Column:
        return F.lit(text).cast(df.schema[name].dataType)

    position_in_group = train_rows - F.col("running") + F.col("count")
    ((boundary_group, boundary_position),) = (
        group_counts_df.filter(position_in_group.between(1, F.col("count")))
        .select(F.col(leading_column).cast("string"), position_in_group)
        .collect()
    )
    keys_df = df.filter(
        F.col(leading_column) == to_typed_literal(leading_column, boundary_group)
    ).select(*order_by)
    numbered_df, _ = add_row_numbers(keys_df, order_by)
    string_keys = [F.col(name).cast("string") for name in order_by]
    (last_train_key,) = (
        numbered_df.filter(F.col("position") == boundary_position)
        .select(string_keys)
        .collect()
    )
    is_train = F.lit(True)
    for name in reversed(order_by):
        key = F.col(name)
        bound = to_typed_literal(name, last_train_key[name])
        is_train = (key < bound) | ((key == bound) & is_train)
    return TrainHoldoutSplit(df, is_train, train_rows, total_rows - train_rows)


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add each key's cumulative sum of ``value_column`` as ``running`` and full sum as ``total``.

    Range partitioning spreads a skewed key over multiple tasks. If ``keys`` is empty, the sums
    cover the whole table.
    """
    if not keys:
        single_group_df = df.withColumn("_whole", F.lit(True))
        return add_running_total(
            single_group_df, ["_whole"], order_by, value_column
        ).drop("_whole")
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            *keys,
            "_range",
            (F.sum("_sum").over(key_window.orderBy("_range")) - F.col("_sum")).alias(
                "_carry"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    partial_sums_df = partitioned_df.withColumn(
        "running", F.sum(value_column).over(partition_window)
    )
    return (
        null_safe_join(partial_sums_df, offsets_df, [*keys, "_range"], "inner")
        .withColumn("running", F.col("running") + F.col("_carry"))
        .drop("_range", "_carry")
    )


def rank_correlation(
    df: DataFrame, group_key: str, x_column: str, y_column: str
) -> DataFrame:
    """Compute Spearman's correlation per group, averaging ties; null if a column is constant."""
    pairs_df = materialize(
        df.groupBy(
            group_key,
            F.col(x_column).cast("double").alias("x"),
            F.col(y_column).cast("double").alias("y"),
        ).agg(F.count("*").alias("n"))
    )
    value_counts_df = (
        pairs_df.unpivot([group_key, "n"], ["x", "y"], "side", "value")
        .groupBy(group_key, "side", "value")
        .agg(F.sum("n").alias("n"))
    )
    # Centre ranks on 0 by subtracting the overall mean rank from each value's average rank.
    centred_rank = F.col("running") - (F.col("n") + F.col("total")) / 2
    ranks_df = add_running_total(value_counts_df, [group_key, "side"], ["value"], "n")
    for side in ("x", "y"):
        side_ranks_df = ranks_df.filter(F.col("side") == side).select(
            group_key, F.col("value").alias(side), centred_rank.alias(f"{side}_rank")
        )
        pairs_df = null_safe_join(pairs_df, side_ranks_df, [group_key, side], "inner")
    n = F.col("n")
    x = F.col("x_rank")
    y = F.col("y_rank")
    correlation = F.try_divide(
        F.sum(n * x * y), F.sqrt(F.sum(n * x * x) * F.sum(n * y * y))
    )
    return pairs_df.groupBy(group_key).agg(
        F.when(has_multiple_values(x) & has_multiple_values(y), correlation).alias(
            "rank_correlation"
        )
    )
