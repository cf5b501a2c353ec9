"""Decompose a forecast into additive contributions from feature groups."""

from collections.abc import Mapping, Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.models.forecaster import Forecaster


def compute_group_shapley_values(
    forecaster: Forecaster,
    df: DataFrame,
    keys: Sequence[str],
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute exact Shapley values of the feature ``groups`` for each row, one column per group.

    ``baseline`` is the forecast with every feature set to its training mean. Each row is scored
    once per coalition (subset of groups), with the remaining groups set to their means. The
    baseline and the contributions sum to ``prediction``.
    """
    num_groups = len(groups)
    full_mask = 2**num_groups - 1
    coalition_mask = F.col("_subset")
    prediction = F.col("_outcome")

    def includes_group(index: int) -> Column:
        return F.bit_get(coalition_mask, F.lit(index)) == 1

    def compute_contribution(index: int) -> Column:
        weights_by_size = F.lit(
            [
                1 / (num_groups * comb(num_groups - 1, size))
                for size in range(num_groups)
            ]
        )
        size = F.bit_count(coalition_mask)
        weight = F.when(includes_group(index), weights_by_size[size - 1]).otherwise(
            -weights_by_size[size]
        )
        return F.sum(weight * prediction)

    moments = forecaster.scaler.moments
    coalitions = df.withColumn("_subset", F.explode(F.lit(list(range(full_mask + 1)))))
    coalitions = coalitions.withColumns(
        {
            name: F.when(includes_group(index), F.col(name)).otherwise(
                moments[name].mean
            )
            for index, feature_names in enumerate(groups.values())
            for name in feature_names
        }
    )
    return (
        forecaster.predict(coalitions, "_outcome")
        .groupBy(*keys)
        .agg(
            F.max(F.when(coalition_mask == full_mask, prediction)).alias("prediction"),
            F.max(F.when(coalition_mask == 0, prediction)).alias("baseline"),
            *[
                compute_contribution(index).alias(group)
                for index, group in enumerate(groups)
            ],
        )
    )
