"""Simple exponential smoothing of each municipality's counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))

# Relative tolerance within which sums of squared errors are treated as equal.
_TIE_TOLERANCE = 1e-9


def fit_exponential_smoothing(
    daily_df: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Return the best ``alpha``, its RMSE and forecast per municipality with at least two days.

    The level starts at the first count and is updated by ``alpha`` times each later error. Ties go
    to the smallest ``alpha``. The recurrence runs over an array of one count per day.
    """

    def smooth_counts(alpha: Column) -> Column:
        def update_state(state: Column, cases: Column) -> Column:
            error = cases - state["level"]
            return build_state(
                state["level"] + alpha * error, state["loss"] + error * error
            )

        def build_state(level: Column, loss: Column) -> Column:
            return F.struct(
                alpha.alias("alpha"), level.alias("level"), loss.alias("loss")
            )

        initial_state = build_state(F.get("counts", 0).cast("double"), F.lit(0.0))
        return F.aggregate(
            F.slice("counts", 2, F.col("steps")), initial_state, update_state
        )

    sorted_series = F.sort_array(F.collect_list(F.struct("day", "cases")))
    loss_threshold = F.array_min("runs.loss") * (1 + _TIE_TOLERANCE)
    return (
        daily_df.groupBy("municipality")
        .agg(F.max("day").alias("last_day"), sorted_series["cases"].alias("counts"))
        .withColumn("steps", F.size("counts") - 1)
        .filter(F.col("steps") > 0)
        .withColumn("runs", F.transform(F.lit(sorted(alphas)), smooth_counts))
        .withColumn(
            "best",
            F.get(F.filter("runs", lambda run: run["loss"] <= loss_threshold), 0),
        )
        .select(
            "municipality",
            "last_day",
            F.col("steps").cast("bigint"),
            "best.alpha",
            F.sqrt(F.col("best.loss") / F.col("steps")).alias("rmse"),
            F.col("best.level").alias("forecast"),
        )
    )
