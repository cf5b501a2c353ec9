"""Prediction intervals calibrated on the observed counts for similar past predictions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.columns import LABEL
from casetide.models.forecaster import Forecaster


def _prediction_bucket(prediction_col: str) -> Column:
    """Bucket predictions in geometric steps of about 20%. No 64-bit count exceeds bucket 260."""
    return F.floor(4 * F.log2(1 + 4 * F.greatest(prediction_col, F.lit(0.0)))).cast(
        "int"
    )


@dataclass(frozen=True)
class IntervalForecaster:
    """A forecaster with lower and upper label percentiles for each prediction bucket.

    Counts are non-negative and their variance grows with their size, so a fixed margin would be
    too wide for villages and too narrow for cities.
    """

    forecaster: Forecaster
    lower: list[float]
    upper: list[float]

    @classmethod
    def calibrate(
        cls, forecaster: Forecaster, df: DataFrame, coverage: float
    ) -> "IntervalForecaster":
        """Compute per-bucket label percentiles from ``df``, interpolating empty buckets."""
        tail_prob = (1 - coverage) / 2
        bucket_percentiles = sorted(
            forecaster.predict(df)
            .groupBy(_prediction_bucket("predicted"))
            .agg(F.percentile(LABEL, [tail_prob, 1 - tail_prob]))
            .collect()
        )
        buckets, bounds = zip(*bucket_percentiles)
        lower, upper = (
            np.interp(range(buckets[-1] + 1), buckets, values).tolist()
            for values in zip(*bounds)
        )
        return cls(forecaster, lower, upper)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted``, ``lower`` and ``upper`` columns."""
        bucket = F.least(_prediction_bucket("predicted"), F.lit(len(self.lower) - 1))
        return self.forecaster.predict(df).withColumns(
            {"lower": F.lit(self.lower)[bucket], "upper": F.lit(self.upper)[bucket]}
        )
