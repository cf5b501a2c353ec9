"""Standardize features using statistics from the training set."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import quoted
from casetide.runtime import create_small_dataframe

# Whole-stage codegen supports up to 100 fields, and each feature's moments need seven.
_FEATURES_PER_AGGREGATE = 12


@dataclass(frozen=True)
class Moments:
    """Summary statistics for one feature over the training set."""

    mean: float = 0.0
    scale: float = 1.0
    minimum: float | None = None
    maximum: float | None = None

    @property
    def constant(self) -> bool:
        return self.minimum == self.maximum


@dataclass(frozen=True)
class Scaler:
    """Centres on the mean and divides by the population standard deviation, or by 1 if constant.

    MLlib's ``StandardScaler`` uses the sample standard deviation and maps a feature that was
    constant in training to 0, even when later rows have a different value.
    """

    train_rows: int
    moments: dict[str, Moments]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the moments of all features, scanning each column of a stored table once.

        Batching the features keeps each aggregate narrow enough for whole-stage codegen, and
        aggregating without grouping keys avoids a group lookup for each value.
        """
        stats_template = "struct({0} AS index, count(*), avg({1}), stddev_pop({1}), min({1}), max({1}))"

        def summarize(batch: Sequence[tuple[int, str]]) -> DataFrame:
            stats_exprs = (
                stats_template.format(index, f"double({quoted(name)})")
                for index, name in batch
            )
            return train_df.agg(
                F.array(*map(F.expr, stats_exprs)).alias("each")
            ).select(F.inline("each"))

        batch_dfs = map(
            summarize, batched(enumerate(features), _FEATURES_PER_AGGREGATE)
        )
        summaries = reduce(DataFrame.union, batch_dfs).collect() if features else []
        train_rows = 0
        moments = dict.fromkeys(features, Moments())
        for index, train_rows, mean, stddev, minimum, maximum in summaries:
            if not train_rows:
                break
            if minimum == maximum:
                mean, stddev = minimum, 0.0
            moments[features[index]] = Moments(mean, stddev or 1.0, minimum, maximum)
        return cls(train_rows, moments)

    @property
    def varying(self) -> list[str]:
        """The names of the non-constant features."""
        return [name for name, moments in self.moments.items() if not moments.constant]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace features with their scaled values, without clipping to the training range."""
        return df.withColumns({name: self.scaled(name) for name in self.moments})

    def scaled(self, name: str) -> Column:
        moments = self.moments[name]
        centred = f"{quoted(name)} - double('{moments.mean!r}')"
        return F.expr(f"({centred}) / double('{moments.scale!r}')")

    def rounded(self, digits: int = 9) -> "Scaler":
        """Return a copy rounded to remove floating-point noise caused by task completion order.

        That noise can move a value across a tree's split threshold and change the model on a rerun.
        """

        def round_moments(moments: Moments) -> Moments:
            if moments.constant or not math.isfinite(moments.scale):
                return moments
            decimals = digits - math.ceil(math.log10(moments.scale))
            return replace(
                moments,
                mean=round(moments.mean, decimals),
                scale=round(moments.scale, decimals),
            )

        return Scaler(
            self.train_rows,
            {name: round_moments(m) for name, m in self.moments.items()},
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per feature, or no rows if the training set was empty."""
        rows = [
            (
                name,
                position,
                self.train_rows,
                m.mean,
                m.scale,
                m.minimum,
                m.maximum,
                m.constant,
            )
            for position, (name, m) in enumerate(self.moments.items(), start=1)
            if self.train_rows
        ]
        return create_small_dataframe(
            spark,
            rows,
            "feature string, position int, train_rows bigint, mean double, scale double, "
            "minimum double, maximum double, constant boolean",
        )

    def to_json(self) -> dict:
        features = [
            {"name": name, **asdict(moments)} for name, moments in self.moments.items()
        ]
        return {"train_rows": self.train_rows, "features": features}

    @classmethod
    def from_json(cls, document: dict) -> "Scaler":
        entries = [dict(entry) for entry in document["features"]]
        return cls(
            document["train_rows"], {e.pop("name"): Moments(**e) for e in entries}
        )
