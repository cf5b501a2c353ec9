"""Train regressors on scaled features to predict the next case count."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import chain
from threading import Lock
from typing import TypeVar

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, LABEL, get_required_measures
from casetide.models.large_boosting import fit_large_boosting, supports_large_boosting
from casetide.models.large_forest import (
    BinnedRows,
    FittedForest,
    binned_rows,
    fit_large_forests,
    supports_large_forest,
)
from casetide.models.tree_arrays import TreeArrays
from casetide.operators.scaling import Scaler
from casetide.runtime import run_in_parallel, create_small_dataframe

T = TypeVar("T")

SEED = 42

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8

# At or above this row count, training time is dominated by data scans rather than node count.
_LARGE_FOREST_ROWS = 250_000

# Number of copies of its split statistics that a task holds while merging and sending them.
_STATISTICS_COPIES = 4

# Heap budget per forest being trained, including its cached samples and node IDs.
_HEAP_MB_PER_FIT = 2048

# Enough to keep the cores busy. Each concurrent fit caches its own binned rows.
_MAX_CONCURRENT_LARGE_FORESTS = 3

_FEATURES_COL = "_features"
_PREDICTION_COL = "_prediction"


def random_forest(
    trees: int = 100, max_depth: int = 10, min_leaf_rows: int = 1, max_bins: int = 64
) -> RandomForestRegressor:
    """Build a bootstrapped, squared-error forest that considers every feature at each split.

    Counts have a long tail, which MLlib's default of 32 bins collapses into a single bin.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        maxBins=max_bins,
        featureSubsetStrategy="all",
        cacheNodeIds=True,
        seed=SEED,
    )


def build_gbt_regressor(
    trees: int = 12, max_depth: int = 4, step_size: float = 0.4
) -> GBTRegressor:
    """Build a squared-error GBT regressor. Each level of each tree requires a full data scan."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=step_size,
        minInstancesPerNode=20,
        maxBins=64,
        seed=SEED,
    )


def feature_array(scaler: Scaler, features: Sequence[str], precision: str) -> Column:
    return F.array(*(scaler.scaled(name).cast(precision) for name in features))


def feature_vector(
    scaler: Scaler, features: Sequence[str], precision: str = "double"
) -> Column:
    return array_to_vector(feature_array(scaler, features, precision))


def _get_feature_precision(regressor: Predictor | PredictionModel) -> str:
    """Use single precision for tree models so they cannot split on rounding noise in a mean."""
    return "float" if regressor.hasParam("maxDepth") else "double"


def fit_concurrently(
    spark: SparkSession, fit_fns: Iterable[Callable[[], T]]
) -> list[T]:
    """Run model fits in parallel, with concurrency limited by heap size."""
    return run_in_parallel(
        spark, fit_fns, width=max(1, _heap_mb(spark) // _HEAP_MB_PER_FIT)
    )


def _heap_mb(spark: SparkSession) -> int:
    return spark._jvm.Runtime.getRuntime().maxMemory() >> 20


def _task_memory_mb(spark: SparkSession) -> int:
    """Return the executor heap available per task, in MB."""
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        return _heap_mb(spark) // sc.defaultParallelism
    return sc._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "1")
    )


@dataclass(frozen=True)
class Forecaster:
    """A fitted model with the scaler and the ordered feature names that it was trained with.

    If ``trees`` is set, predictions use these arrays instead of the MLlib model.
    """

    fitted: PredictionModel | FittedForest
    scaler: Scaler
    features: tuple[str, ...]
    trees: TreeArrays | None = None

    @property
    def model(self) -> PredictionModel:
        """The underlying MLlib model."""
        return (
            self.fitted.model if isinstance(self.fitted, FittedForest) else self.fitted
        )

    @property
    def measures(self) -> list[str]:
        """The weather measures that the model needs."""
        return get_required_measures(self.features)

    def predict(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add an unrounded prediction column. Features are matched by name, in any order."""
        if missing := [name for name in self.features if name not in rows.columns]:
            raise ValueError(
                f"the input lacks features of the model: {', '.join(missing)}"
            )
        if self.trees:
            values = feature_array(self.scaler, self.features, "float")
            return rows.withColumn(output_col, self.trees.prediction(values))
        vector = feature_vector(
            self.scaler, self.features, _get_feature_precision(self.model)
        )
        scored_df = self.model.transform(rows.withColumn(_FEATURES_COL, vector))
        return scored_df.withColumn(output_col, F.col(_PREDICTION_COL)).drop(
            _FEATURES_COL, _PREDICTION_COL
        )

    def ranking(self) -> list[tuple[str, float]]:
        """Return a tree ensemble's feature importances, highest first, breaking ties by name."""
        importances = zip(
            self.features, self.model.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def ranking_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, self.features.index(name) + 1, rank, importance)
            for rank, (name, importance) in enumerate(self.ranking(), start=1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, position int, rank int, importance double"
        )


class TrainingSet:
    """Training data and its fitted scaler, reusable across models.

    MLlib samples per partition, so a seed alone does not make a fit reproducible. Partitioning
    and sort order therefore depend only on ``key_cols`` and the row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        key_cols: Sequence[str] = KEY_COLUMNS,
    ):
        self.scaler = Scaler.fit(rows, features).rounded()
        self.size = self.scaler.train_rows
        self.rows = rows
        self.label = label
        self._keys = key_cols
        num_partitions = max(
            _MIN_PARTITIONS, math.ceil(self.size / _ROWS_PER_PARTITION)
        )
        self._laid_out = rows.repartition(
            num_partitions, *key_cols
        ).sortWithinPartitions(*key_cols)
        self._shared: tuple[ExitStack, dict[tuple[int, int], BinnedRows]] | None = None
        self._binning = Lock()

    @contextmanager
    def sharing_bins(self) -> Iterator[None]:
        """Bin a large table once for all fits in this context, whichever features they use."""
        with ExitStack() as stack:
            previous, self._shared = self._shared, (stack, {})
            try:
                yield
            finally:
                self._shared = previous

    def fit(
        self, estimator: Predictor, features: Sequence[str] | None = None
    ) -> Forecaster:
        """Fit an MLlib regressor on the given features, or on all features by default."""
        if not self.size:
            raise ValueError("there are no rows to train on")
        features = tuple(features or self.scaler.moments)
        if self._is_large(estimator, features):
            return self._fit_large([estimator], features)[0]
        estimator = self._with_columns(estimator)
        if self.size >= _LARGE_FOREST_ROWS and supports_large_boosting(
            estimator, len(features)
        ):
            with self._binned(estimator, features) as binned:
                return Forecaster(
                    fit_large_boosting(estimator, binned), self.scaler, features
                )
        input_df = self._laid_out if estimator.hasParam("seed") else self.rows
        vector_metadata = {"ml_attr": {"num_attrs": len(features)}}
        vector = feature_vector(
            self.scaler, features, _get_feature_precision(estimator)
        )
        train_df = input_df.select(
            vector.alias(_FEATURES_COL, metadata=vector_metadata), self.label
        )
        if estimator.hasParam("maxMemoryInMB"):
            memory_budget_mb = (
                _task_memory_mb(self.rows.sparkSession) // _STATISTICS_COPIES
            )
            estimator.setMaxMemoryInMB(
                min(estimator.getMaxMemoryInMB(), memory_budget_mb)
            )
        return Forecaster(estimator.fit(train_df), self.scaler, features)

    def fit_forests(self, forests: Sequence[RandomForestRegressor]) -> list[Forecaster]:
        """Fit each forest on all features. Large forests differing only in depth share levels."""
        features, groups = tuple(self.scaler.moments), {}
        for forest in forests:
            params = {
                param.name: value for param, value in forest.extractParamMap().items()
            }
            params_without_depth = frozenset((params | {"maxDepth": None}).items())
            group_key = (
                params_without_depth
                if self._is_large(forest, features)
                else len(groups)
            )
            groups.setdefault(group_key, []).append(forest)

        def fit_group(group: list[RandomForestRegressor]) -> list[Forecaster]:
            return (
                self._fit_large(group, features) if group[1:] else [self.fit(group[0])]
            )

        fit_fns = [partial(fit_group, group) for group in groups.values()]
        with self.sharing_bins():
            forecasters = fit_concurrently(self.rows.sparkSession, fit_fns)
        forecaster_by_forest = dict(zip(chain(*groups.values()), chain(*forecasters)))
        return [forecaster_by_forest[forest] for forest in forests]

    def _is_large(self, estimator: Predictor, features: Sequence[str]) -> bool:
        return self.size >= _LARGE_FOREST_ROWS and supports_large_forest(
            estimator, len(features)
        )

    def _fit_large(
        self, forests: Sequence[RandomForestRegressor], features: tuple[str, ...]
    ) -> list[Forecaster]:
        forests = [self._with_columns(forest) for forest in forests]
        with self._binned(forests[0], features) as binned:
            fitted_forests = fit_large_forests(forests, binned)
        return [
            Forecaster(fitted, self.scaler, features, fitted.arrays())
            for fitted in fitted_forests
        ]

    def _binned(
        self, estimator: Predictor, features: Sequence[str]
    ) -> AbstractContextManager[BinnedRows]:
        feature_names = list(self.scaler.moments if self._shared else features)
        scaled_cols = [self.scaler.scaled(name) for name in feature_names]
        bin_rows = partial(
            binned_rows, estimator, self.rows, scaled_cols, self._keys, self.size
        )
        if not self._shared:
            return bin_rows()
        (stack, cache), cache_key = self._shared, (
            estimator.getSeed(),
            estimator.getMaxBins(),
        )
        with self._binning:
            if cache_key not in cache:
                cache[cache_key] = stack.enter_context(bin_rows())
        return nullcontext(
            cache[cache_key].only([feature_names.index(name) for name in features])
        )

    def _with_columns(self, estimator: Predictor) -> Predictor:
        return estimator.copy().setParams(
            featuresCol=_FEATURES_COL,
            labelCol=self.label,
            predictionCol=_PREDICTION_COL,
        )


def fit_per_training_set(
    spark: SparkSession, training_sets: Sequence[TrainingSet], estimator: Predictor
) -> list[Forecaster]:
    """Fit a separate model on each training set.

    A large forest leaves cores idle between levels and uses very little heap beyond its tasks
    and their cache, so several are trained concurrently regardless of heap size.
    """
    fit_fns = [partial(dataset.fit, estimator) for dataset in training_sets]
    if all(
        dataset._is_large(estimator, list(dataset.scaler.moments))
        for dataset in training_sets
    ):
        return run_in_parallel(spark, fit_fns, _MAX_CONCURRENT_LARGE_FORESTS)
    return fit_concurrently(spark, fit_fns)
