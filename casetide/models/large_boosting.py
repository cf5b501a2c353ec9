"""Fit gradient-boosted trees on millions of rows, using the same binned blocks as large forests.

As in MLlib, the first tree is fit to the labels with weight 1, and each later tree is fit to twice
the residuals and weighted by the step size. No per-row state is stored between passes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Predictor
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from casetide.models import histograms
from casetide.models.large_forest import BinnedRows, Tree, save_trees
from casetide.runtime import scratch_scope

# Maximum number of cells in the histogram that each core sends to the driver per pass.
_MAX_CELLS = 2**15

# Fitted values are quantized to this many bits during training, so that residual sums are exact
# for count labels and the model does not depend on how the rows are partitioned.
_FITTED_BITS = 24


def supports_large_boosting(estimator: Predictor, num_features: int) -> bool:
    """Return whether ``fit_large_boosting`` supports all params and the histogram size per level."""
    return (
        isinstance(estimator, GBTRegressor)
        and estimator.getLossType() == "squared"
        and estimator.getFeatureSubsetStrategy() == "all"
        and estimator.getSubsamplingRate() == 1
        and estimator.getMinInfoGain() == estimator.getMinWeightFractionPerNode() == 0
        and not any(map(estimator.isSet, ("weightCol", "validationIndicatorCol")))
        and min(estimator.getMaxIter(), estimator.getMaxDepth()) > 0
        and estimator.getMaxBins() <= 256
        and 2 ** (estimator.getMaxDepth() - 2) * num_features * estimator.getMaxBins()
        <= _MAX_CELLS
    )


def fit_large_boosting(estimator: GBTRegressor, rows: BinnedRows) -> GBTRegressionModel:
    """Fit gradient-boosted trees sequentially, each on all rows."""
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    ensemble, resolution = [], None
    for weight in weights:
        tree = _grow(estimator, rows, ensemble)
        totals = histograms.flatten_tree(tree)["total"]
        node_values = weight * totals.imag / totals.real
        resolution = resolution or 2.0 ** (
            math.frexp(np.abs(node_values).max())[1] - _FITTED_BITS
        )
        ensemble.append((tree, (node_values / resolution).round() * resolution))
    spark = rows.blocks.sparkSession
    trees = [tree for tree, _ in ensemble]
    with scratch_scope():
        return GBTRegressionModel.load(
            save_trees(spark, estimator, trees, rows.edges, weights)
        )


def _grow(
    estimator: GBTRegressor, rows: BinnedRows, ensemble: list[tuple[Tree, np.ndarray]]
) -> Tree:
    levels, parents = [], None
    for _ in range(estimator.getMaxDepth()):
        histogram = _compute_residual_histogram(
            rows, ensemble, levels, estimator.getMaxBins()
        )
        if levels:
            histogram = histograms.add_sibling_histograms(
                histogram, parents, levels[-1]
            )
        levels.append(
            histograms.find_best_splits(histogram, estimator.getMinInstancesPerNode())
        )
        parents = histogram[:, levels[-1]["feature"] != histograms.LEAF]
        if not parents.size:
            break
    return levels


def _compute_residual_histogram(
    rows: BinnedRows,
    ensemble: list[tuple[Tree, np.ndarray]],
    levels: Tree,
    num_bins: int,
) -> np.ndarray:
    """Build the histogram of the pseudo-residuals of ``ensemble`` in one pass over all rows."""
    feature_indices = rows.columns
    shape = (
        len(feature_indices),
        len(histograms.get_split_nodes(levels[-1])) if levels else 1,
        num_bins,
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_histogram = np.zeros(shape, complex)
        for batch in batches:
            for labels, binned in zip(batch["labels"], batch["bins"]):
                targets = np.frombuffer(labels.as_buffer())
                binned = np.frombuffer(binned.as_buffer(), np.uint8).reshape(
                    len(targets), -1
                )
                if feature_indices != list(range(binned.shape[1])):
                    binned = binned.take(feature_indices, axis=1)
                if ensemble:
                    predictions = (
                        values.take(histograms.reached(binned, tree))
                        for tree, values in ensemble
                    )
                    targets = 2 * (targets - sum(predictions))
                partial_histogram += histograms.build_unweighted_histogram(
                    binned, targets, levels, num_bins
                )
        yield pa.RecordBatch.from_pylist([histograms.packed(partial_histogram)])

    num_cores = rows.blocks.sparkSession.sparkContext.defaultParallelism
    blocks_df = rows.blocks.drop("hashes").coalesce(num_cores)
    histogram = np.zeros(shape, complex)
    for filled, amounts in blocks_df.mapInArrow(
        aggregate_partition, "filled binary, amounts binary"
    ).collect():
        histograms.add_packed(histogram, filled, amounts)
    return histogram
