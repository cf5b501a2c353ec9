"""Fit a random forest on millions of rows, with one Spark aggregation per tree level.

MLlib caches about a kilobyte per row for 100 trees, and aggregates every row for every tree at
every level. Here a row takes one byte per feature plus 16 bytes, and is aggregated only for trees
that sampled it and only on the smaller side of a split. The result is a standard MLlib model.
"""

import json
import math
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Predictor
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.models import histograms
from casetide.models.tree_arrays import TreeArrays
from casetide.runtime import (
    run_in_parallel,
    materialize,
    create_scratch_folder,
    scratch_scope,
    create_small_dataframe,
    compute_task_count,
)

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

_ROWS_PER_TASK = 2_000_000
_MAX_CELLS = 2**24

# One tree's sparse histogram: a task's partial aggregate for a level, or the full parent level.
_HISTOGRAM_SCHEMA = "tree bigint, is_parent boolean, filled binary, amounts binary"

Tree = list[np.ndarray]


def supports_large_forest(estimator: Predictor, features: int) -> bool:
    """Return whether ``fit_large_forests`` supports all params and a tree level fits in a task."""
    return (
        isinstance(estimator, RandomForestRegressor)
        and estimator.getFeatureSubsetStrategy() == "all"
        and estimator.getBootstrap()
        and estimator.getSubsamplingRate() == 1
        and estimator.getMinInfoGain() == estimator.getMinWeightFractionPerNode() == 0
        and not estimator.isSet("weightCol")
        and estimator.getMaxBins() <= 256
        and 2 ** (estimator.getMaxDepth() - 1) * features * estimator.getMaxBins()
        <= _MAX_CELLS
    )


@dataclass(frozen=True)
class BinnedRows:
    """Cached ``blocks`` of training rows, the selected feature ``columns`` and their bin edges."""

    blocks: DataFrame
    columns: list[int]
    edges: list[np.ndarray]

    def only(self, indices: Sequence[int]) -> "BinnedRows":
        """Return the same rows with only the features at ``indices``."""
        columns, edges = (
            [items[i] for i in indices] for items in (self.columns, self.edges)
        )
        return BinnedRows(self.blocks, columns, edges)


@contextmanager
def binned_rows(
    estimator: Predictor,
    rows: DataFrame,
    features: Sequence[Column],
    keys: Sequence[str],
    size: int,
) -> Iterator[BinnedRows]:
    """Bin and cache all ``size`` rows for trees sharing the estimator's seed, bins and label."""
    examples = rows.select(
        F.xxhash64(F.lit(estimator.getSeed()), *keys).alias("hash"),
        F.col(estimator.getLabelCol()).cast("double").alias("label"),
        # One array column transfers to Python several times faster than one column per feature.
        F.array(*(feature.cast("float") for feature in features)).alias("values"),
    )
    edges = _compute_split_candidates(
        examples, len(features), size, estimator.getMaxBins()
    )
    num_partitions = compute_task_count(rows.sparkSession, size, _ROWS_PER_TASK)
    blocks_df = _binned(examples, edges).repartition(num_partitions).persist()
    try:
        yield BinnedRows(blocks_df, list(range(len(features))), edges)
    finally:
        blocks_df.unpersist()


@dataclass(frozen=True, eq=False)
class FittedForest:
    """The ``trees`` fitted with the params of ``forest``, and their bin edges."""

    spark: SparkSession
    forest: RandomForestRegressor
    trees: list[Tree]
    edges: list[np.ndarray]

    def arrays(self) -> TreeArrays:
        return TreeArrays.of_nodes(
            _build_ensemble_table(self.forest, self.trees, self.edges)
        )

    @cached_property
    def model(self) -> RandomForestRegressionModel:
        """The equivalent MLlib model, built lazily because it has to be saved and reloaded."""
        with scratch_scope():
            model_dir = save_trees(self.spark, self.forest, self.trees, self.edges)
            return RandomForestRegressionModel.load(model_dir)


def fit_large_forests(
    forests: Sequence[RandomForestRegressor], rows: BinnedRows
) -> list[FittedForest]:
    """Fit ``forests`` that differ only in depth, each tree on a full-size bootstrap sample.

    Sampling depends only on the seed and a row's keys, and sums of counts are exact, so the model
    is independent of partitioning. A split does not depend on the levels below it either, so the
    shallower forests are obtained by truncating the deepest.
    """
    spark = rows.blocks.sparkSession
    edges = rows.edges
    with scratch_scope():
        trees = _grow(max(forests, key=RandomForestRegressor.getMaxDepth), rows)
    return [
        FittedForest(spark, forest, _truncate_trees(trees, forest.getMaxDepth()), edges)
        for forest in forests
    ]


def _compute_split_candidates(
    examples: DataFrame, features: int, size: int, bins: int
) -> list[np.ndarray]:
    """Compute each feature's candidate thresholds from a sample ten times the size of MLlib's."""
    stride = max(1, size // (10 * max(bins**2, 10_000)))
    sample = (
        examples.filter(F.pmod("hash", F.lit(stride)) == 0)
        .drop("hash", "label")
        .toArrow()
    )
    values = (
        sample["values"]
        .combine_chunks()
        .flatten()
        .to_numpy(False)
        .reshape(-1, features)
    )
    return [histograms.compute_bin_edges(column, bins) for column in values.T]


def _binned(examples: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Bin each batch of examples into one row holding the ``BinnedBlock`` arrays as bytes."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, labels = (batch[name].to_numpy(False) for name in ("hash", "label"))
            values = batch["values"].flatten().to_numpy(False).reshape(-1, len(edges))
            if not (np.isfinite(labels).all() and np.isfinite(values).all()):
                raise ValueError(
                    "features and labels must not be null, NaN or infinite"
                )
            bins = np.column_stack(list(map(histograms.bin_numbers, edges, values.T)))
            arrays = {"hashes": hashes, "labels": labels, "bins": bins}
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    return examples.mapInArrow(bin_batches, "hashes binary, labels binary, bins binary")


def _grow(forest: RandomForestRegressor, rows: BinnedRows) -> list[Tree]:
    """Grow all trees one level at a time, collecting only the chosen splits to the driver."""
    sc = rows.blocks.sparkSession.sparkContext
    num_features = len(rows.columns)
    trees = [[] for _ in range(forest.getNumTrees())]
    parents_df = None
    active_trees = dict(enumerate(trees))
    for depth in range(1, max(forest.getMaxDepth(), 1) + 1):
        trees_bc = sc.broadcast(active_trees)
        partials_df = _compute_partial_histograms(
            rows, trees_bc, forest.getSeed(), forest.getMaxBins()
        )
        if parents_df is not None:
            partials_df = partials_df.unionByName(parents_df)
        partials_df = partials_df.repartition(
            min(len(active_trees), sc.defaultParallelism), "tree"
        )
        level_df = materialize(
            _find_next_splits(partials_df, trees_bc, forest, num_features, depth)
        )
        for tree_id, nodes in level_df.select("tree", "nodes").collect():
            trees[tree_id].append(np.frombuffer(nodes, histograms.NODE_DTYPE))
        trees_bc.destroy()
        active_trees = {
            i: tree
            for i, tree in active_trees.items()
            if len(histograms.get_split_nodes(tree[-1]))
        }
        if not active_trees:
            break
        parents_df = level_df.filter(F.col("tree").isin(list(active_trees))).drop(
            "nodes"
        )
    return trees


def _truncate_trees(trees: list[Tree], max_depth: int) -> list[Tree]:
    """Truncate each tree to at most ``max_depth`` levels of splits."""
    if max_depth:
        return [tree[:max_depth] for tree in trees]
    roots = np.array([tree[0] for tree in trees])
    roots["feature"] = histograms.LEAF
    return [[root] for root in roots]


def _compute_partial_histograms(
    rows: BinnedRows, trees_bc: Broadcast, seed: int, bins: int
) -> DataFrame:
    """Compute per-partition histograms for the next level of every active tree."""
    feature_indices = rows.columns

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = bytearray(), bytearray(), bytearray()
        for batch in batches:
            for buffer, column in zip(buffers, batch.columns):
                for value in column:
                    buffer.extend(value.as_buffer())
        hashes, labels, binned = map(
            np.frombuffer, buffers, (np.uint64, float, np.uint8)
        )
        if not len(labels):
            return
        binned = binned.reshape(len(labels), -1)
        if feature_indices != list(range(binned.shape[1])):
            binned = binned.take(feature_indices, axis=1)
        order = histograms.order_by_path(binned, next(iter(trees_bc.value.values())))
        for array in (hashes, labels, binned):
            array[:] = array.take(order, axis=0)
        block = histograms.BinnedBlock(hashes, labels, binned)
        trees = trees_bc.value
        seeds = (np.random.SeedSequence([seed % 2**64, tree_id]) for tree_id in trees)
        salts = [
            int(tree_seed.generate_state(1, np.uint64)[0]) | 1 for tree_seed in seeds
        ]
        if any(trees.values()):
            partials = (
                histograms.tally([block], *args, bins)
                for args in zip(trees.values(), salts)
            )
        else:
            partials = block.roots(salts, bins)
        for tree_id, packed in zip(trees, map(histograms.packed, partials)):
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree_id, "is_parent": False} | packed]
            )

    return rows.blocks.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)


def _find_next_splits(
    partials_df: DataFrame,
    trees_bc: Broadcast,
    forest: RandomForestRegressor,
    features: int,
    depth: int,
) -> DataFrame:
    """Return each tree's next ``nodes`` and the histogram of those whose children may split."""
    bins = forest.getMaxBins()
    is_last_level = depth >= forest.getMaxDepth()
    min_leaf_rows = (
        forest.getMinInstancesPerNode() if forest.getMaxDepth() else math.inf
    )

    def find_tree_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id = key[0].as_py()
        levels = trees_bc.value[tree_id]
        num_nodes = len(histograms.get_split_nodes(levels[-1])) if levels else 1
        histogram, parent_histogram = np.zeros((2, features, num_nodes, bins), complex)
        for batch in batches:
            for partial in batch.to_pylist():
                target = parent_histogram if partial["is_parent"] else histogram
                histograms.add_packed(target, partial["filled"], partial["amounts"])
        if levels:
            histogram = histograms.add_sibling_histograms(
                histogram, parent_histogram, levels[-1]
            )
        nodes = histograms.find_best_splits(histogram, min_leaf_rows)
        is_expandable = (nodes["feature"] != histograms.LEAF) & (not is_last_level)
        row = {"tree": tree_id, "is_parent": True} | histograms.packed(
            histogram[:, is_expandable]
        )
        yield pa.RecordBatch.from_pylist([row | {"nodes": nodes.tobytes()}])

    return partials_df.groupBy("tree").applyInArrow(
        find_tree_splits, f"{_HISTOGRAM_SCHEMA}, nodes binary"
    )


def save_trees(
    spark: SparkSession,
    estimator: Predictor,
    trees: list[Tree],
    edges: list[np.ndarray],
    weights: Sequence[float] | None = None,
) -> str:
    """Save the trees as an MLlib model in a scratch directory and return its path.

    Loading a saved model is the only way to pass fitted trees to MLlib.
    """
    model_dir = create_scratch_folder(spark)
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark.version,
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    ensemble_type = (
        "RandomForest" if isinstance(estimator, RandomForestRegressor) else "GBT"
    )
    metadata_rows = [
        (build_metadata(f"{ensemble_type}RegressionModel", estimator_params, **sizes),)
    ]
    tree_params = {
        name: estimator_params[name]
        for name in ("maxDepth", "maxBins", "minInstancesPerNode")
    }
    tree_metadata_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", tree_params), weight)
        for tree_id, weight in enumerate(weights or [1.0] * len(trees))
    ]
    nodes = _build_ensemble_table(estimator, trees, edges)
    metadata_df = create_small_dataframe(spark, metadata_rows, "value string").coalesce(
        1
    )
    tree_metadata_df = create_small_dataframe(
        spark, tree_metadata_rows, "treeID int, metadata string, weights double"
    )
    run_in_parallel(
        spark,
        [
            lambda: metadata_df.write.text(f"{model_dir}/metadata"),
            lambda: tree_metadata_df.write.parquet(f"{model_dir}/treesMetadata"),
            lambda: spark.createDataFrame(nodes).write.parquet(f"{model_dir}/data"),
        ],
    )
    return model_dir


def _build_ensemble_table(
    estimator: Predictor, trees: list[Tree], edges: list[np.ndarray]
) -> pa.Table:
    thresholds = np.array(
        [
            np.pad(bin_edges, (0, estimator.getMaxBins() - len(bin_edges)))
            for bin_edges in edges
        ]
    )
    return pa.concat_tables(
        _build_node_table(i, tree, thresholds) for i, tree in enumerate(trees)
    )


def _build_node_table(tree_id: int, tree: Tree, thresholds: np.ndarray) -> pa.Table:
    """Build a table of a tree's nodes in MLlib's saved model format.

    Impurities are NaN: they need sums of squares, and predictions and importances do not use them.
    """

    def to_list_array(*columns: np.ndarray) -> pa.Array:
        values = np.column_stack(columns).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(columns)), values
        )

    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
        return pa.record_batch(fields).to_struct_array()

    nodes = histograms.flatten_tree(tree)
    is_split = nodes["feature"] != histograms.LEAF
    counts = nodes["total"].real
    sums = nodes["total"].imag
    nans = np.full(len(nodes), np.nan)
    right_ids = 2 * np.cumsum(is_split, dtype=np.int32)
    unset = np.full(len(nodes), -1, np.int32)
    node_data = to_struct_array(
        id=np.arange(len(nodes), dtype=np.int32),
        prediction=sums / np.maximum(counts, 1),
        impurity=nans,
        impurityStats=to_list_array(counts, sums, nans),
        rawCount=counts.astype(np.int64),
        gain=np.where(is_split, nodes["gain"], -1),
        leftChild=np.where(is_split, right_ids - 1, unset),
        rightChild=np.where(is_split, right_ids, unset),
        split=to_struct_array(
            featureIndex=nodes["feature"].copy(),
            leftCategoriesOrThreshold=to_list_array(
                thresholds[nodes["feature"], nodes["bin"]]
            ),
            numCategories=unset,
        ),
    )
    return pa.table(
        {"treeID": np.full(len(nodes), tree_id, np.int32), "nodeData": node_data}
    )
