"""Vectorized batch inference for random forests.

MLlib evaluates every tree for one row at a time, and a whole forest does not fit in the CPU cache.
This module evaluates one tree at a time over a batch of rows, with identical predictions.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000

# Bitmap evaluation visits every node of a level, while traversal visits only one per row, so the
# wide lower levels use traversal. A path through this many levels also fits in a byte.
_BITMAP_LEVELS = 8


@dataclass(frozen=True, eq=False)
class _UpperLevels:
    """The top levels of all trees, evaluated on row bitmaps, 64 rows at a time.

    A forest has few distinct split conditions, given by each feature's ``thresholds``. For each
    level, ``questions`` holds the condition IDs by tree and path. ``exits`` holds the node where
    each path ends. A path is encoded with a set bit for each left branch.
    """

    thresholds: dict[int, np.ndarray]
    questions: list[np.ndarray]
    exits: np.ndarray

    def reached(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the node that each row reaches after these levels."""
        num_rows = len(values)
        num_words = math.ceil(len(values) / 64)
        columns = np.zeros((values.shape[1], 64 * num_words), values.dtype)
        columns[:, :num_rows] = values.T
        masks = (
            columns[feature] <= thresholds[:, None]
            for feature, thresholds in self.thresholds.items()
        )
        bitmaps = np.concatenate([np.packbits(mask, axis=1) for mask in masks]).view(
            np.uint64
        )
        rows_by_path = np.empty((self.exits.shape[1], num_words), np.uint64)
        left_by_level = np.empty((len(self.questions), num_words), np.uint64)
        shifts = np.arange(len(left_by_level), dtype=np.uint64)[:, None]
        for exit_nodes, *levels in zip(self.exits, *self.questions):
            rows_by_path[0] = 2**64 - 1
            for split_ids, level_left in zip(levels, left_by_level):
                rows = rows_by_path[: len(split_ids)]
                left = rows_by_path[len(split_ids) : 2 * len(split_ids)]
                bitmaps.take(split_ids, axis=0, out=left, mode="wrap")
                left &= rows
                rows ^= left
                np.bitwise_or.reduce(left, out=level_left)
            path_bits = (
                np.unpackbits(left_by_level.view(np.uint8), axis=1).view(np.uint64)
                << shifts
            )
            yield exit_nodes.take(
                np.bitwise_or.reduce(path_bits).view(np.uint8)[:num_rows], mode="wrap"
            )


@dataclass(frozen=True, eq=False)
class TreeArrays:
    """A forest as flat arrays, with two slots per node: right child first, then left child.

    A leaf points to itself, so every row can be traversed for ``depth`` steps.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> "TreeArrays":
        """Read the trees of a saved MLlib forest trained on continuous features."""
        return cls.of_nodes(spark.read.parquet(f"{model_dir}/data").toArrow())

    @classmethod
    def of_nodes(cls, nodes: pa.Table) -> "TreeArrays":
        """Build the arrays from a node table in MLlib's saved model format."""
        sort_keys = [("treeID", "ascending"), ("nodeData.id", "ascending")]
        table = nodes.flatten().flatten().sort_by(sort_keys)
        node_ids, left, right, value, feature = (
            np.asarray(table[f"nodeData.{name}"])
            for name in (
                "id",
                "leftChild",
                "rightChild",
                "prediction",
                "split.featureIndex",
            )
        )
        threshold_lists = table[
            "nodeData.split.leftCategoriesOrThreshold"
        ].combine_chunks()
        threshold = np.full(len(node_ids), np.nan)
        threshold[pc.list_parent_indices(threshold_lists)] = threshold_lists.flatten()
        indices = np.arange(len(node_ids))
        is_split = left >= 0
        children = np.where(is_split, [right, left] + (indices - node_ids), indices).T
        roots = np.flatnonzero(node_ids == 0)
        level, depth = roots, 0
        while len(level := children[level[is_split[level]]].ravel()):
            depth += 1
        return cls(
            2 * roots,
            depth,
            feature.clip(0).astype(np.intp).repeat(2),
            to_float32_thresholds(threshold).repeat(2),
            2 * children.ravel(),
            value.repeat(2),
        )

    @cached_property
    def prediction(self) -> Callable[[Column], Column]:
        """A UDF that averages the tree predictions for an array of float32 features.

        It is cached, so the trees are sent to the executors once for all micro-batches of a stream.
        """
        # Capture a copy so that the cached UDF is not serialized inside its own closure.
        trees = replace(self)
        upper_levels = self._upper_levels()

        def predict(rows: pa.Array) -> pa.Array:
            flat_features = rows.flatten()
            predictions = np.empty(len(rows))
            if flat_features.null_count:
                raise ValueError("features must not be null")
            values = flat_features.to_numpy()
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                batch = slice(start, start + _ROWS_PER_BATCH)
                predictions[batch] = trees._means(
                    values.reshape(len(rows), -1)[batch], upper_levels
                )
            return pa.array(predictions)

        return F.arrow_udf(predict, "double")

    def _upper_levels(self) -> _UpperLevels:
        thresholds = {}
        split_ids = np.empty(len(self.feature), np.intp)
        for feature in np.unique(self.feature).tolist():
            uses_feature = self.feature == feature
            offset = sum(map(len, thresholds.values()))
            thresholds[feature], indices = np.unique(
                self.threshold[uses_feature], return_inverse=True
            )
            split_ids[uses_feature] = offset + indices
        nodes = self.roots[:, None]
        split_ids_by_level = []
        for _ in range(min(self.depth, _BITMAP_LEVELS)):
            split_ids_by_level.append(split_ids[nodes])
            nodes = self.child[np.hstack([nodes, nodes + 1])]
        return _UpperLevels(thresholds, split_ids_by_level, nodes)

    def _means(self, values: np.ndarray, upper_levels: _UpperLevels) -> np.ndarray:
        row_offsets = np.arange(0, values.size, values.shape[1])
        total = np.zeros(len(values))
        for node in upper_levels.reached(values):
            for _ in range(_BITMAP_LEVELS, self.depth):
                feature_values = values.take(
                    row_offsets + self.feature.take(node, mode="wrap"), mode="wrap"
                )
                goes_left = feature_values <= self.threshold.take(node, mode="wrap")
                node = self.child.take(node + goes_left, mode="wrap")
            total += self.value.take(node, mode="wrap")
        return total / len(self.roots)


def to_float32_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Round thresholds down to float32, preserving every split decision on float32 values."""
    nearest = thresholds.astype(np.float32)
    return np.where(
        nearest > thresholds, np.nextafter(nearest, np.float32("-inf")), nearest
    )
