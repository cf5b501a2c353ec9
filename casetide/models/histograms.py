"""Per-task histogram aggregation and split finding for one level of a tree.

A histogram has the axes (feature, node, bin). Each cell is a complex number, so one addition
updates both totals: the sample count in the real part and the label sum in the imaginary part.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

LEAF = -1

# Rows whose bin for ``feature`` is at most ``bin`` go to the left child.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("bin", "i4"),
        ("gain", "f8"),
        ("total", "c16"),
        ("left", "c16"),
    ]
)

# Lookup table from 16 random bits to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# Aggregate a node's rows in batches of this size so that the arrays stay in the CPU cache.
_ROWS_PER_BATCH = 65_536

# Exceeds a batch's total weight, so a count can be packed into the fractional part of a label sum.
_FIXED_POINT_SCALE = 2**20

# A double packs the counts of three trees into bit lanes. The row limit prevents lane overflow.
_LANE_BITS = 17
_LANES = 3
_LANE_ROWS = (2**_LANE_BITS - 1) // int(_POISSON_LOOKUP.max())

# Maximum cells in a feature bundle's joint histogram, and minimum rows for it to be worthwhile.
_JOINT_CELLS = 4096
_JOINT_ROWS = 2000

# Minimum average run length for a feature, such as an indicator, to count as slowly changing.
_MIN_RUN_LENGTH = 8

# Number of threshold bitmaps cached per block: at most 128 bytes per row.
_BITMAPS = 1024

# Aggregates one value per row into a histogram, for a fixed set of rows.
_Aggregator = Callable[[np.ndarray], np.ndarray]


class _FeatureBundle(NamedTuple):
    """Features aggregated together, their bin counts, and each row's joint histogram cell."""

    features: list[int]
    shape: list[int]
    cells: np.ndarray


class BinnedBlock:
    """A block of training rows, each with a key hash, a label and a bin index per feature.

    Row subsets are stored as bitmaps, so a split processes 64 rows at a time. All trees share
    the threshold bitmaps cached by ``at_most``.
    """

    def __init__(self, hashes: np.ndarray, labels: np.ndarray, bins: np.ndarray):
        self.hashes = hashes
        self.labels = labels
        self.bins = bins
        columns = np.empty(bins.shape[::-1], bins.dtype)
        for start in range(0, len(bins), _ROWS_PER_BATCH):
            columns[:, start : start + _ROWS_PER_BATCH] = bins[
                start : start + _ROWS_PER_BATCH
            ].T
        self.rows = np.arange(len(labels))
        self.everything = _pack_bitmap(np.ones(len(labels), bool))
        self.at_most = lru_cache(_BITMAPS)(
            lambda feature, threshold: _pack_bitmap(columns[feature] <= threshold)
        )
        slowly_changing, self._runs = _find_slowly_changing_features(columns)
        self._bundles = _bundles(
            columns, sorted(set(range(len(columns))) - set(slowly_changing))
        )
        self._steady_bundles = _bundles(columns, slowly_changing)
        self._has_counts = np.array_equal(labels, np.abs(labels).round())

    def totals(self, nodes: Sequence[np.ndarray], salt: int, bins: int) -> np.ndarray:
        """Build a tree's bootstrap-weighted histogram for one batch of rows, grouped by node."""
        rows = np.concatenate(nodes) if nodes[1:] else nodes[0]
        weights = _bootstrap_weights(self.hashes.take(rows, mode="wrap"), salt)
        sampled = (weights > 0).nonzero()[0]
        rows = rows.take(sampled, mode="wrap")
        weights = weights.take(sampled, mode="wrap").astype(float)
        if nodes[1:] or len(rows) < _JOINT_ROWS:
            node_indices = (
                np.arange(len(nodes)).repeat(list(map(len, nodes))).take(sampled)
            )
            aggregate = self._single_adder(rows, node_indices, len(nodes), bins)
        else:
            aggregate = self._joint_adder(rows, bins)
        weighted_labels = weights * self.labels.take(rows, mode="wrap")
        totals = np.empty((self.bins.shape[1], len(nodes), bins), complex)
        if (
            self._has_counts
            and (weighted_labels.sum() + 1) * _FIXED_POINT_SCALE < 2**53
        ):
            totals.real, totals.imag = np.modf(
                aggregate(weighted_labels + weights * (1 / _FIXED_POINT_SCALE))
            )
            totals.real *= _FIXED_POINT_SCALE
        else:
            totals.real, totals.imag = aggregate(weights), aggregate(weighted_labels)
        return totals

    def roots(self, salts: Sequence[int], bins: int) -> np.ndarray:
        """Build the root histogram of each tree, equivalent to calling ``tally`` per tree.

        All trees start from the same rows, and rows with equal labels only need to be counted.
        Rows with a frequent label are therefore counted for several trees in one addition.
        """
        roots = np.zeros((len(salts), self.bins.shape[1], 1, bins), complex)
        labels, label_counts = np.unique(self.labels, return_counts=True)
        frequent_labels = labels[label_counts >= _JOINT_ROWS]
        for label in frequent_labels:
            for rows in _iter_batches(np.flatnonzero(self.labels == label), _LANE_ROWS):
                for root, counts in zip(roots, self._counts(rows, salts, bins)):
                    root += counts * complex(1, label)
        for rows in _iter_batches(
            np.flatnonzero(~np.isin(self.labels, frequent_labels)), _ROWS_PER_BATCH
        ):
            for root, salt in zip(roots, salts):
                root += self.totals([rows], salt, bins)
        return roots

    def _counts(
        self, rows: np.ndarray, salts: Sequence[int], bins: int
    ) -> Iterator[np.ndarray]:
        hashes = self.hashes.take(rows)
        aggregate = self._joint_adder(rows, bins)
        for salt_batch in _iter_batches(salts, _LANES):
            packed_weights = np.zeros(len(rows))
            for salt in reversed(salt_batch):
                packed_weights *= 2**_LANE_BITS
                packed_weights += _bootstrap_weights(hashes, salt)
            packed_counts = aggregate(packed_weights).astype(np.int64)
            for lane in range(len(salt_batch)):
                yield (packed_counts >> (_LANE_BITS * lane)) & (2**_LANE_BITS - 1)

    def _single_adder(
        self, rows: np.ndarray, node_indices: np.ndarray, nodes: int, bins: int
    ) -> _Aggregator:
        """Return a per-feature aggregator that assigns rows to nodes by ``node_indices``."""
        binned = self.bins.take(rows, axis=0)
        offsets = bins * node_indices

        def aggregate(amounts: np.ndarray) -> np.ndarray:
            totals = [
                np.bincount(offsets + column, amounts, nodes * bins)
                for column in binned.T
            ]
            return np.reshape(totals, (-1, nodes, bins))

        return aggregate

    def _joint_adder(self, rows: np.ndarray, bins: int) -> _Aggregator:
        """Return a per-bundle aggregator for one node, summing slowly changing features by run."""
        run_ids = self._runs.take(rows, mode="wrap")
        run_starts = np.append(0, (run_ids[1:] != run_ids[:-1]).nonzero()[0] + 1)
        by_row, by_run = (
            [(bundle, bundle.cells.take(indices, mode="wrap")) for bundle in bundles]
            for bundles, indices in (
                (self._bundles, rows),
                (self._steady_bundles, rows[run_starts]),
            )
        )

        def aggregate(amounts: np.ndarray) -> np.ndarray:
            totals = np.zeros((self.bins.shape[1], bins))
            for bundles, weights in (
                (by_row, amounts),
                (by_run, np.add.reduceat(amounts, run_starts)),
            ):
                for (features, shape, _), cells in bundles:
                    joint = np.bincount(cells, weights, math.prod(shape))
                    for feature, size in zip(features[:-1], shape):
                        joint = joint.reshape(size, -1)
                        totals[feature, :size], joint = joint.sum(axis=1), joint.sum(
                            axis=0
                        )
                    totals[features[-1], : len(joint)] = joint
            return totals[:, None]

        return aggregate


def compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return equal-frequency bin edges for ``column``. A frequent value occupies only one bin."""
    values, counts = np.unique(column.astype(float), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cumulative_counts = np.cumsum(counts)
    cuts = []
    cut = -1
    rows_binned = 0
    for remaining_bins in range(bins, 1, -1):
        target = rows_binned + (len(column) - rows_binned) / remaining_bins
        cut = max(cut + 1, np.searchsorted(cumulative_counts, target, "right") - 1)
        if cut >= len(midpoints):
            break
        cuts.append(cut)
        rows_binned = cumulative_counts[cut]
    return midpoints[cuts]


def bin_numbers(edges: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Count the ``edges`` below each value. With so few edges, this outperforms binary search."""
    return (
        (edges[:, None] < column.astype(float))
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def order_by_path(bins: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows by their decision path in one tree.

    Trees in a forest are similar, so this improves memory locality for the nodes of every tree.
    """
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    node = np.zeros(len(bins), np.intp)
    path = np.zeros(len(bins), np.uint16)
    for level in levels:
        values = bins.take(
            row_offsets + level["feature"].clip(0).take(node, mode="clip")
        )
        goes_right = values > level["bin"].take(node, mode="clip")
        left_child = 2 * np.cumsum(level["feature"] != LEAF) - 2
        node = left_child.take(node, mode="clip") + goes_right
        path = 2 * path + goes_right
    return path.argsort(kind="stable")


def tally(
    blocks: Sequence[BinnedBlock], levels: list[np.ndarray], salt: int, bins: int
) -> np.ndarray:
    """Build the histogram of each last-level split's smaller child, or of a new tree's root.

    Bootstrap weights derive from the tree's odd ``salt``, so no per-row, per-tree state is stored.
    """
    num_nodes = len(get_split_nodes(levels[-1])) if levels else 1
    histogram = np.zeros((blocks[0].bins.shape[1], num_nodes, bins), complex)
    for block in blocks:
        for batch in _iter_node_batches(
            _iter_smaller_children(block, levels) if levels else [(0, block.rows)]
        ):
            histogram[:, list(batch)] += block.totals(list(batch.values()), salt, bins)
    return histogram


def build_unweighted_histogram(
    binned: np.ndarray, targets: np.ndarray, levels: list[np.ndarray], bins: int
) -> np.ndarray:
    """Build a histogram of ``targets`` like ``tally``, but without bootstrap sampling."""
    num_nodes, offsets = 1, np.zeros(len(targets), np.intp)
    if levels:
        split_nodes = get_split_nodes(levels[-1])
        first_child = sum(map(len, levels))
        num_nodes = len(split_nodes)
        node_offsets = np.full(first_child + 2 * len(split_nodes), -1)
        node_offsets[
            first_child + 2 * np.arange(num_nodes) + _right_is_smaller(split_nodes)
        ] = bins * np.arange(num_nodes)
        offsets = node_offsets.take(reached(binned, levels))
        rows = np.flatnonzero(offsets >= 0)
        binned, targets, offsets = (
            array.take(rows, axis=0) for array in (binned, targets, offsets)
        )
    histogram = np.empty((binned.shape[1], num_nodes * bins), complex)
    for totals, column in zip(histogram, binned.T):
        cells = offsets + column
        totals.real = np.bincount(cells, None, len(totals))
        totals.imag = np.bincount(cells, targets, len(totals))
    return histogram.reshape(-1, num_nodes, bins)


def flatten_tree(levels: list[np.ndarray]) -> np.ndarray:
    """Return all nodes of a finished tree in level order, including the final leaves."""
    return np.concatenate([*levels, build_leaf_level(levels[-1])])


def reached(binned: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Return each row's leaf as an index into the result of ``flatten_tree``."""
    features, thresholds = (
        np.concatenate([level[name] for level in levels]) for name in ("feature", "bin")
    )
    internal = np.flatnonzero(features != LEAF)
    left = np.arange(2 * len(internal) + 1)
    feature = np.zeros_like(left)
    threshold = np.full(len(left), 255, np.uint8)
    feature[internal], threshold[internal], left[internal] = (
        features[internal],
        thresholds[internal],
        left[1::2].copy(),
    )
    row_offsets = np.arange(0, binned.size, binned.shape[1])
    node = 0
    for _ in levels:
        values = binned.take(row_offsets + feature.take(node, mode="wrap"), mode="wrap")
        node = left.take(node, mode="wrap") + (
            values > threshold.take(node, mode="wrap")
        )
    return node


def add_sibling_histograms(
    smaller_children: np.ndarray, parents: np.ndarray, level: np.ndarray
) -> np.ndarray:
    """Return the histogram of all children of ``level``, deriving larger ones by subtraction."""
    num_features, num_parents, num_bins = parents.shape
    children = np.empty((num_features, 2 * num_parents, num_bins), complex)
    smaller_indices = 2 * np.arange(num_parents) + _right_is_smaller(
        get_split_nodes(level)
    )
    children[:, smaller_indices] = smaller_children
    children[:, smaller_indices ^ 1] = parents - smaller_children
    return children


def find_best_splits(histogram: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return a ``NODE_DTYPE`` record per node with the split that most reduces variance, if any."""
    level = np.zeros(histogram.shape[1], NODE_DTYPE)
    level["feature"], level["total"] = LEAF, histogram[0].sum(axis=1)
    total = level["total"][:, None]
    for feature, cells in enumerate(histogram):
        left = cells.cumsum(axis=1)
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left.imag / left.real - right.imag / right.real
            gains = left.real * right.real * (mean_diff / total.real) ** 2
        gains[np.minimum(left.real, right.real) < min_leaf_rows] = 0
        improved = np.flatnonzero(gains.max(axis=1) > level["gain"])
        best_bins = gains[improved].argmax(axis=1)
        level["feature"][improved], level["bin"][improved] = feature, best_bins
        level["gain"][improved], level["left"][improved] = (
            gains[improved, best_bins],
            left[improved, best_bins],
        )
    return level


def get_split_nodes(level: np.ndarray) -> np.ndarray:
    """Return the non-leaf nodes. The next level stores their child pairs in the same order."""
    return level[level["feature"] != LEAF]


def build_leaf_level(level: np.ndarray) -> np.ndarray:
    """Return the children of ``level`` as the final leaves of a tree."""
    split_nodes = get_split_nodes(level)
    leaves = np.zeros(2 * len(split_nodes), NODE_DTYPE)
    leaves["feature"] = LEAF
    leaves["total"] = np.column_stack(
        [split_nodes["left"], split_nodes["total"] - split_nodes["left"]]
    ).ravel()
    return leaves


def packed(histogram: np.ndarray) -> dict[str, bytes]:
    """Serialize a histogram's non-empty cells as a bitmap (``filled``) and values (``amounts``)."""
    cells = histogram.ravel()
    filled = cells.real > 0
    return {
        "filled": np.packbits(filled).tobytes(),
        "amounts": cells.compress(filled).tobytes(),
    }


def add_packed(histogram: np.ndarray, filled: bytes, amounts: bytes) -> None:
    cell_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(filled, np.uint8)).view(bool)
    )
    np.add.at(histogram.reshape(-1), cell_indices, np.frombuffer(amounts, complex))


def _iter_batches(items: Sequence, size: int) -> Iterator[Sequence]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _iter_node_batches(
    nodes: Iterable[tuple[int, np.ndarray]],
) -> Iterator[dict[int, np.ndarray]]:
    """Yield row batches keyed by node, batching large nodes separately and small ones together."""
    pending, pending_size = {}, 0
    for node, rows in nodes:
        for batch in _iter_batches(rows, _ROWS_PER_BATCH):
            if len(batch) >= 2 * _JOINT_ROWS:
                yield {node: batch}
                continue
            if pending_size + len(batch) > _ROWS_PER_BATCH:
                yield pending
                pending, pending_size = {}, 0
            pending[node], pending_size = batch, pending_size + len(batch)
    if pending:
        yield pending


def _bootstrap_weights(hashes: np.ndarray, salt: int) -> np.ndarray:
    random_bits = hashes * np.uint64(salt) >> np.uint64(48)
    return _POISSON_LOOKUP.take(random_bits.view(np.int64), mode="wrap")


def _right_is_smaller(nodes: np.ndarray) -> np.ndarray:
    return 2 * nodes["left"].real > nodes["total"].real


def _iter_smaller_children(
    block: BinnedBlock, levels: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each split in the last level and the row indices of its smaller child.

    Bitmaps that become sparse are compacted to their nonzero words, tracked by ``word_indices``.
    """
    split_indices = [
        (np.cumsum(level["feature"] != LEAF) - 1).tolist() for level in levels
    ]
    splits = [level[["feature", "bin"]].tolist() for level in levels]
    right_is_smaller = _right_is_smaller(levels[-1])
    stack = [(0, 0, np.arange(len(block.everything)), block.everything)]
    while stack:
        depth, node, word_indices, bitmap = stack.pop()
        feature, threshold = splits[depth][node]
        if feature == LEAF or not (num_nonzero := np.count_nonzero(bitmap)):
            continue
        if 4 * num_nonzero < len(bitmap):
            nonzero = (bitmap != 0).nonzero()[0]
            word_indices = word_indices.take(nonzero)
            bitmap = bitmap.take(nonzero)
        split_index = split_indices[depth][node]
        mask = block.at_most(feature, threshold)
        left = bitmap & (
            mask
            if len(word_indices) == len(mask)
            else mask.take(word_indices, mode="wrap")
        )
        if depth + 1 < len(levels):
            stack.append((depth + 1, 2 * split_index, word_indices, left))
            stack.append((depth + 1, 2 * split_index + 1, word_indices, bitmap ^ left))
        else:
            yield split_index, _bitmap_to_indices(
                word_indices, bitmap ^ left if right_is_smaller[node] else left
            )


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    bits = np.packbits(mask)
    return np.append(bits, np.zeros(-len(bits) % 8, np.uint8)).view(np.uint64)


def _bitmap_to_indices(word_indices: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices set in ``bitmap``, whose words are located at ``word_indices``."""
    nonzero = (bitmap != 0).nonzero()[0]
    rows = np.unpackbits(bitmap.take(nonzero).view(np.uint8)).view(bool).nonzero()[0]
    rows += (64 * (word_indices.take(nonzero) - np.arange(len(nonzero)))).take(
        rows >> 6, mode="wrap"
    )
    return rows


def _find_slowly_changing_features(columns: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return non-constant features that rarely change, and each row's run ID across all of them."""
    features = []
    is_run_start = np.zeros(columns.shape[1], bool)
    for feature, column in enumerate(columns):
        changes = column[1:] != column[:-1]
        if 0 < _MIN_RUN_LENGTH * np.count_nonzero(changes) <= len(column):
            features.append(feature)
            is_run_start[1:] |= changes
    return features, is_run_start.cumsum(dtype=np.int32)


def _bundles(
    columns: np.ndarray, feature_indices: Sequence[int]
) -> list[_FeatureBundle]:
    """Group the given features into bundles, in ascending order of bin count."""
    sizes = [int(columns[feature].max(initial=0)) + 1 for feature in feature_indices]
    bundles = []
    for feature, size in sorted(zip(feature_indices, sizes), key=lambda pair: pair[1]):
        if bundles and math.prod(bundles[-1].shape) * size <= _JOINT_CELLS:
            features, shape, cells = bundles.pop()
        else:
            features, shape, cells = [], [], np.uint16(0)
        cells = cells * size + columns[feature].astype(np.uint16)
        bundles.append(_FeatureBundle([*features, feature], [*shape, size], cells))
    return bundles
