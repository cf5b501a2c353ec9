"""Find all 64-bit fingerprints within a Hamming distance using a grid range join on popcounts.

A fingerprint is embedded as the popcounts of its 32 segments. Flipping a bit changes one count by
one, so the Manhattan distance between two embeddings is a lower bound on the Hamming distance.

A single grid over all 32 axes would give each cell about 200,000 neighbours in range, so both the
axes and the search radius are split across a few grids: points within distance 4 are within 1 on
the first third of the axes, within 1 on the second, or equal on the last. In each grid, a point is
on the join's build side in its own cell (``residents``) and probes the cells in range
(``visitors``). Skewed cells are split into tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.execution import broadcast_if_small, map_batches, store

SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS

# With at least this many points, two fine grids save more comparisons than their extra probes cost.
_FINE_GRID_THRESHOLD = 100_000_000

_SEGMENT_STARTS = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)


def embed_popcounts(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint, with the popcount of each of its segments."""
    segments = (
        fingerprints.view(np.uint64)[:, None] >> _SEGMENT_STARTS
    ) % 2**SEGMENT_BITS
    return np.bitwise_count(segments)


def encode_unary(counts: np.ndarray) -> np.ndarray:
    """Unary-encode embeddings so that the popcount of ``a ^ b`` is their Manhattan distance."""
    return (((1 << counts.astype(np.uint64)) - 1) << _SEGMENT_STARTS).sum(axis=1)


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    reach: int

    def visits(
        self, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield (in-bounds mask, probed cell ids, is zero offset) for each neighbour offset."""
        coords = counts[:, self.axes].astype(np.int64)
        origin = (0,) * len(self.axes)
        strides = (SEGMENT_BITS + 1) ** np.arange(len(self.axes))
        # Only one of two opposite offsets is needed, as either point of a pair can probe the other.
        for offset in filter(
            lambda offset: offset >= origin,
            _neighbour_offsets(len(self.axes), self.reach),
        ):
            cells = coords + offset
            in_bounds = ((cells >= 0) & (cells <= SEGMENT_BITS)).all(axis=1)
            yield in_bounds, cells[in_bounds] @ strides, offset == origin


def _neighbour_offsets(num_axes: int, radius: int) -> list[tuple[int, ...]]:
    """Return all integer vectors with a Manhattan norm of at most ``radius``."""
    if not num_axes:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _neighbour_offsets(num_axes - 1, radius - abs(delta))
    ]


def find_hamming_links(
    points: DataFrame,
    max_distance: int,
    grids: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges (``first``, ``second``) between fingerprints within ``max_distance``.

    ``points`` is a materialised table of distinct ``fingerprint`` values. Each task emits only a
    spanning forest of its matches, which preserves connected components without listing every pair
    in a dense cluster. Neither ``grids`` nor ``tile_size`` affects the components.
    """
    grids = (
        grids
        or (3 if points.count() < _FINE_GRID_THRESHOLD else 2)
        + max(max_distance - 3, 0) // 2
    )
    grids = min(grids, max_distance + 1, SEGMENTS)
    distance_splits = np.array_split(np.arange(max_distance + 1), grids)
    layout = [
        _Grid(axes, len(split) - 1)
        for axes, split in zip(
            np.array_split(np.arange(SEGMENTS), grids), distance_splits
        )
    ]

    def assign_cells(batches):
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            counts = embed_popcounts(fingerprints)
            for grid_index, grid in enumerate(layout):
                for in_bounds, cells, is_build in grid.visits(counts):
                    yield {
                        "cell": cells * len(layout) + grid_index,
                        "fingerprint": fingerprints[in_bounds],
                        "resides": np.full(len(cells), is_build),
                    }

    ddl = "cell bigint, fingerprint bigint, resides boolean"
    tiles = _build_tiles(
        map_batches(points.select("fingerprint"), assign_cells, ddl), tile_size
    )
    return map_batches(
        tiles,
        lambda batches: (
            _find_spanning_links(batch, max_distance) for batch in batches
        ),
        "first bigint, second bigint",
    )


def _build_tiles(cell_assignments: DataFrame, tile_size: int) -> DataFrame:
    """Group points into tiles of build-side ``residents`` and probe-side ``visitors`` to compare.

    A cell's probe side includes its build side. In a skewed cell, build points are hashed into rows
    and probe points into columns, so that each build-probe pair occurs in exactly one tile.
    """
    is_build = F.col("resides")
    fingerprint = F.col("fingerprint")
    skewed_cells = store(
        cell_assignments.groupBy("cell")
        .agg(
            F.greatest(F.ceil(F.count_if(is_build) / tile_size), F.lit(1)).alias(
                "rows"
            ),
            F.ceil(F.count("*") / tile_size).alias("columns"),
        )
        .filter(F.col("columns") > 1)
    )
    num_rows = F.coalesce("rows", F.lit(1))
    num_columns = F.coalesce("columns", F.lit(1))
    replica = F.col("seat")
    point_hash = F.xxhash64(fingerprint)
    # Replicate each point to every row as a probe, and each build point to every column as well.
    replicas = F.sequence(
        F.lit(0), num_rows + F.when(is_build, num_columns).otherwise(0) - 1
    )
    is_probe = replica < num_rows
    return (
        cell_assignments.join(broadcast_if_small(skewed_cells), "cell", "left")
        .withColumn("seat", F.explode(replicas))
        .groupBy(
            "cell",
            F.when(is_probe, replica).otherwise(F.pmod(point_hash, num_rows)),
            F.when(is_probe, F.pmod(point_hash, num_columns)).otherwise(
                replica - num_rows
            ),
        )
        .agg(
            F.collect_list(F.when(~is_probe, fingerprint)).alias("residents"),
            F.collect_list(F.when(is_probe, fingerprint)).alias("visitors"),
        )
        .filter(F.size("residents") > 0)
        .select("residents", "visitors")
    )


def _find_spanning_links(
    tiles: pa.RecordBatch, max_distance: int
) -> dict[str, np.ndarray]:
    """Return a spanning forest of the matching pairs, vectorised across all tiles.

    Step k compares every probe point with the k-th build point of its tile.
    """
    build, probe = (
        tiles[name].flatten().to_numpy() for name in ("residents", "visitors")
    )
    points, point_ids = np.unique(np.concatenate([build, probe]), return_inverse=True)
    build, probe = np.split(point_ids, [len(build)])
    chunks = np.array_split(points, 1 + len(points) // 2**14)
    embedded = np.concatenate(
        [encode_unary(embed_popcounts(chunk)) for chunk in chunks]
    )
    bits = points.view(np.uint64)
    labels = np.arange(len(points))

    sizes = tiles["residents"].value_lengths().to_numpy()
    tile_ids = np.repeat(
        np.arange(len(sizes)), tiles["visitors"].value_lengths().to_numpy()
    )
    sort_order = np.argsort(sizes[tile_ids], kind="stable")
    probe = probe[sort_order]
    tile_ids = tile_ids[sort_order]
    build_sizes = sizes[tile_ids]
    build_offsets = (np.cumsum(sizes) - sizes)[tile_ids]
    probe_codes = embedded[probe]
    build_codes = embedded[build]
    for k, start in enumerate(
        np.searchsorted(build_sizes, np.arange(build_sizes.max(initial=0)), "right")
    ):
        build_index = build_offsets[start:] + k
        in_range = (
            np.bitwise_count(probe_codes[start:] ^ build_codes[build_index])
            <= max_distance
        )
        first = probe[start:][in_range]
        second = build[build_index[in_range]]
        verified = np.bitwise_count(bits[first] ^ bits[second]) <= max_distance
        _union_sets(labels, first[verified], second[verified])
    non_root = labels != np.arange(len(points))
    return {"first": points[non_root], "second": points[labels[non_root]]}


def _union_sets(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union the sets of each pair in place, labelling every point with its set's smallest index."""
    while (disjoint := labels[first] != labels[second]).any():
        first = labels[first[disjoint]]
        second = labels[second[disjoint]]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents
