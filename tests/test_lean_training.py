"""Test that scaling, training and prediction optimizations do not change results."""

from unittest.mock import patch

import numpy as np
import pytest

from casetide.models import tree_arrays
from casetide.operators.scaling import Moments, Scaler
from tests.support import get_query_plan


@pytest.mark.parametrize("depth", [0, 3, 8, 11])
def test_bitmap_leaf_lookup_matches_tree_traversal(depth):
    rng = np.random.default_rng(3)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    feature = rng.integers(5, size=len(node_ids))
    threshold = rng.integers(9, size=len(node_ids)).astype(np.float32)
    children = np.where(
        node_ids < 2**depth - 1, [2 * node_ids + 2, 2 * node_ids + 1], node_ids
    ).T
    nodes = (
        feature.repeat(2),
        threshold.repeat(2),
        2 * children.ravel(),
        node_ids.repeat(2),
    )
    trees = tree_arrays.TreeArrays(np.array([0]), depth, *nodes)
    rows = rng.choice([*range(10), np.nan, np.inf, -np.inf], (131, 5)).astype(
        np.float32
    )

    def find_leaf(row: np.ndarray) -> int:
        node = 0
        for _ in range(depth):
            node = 2 * node + (1 if row[feature[node]] <= threshold[node] else 2)
        return node

    assert trees._means(rows, trees._upper_levels()).tolist() == list(
        map(find_leaf, rows)
    )


def test_scaler_computes_moments_without_exploding_rows(spark):
    df = spark.range(2).selectExpr(*(f"2 * {n} * id AS `x.{n}`" for n in range(1, 31)))
    collect = type(df).collect
    with patch.object(
        type(df), "collect", autospec=True, side_effect=collect
    ) as collect_spy:
        scaler = Scaler.fit(df, df.columns)
    assert "Generate posexplode" not in get_query_plan(collect_spy.call_args.args[0])
    assert scaler == Scaler(
        2, {f"x.{n}": Moments(n, n, 0, 2 * n) for n in range(1, 31)}
    )
    assert Scaler.fit(df.limit(0), ["x.1"]) == Scaler(0, {"x.1": Moments()})
