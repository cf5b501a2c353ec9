from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from casetide.llm.components import connected_components
from casetide.llm.popcount_grid import embed_popcounts, find_hamming_links, encode_unary
from casetide.llm.queries import near_duplicates
from casetide.llm.simhash import drop_near_duplicates
from casetide.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def roots(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_close_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def test_manhattan_distance_is_lower_bound_on_hamming_distance():
    first, second = np.random.default_rng(1).integers(
        2**64, size=(2, 500), dtype=np.uint64
    )
    manhattan = np.abs(
        embed_popcounts(first).astype(int) - embed_popcounts(second)
    ).sum(axis=1)
    assert (
        np.bitwise_count(
            encode_unary(embed_popcounts(first)) ^ encode_unary(embed_popcounts(second))
        )
        == manhattan
    ).all()
    assert (manhattan <= np.bitwise_count(first ^ second)).all()


@pytest.mark.parametrize(
    ("distance", "grids", "tile_size"),
    [(4, None, 1024), (4, 2, 7), (0, None, 7), (6, None, 7)],
)
def test_grid_join_yields_same_components_as_all_pairs_comparison(
    spark, distance, grids, tile_size
):
    rng = Random(distance)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    unsigned = {
        *centres,
        *(
            flip_random_bits(centre, distance + n % 2)
            for n, centre in enumerate(centres)
        ),
    }
    unsigned |= {flip_random_bits(centres[2], 3) for _ in range(300)}
    fingerprints = [
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in unsigned
    ]
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_hamming_links(fingerprints_df, distance, grids, tile_size)
    )
    assert roots(fingerprints, edges) == roots(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    shuffled_nodes = Random(1).sample(range(100, 140), 40)
    edges = [*zip(range(30), range(1, 31)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)] * 2 + [(700, 700)]
    expected = roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_brute_force_on_near_duplicates_and_edge_case_rows(
    spark, tmp_path
):
    rows = [
        (n, f"{generate_text(n % 6, 400)} {generate_text(n, n // 3)}")
        for n in range(60)
    ] + EDGE_CASE_ROWS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    component_roots = roots(fingerprints, find_close_pairs(fingerprints, 4))
    assert 10 < len(set(component_roots.values())) < len(fingerprints)

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, other in doc_fingerprints
                if component_roots[other] == component_roots[fingerprint]
                and n is not None
            ),
            default=None,
        )

    expected = sort_rows(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert collect_sorted_rows(near_duplicates(spark, str(tmp_path))) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(909), "b"),
            (1, generate_text(909), "a"),
            (2, "one"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = (2, 900, 904, 905, 906, 907, 907)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source") == [
        (1, "a"),
        *((doc_id, None) for doc_id in expected_ids),
    ]
