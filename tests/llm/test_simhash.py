import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.components import connected_components, compute_local_components
from riskloom.llm.hamming import find_hamming_edges
from riskloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from riskloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    random_text,
    split_on_whitespace,
    sliding_windows,
    with_other_columns,
)
from tests.support import assert_same_rows, physical_plan


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_connected_components(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def find_near_duplicate_pairs(fingerprints, max_distance):
    distinct = set(fingerprints)
    return [
        (a, b)
        for a in distinct
        for b in distinct
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(find_near_duplicate_pairs(fingerprints, 3))
    ids_by_root = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            ids_by_root[roots.get(fingerprint, fingerprint)].append(doc_id)
    return [
        (
            doc_id,
            fingerprint,
            min(ids_by_root[roots.get(fingerprint, fingerprint)], default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_local_components_match_reference(edges):
    nodes, roots = compute_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == reference_connected_components(
        edges
    )


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1060), 60)
    edges = [(n, n + 1) for n in range(-20, 40)] + list(zip(shuffled, shuffled[1:]))
    edges += [(5000, n) for n in range(4000, 6000)] + [(7, 7), (9000, 9000), (1, 0)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, reference_connected_components(edges).items())


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_hamming_edges_preserve_components_across_tiles(spark, distance):
    rng, fingerprints = random.Random(distance), {0, -1}
    for _ in range(150):
        bits = rng.getrandbits(64)
        for n_flips in range(distance + 3):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(1 << bit for bit in rng.sample(range(64), n_flips))
    fingerprints |= {rng.getrandbits(18) for _ in range(200)}
    df = create_local_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(df, distance, tile_size=16).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_variant_semi_join_uses_sort_merge_even_for_small_input(spark, capsys):
    edges_df = find_hamming_edges(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), 3
    )
    assert set(re.findall(r"(\w+Join) LeftSemi", physical_plan(edges_df, capsys))) == {
        "SortMergeJoin"
    }


def test_tiles_are_not_broadcast_even_for_small_input(spark, capsys):
    edges_df = find_hamming_edges(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), 3
    )
    assert "Broadcast" not in physical_plan(edges_df, capsys)


@pytest.fixture(scope="module")
def rows():
    original = random_text(1, 600)
    near_duplicates = [(10 + n, f"{original} edit{n}") for n in range(20)]
    format_variants = [
        (5, original.replace("k", "K").replace(" ", " \n")),
        (None, original),
    ]
    short_docs = [(1, "two words"), (2, "Two  WORDS"), (3, "ä b c d"), (4, "Ä b c d")]
    return near_duplicates + format_variants + short_docs + edge_case_documents()


def test_groups_near_duplicates_and_edge_cases(spark, rows):
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)), reference_duplicate_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == min_id
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), with_other_columns(expected)
    )


def test_empty_input(spark):
    assert_same_rows(near_duplicate_groups(documents(spark, [])), [])


def test_query_matches_brute_force(spark, sample):
    rows = list(sample.frame("documents")[["doc_id", "text"]].itertuples(index=False))
    expected = [
        (n, f"{fingerprint % 2**64:016x}", min_id)
        for n, fingerprint, min_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample.folder), expected)
