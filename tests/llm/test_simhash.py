"""Test SimHash fingerprints, both similarity searches and near-duplicate grouping against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm import queries
from shelfcast.llm.components import find_component_roots
from shelfcast.llm.fingerprints import (
    find_similar_fingerprints,
    fingerprint_documents,
    with_neighbour_count,
)
from shelfcast.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    has_same_rows,
    read_table_rows,
    with_conflicting_columns,
)


def to_signed_int64(bits):
    return int(np.uint64(bits).astype(np.int64))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(data, shingle_size, weight_fn=lambda shingle: 1):
    words = re.findall(rb"\S+", data)
    shingles = [
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    signs = (
        2
        * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int)
        - 1
    )
    return to_signed_int64(
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(
                np.array(list(map(weight_fn, shingles))) @ signs > 0
            )
        )
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def reference_duplicate_groups(rows):
    fingerprints = {
        row: reference_simhash((row[1] or "").encode().lower(), 4) for row in rows
    }
    distinct = set(fingerprints.values())
    roots = reference_connected_components(
        distinct,
        [pair for pair in combinations(distinct, 2) if hamming_distance(*pair) <= 4],
    )
    min_id_by_root = {}
    for doc_id, text in sorted(
        (row for row in fingerprints if row[0] is not None), key=lambda row: row[0]
    ):
        min_id_by_root.setdefault(roots[fingerprints[doc_id, text]], doc_id)
    return [
        (doc_id, fp, min_id_by_root.get(roots[fp]))
        for (doc_id, _), fp in fingerprints.items()
    ]


def generate_fingerprint_clusters(seed):
    """Generate several sparse clusters of fingerprints and one dense cluster."""
    rng = Random(seed)
    fingerprints = {0, -1, -(2**63)}
    for count, num_noisy_bits in [(12, 64)] * 30 + [(300, 14)]:
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), num_noisy_bits)
        fingerprints |= {
            to_signed_int64(
                centre
                ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 5)))
            )
            for _ in range(count)
        }
    return sorted(fingerprints)


def test_fingerprints_match_weighted_simhash_reference(spark):
    rows = make_edge_case_rows() + [(20, "a b c " * 9 + "x" * 500)]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [
        (
            doc_id,
            reference_simhash(
                (text or "").lower().encode(), 3, lambda shingle: min(len(shingle), 32)
            ),
        )
        for doc_id, text in set(rows)
    ]
    assert has_same_rows(fingerprints_df.collect(), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(fingerprints_df))


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 6)])
def test_block_search_finds_each_similar_fingerprint_once(spark, radius, blocks):
    fingerprints = generate_fingerprint_clusters(radius)
    df = make_df(
        spark,
        [(fp,) for fp in [*fingerprints, *fingerprints[:50], None]],
        fingerprint=pa.int64(),
    )
    match_rows = find_similar_fingerprints(df, radius, blocks, slice_size=16).collect()
    actual = [(fp, other) for fp, matches in match_rows for other in matches]
    assert sorted(actual) == [
        (fp, other)
        for fp in fingerprints
        for other in fingerprints
        if 0 < hamming_distance(fp, other) <= radius
    ]


def test_neighbour_count_excludes_identical_fingerprints(spark):
    df = make_df(
        spark, [(0,), (0,), (7,), (15,), (-1,), (None,)], fingerprint=pa.int64()
    )
    assert has_same_rows(
        with_neighbour_count(df).collect(),
        [(0, 1), (0, 1), (7, 2), (15, 1), (-1, 0), (None, 0)],
    )


@pytest.mark.parametrize(
    ("max_distance", "slice_size"), [(4, 1024), (4, 2), (3, 16), (1, 16), (0, 16)]
)
def test_edges_give_same_components_as_all_similar_pairs(
    spark, max_distance, slice_size
):
    fingerprints = generate_fingerprint_clusters(max_distance)
    df = make_df(spark, [(fp,) for fp in fingerprints], fingerprint=pa.int64())
    edges = build_fingerprint_edges(df, max_distance, slice_size).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)
    assert len(set(edges)) <= 8 * len(fingerprints)


def test_finds_component_roots_of_long_chains_and_stars(spark):
    chain = Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2000, 2001),
    ]
    edges_df = make_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        node=pa.int64(),
        parent=pa.int64(),
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert has_same_rows(
        find_component_roots(edges_df).collect(),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    rows = [
        *make_edge_case_rows(),
        (30, text + " more"),
        (31, text),
        (None, text),
        (32, "two  WORDS\n"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert has_same_rows(
        near_duplicate_groups(docs).collect(), reference_duplicate_groups(rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert has_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([1, 4, 5, 6, 7, 7, None, -(2**63), 2**63 - 1, 30]),
    )


def test_corpus_groups_match_brute_force(spark, medium_dir):
    expected = reference_duplicate_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(medium_dir, "documents")
        ]
    )
    actual = queries.simhash_groups(spark, medium_dir).collect()
    assert has_same_rows(
        actual,
        [(doc_id, f"{fp % 2**64:016x}", group_id) for doc_id, fp, group_id in expected],
    )
    assert len({group_id for *_, group_id in actual}) < len({fp for _, fp, _ in actual})


def test_corpus_neighbour_counts_match_brute_force(spark, medium_dir):
    actual = [
        (int(fp, 16), count)
        for _, fp, count in queries.document_fingerprints(spark, medium_dir).collect()
    ]
    assert all(
        count == sum(0 < hamming_distance(fp, other) <= 3 for other in dict(actual))
        for fp, count in actual
    )
    assert len(actual) == len(read_table_rows(medium_dir, "documents")) and any(
        count for _, count in actual
    )


def test_empty_table_returns_empty_results(spark):
    docs = documents(spark, [])
    assert (
        drop_near_duplicates(docs).count()
        == with_neighbour_count(fingerprint_documents(docs)).count()
        == 0
    )
