"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are deduplicated before the search, buckets are split into slices, and each task reduces its
verified edges to a spanning forest. As a result, a duplicate group of any size never materialises a row
for every pair and is never concentrated in a single task.

Edge cases: text with no words has fingerprint 0 and is matched as usual. Rows with the same ``doc_id`` and
``text`` count as one document, while rows that share only the id are distinct. A null id is never used as
the id of a group that contains a non-null id. Empty input returns an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import sizes_to_offsets, batch_slices, concat_ranges
from shelfcast.llm.components import find_component_roots, union_components
from shelfcast.llm.simhash import (
    BITS,
    SLICE_SIZE,
    probe_hash_tables,
    bit_mask,
    build_hash_tables,
    compute_simhash,
)
from shelfcast.llm.words import (
    explode_shingles,
    identity,
    lower_ascii,
    deduplicate_by_identity,
    split_on_whitespace,
)
from shelfcast.operators.balance import join_lookup
from shelfcast.workspace import stash

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# A Hamming ball of radius 1 has about 2**5 keys, so an exact-match segment is as selective with 5 fewer bits.
_BALL_BITS = 5
_VALUES_PER_BATCH = 1 << 19


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id, fingerprint, component_id`` (the smallest id in its connected component).

    A fingerprint bit is 1 if it is set in more than half of the text's shingle hashes, after ASCII
    lowercasing. Two fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    representatives = _assign_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter(col("first") == col("rank"))
    unique_docs = deduplicate_by_identity(docs, xxhash64("text"))
    return unique_docs.join(
        representatives.select(identity("digest")), "identity", "left_semi"
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return ``node, parent`` edges with the same connected components as all pairs within ``max_distance`` bits."""
    segments = _segments(max_distance)
    masks = array(*(bit_mask(bits) for bits, _ in segments))
    flip_masks = array(
        *(
            array(*(bit_mask([bit]) for bit in bits if radius))
            for bits, radius in segments
        )
    )
    tables = build_hash_tables(
        fingerprints.select("fingerprint").distinct(), masks, slice_size
    )

    # For keys that differ by one bit, probe only from the key with that bit set.
    key = col("key")
    set_bits = F.filter(
        flip_masks.cast("array<array<long>>")[col("table")],
        lambda bit: key.bitwiseAND(bit) != 0,
    )
    neighbour_keys = transform(set_bits, lambda bit: key.bitwiseXOR(bit))
    # A singleton first slice can skip its own bucket, since any other slice in the bucket will probe it.
    skip_own_bucket = (size("members") == 1) & (col("slice") == 0)
    candidates = probe_hash_tables(
        tables,
        when(skip_own_bucket, neighbour_keys).otherwise(
            array_append(neighbour_keys, key)
        ),
    )
    return candidates.mapInArrow(
        partial(_verify_candidate_batches, max_distance), "node long, parent long"
    )


def _segments(max_distance: int) -> list[tuple[range, int]]:
    """Return each segment's bit range and search radius. Any pair within ``max_distance`` matches in at least one."""
    if not 0 <= max_distance <= BITS // 4:
        raise ValueError(
            f"the distance must lie between 0 and {BITS // 4}: {max_distance}"
        )
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    width = (BITS + _BALL_BITS * radii.count(0)) // len(radii)
    starts = [width * index for index in range(len(radii))]
    return list(zip(map(range, starts, [*starts[1:], BITS]), radii))


def _verify_candidate_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            batch["members"].value_lengths().to_numpy()
            + batch["others"].value_lengths().to_numpy()
        )
        for row_slice in batch_slices(sizes, _VALUES_PER_BATCH):
            yield _build_spanning_forest(
                batch["members"][row_slice], batch["others"][row_slice], max_distance
            )


def _build_spanning_forest(
    members: pa.ListArray, candidates: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Compare each row's members and candidates by full Hamming distance and return a spanning forest of the matches."""
    left = members.flatten().to_numpy()
    right = candidates.flatten().to_numpy()
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_nodes, right_nodes = np.split(node_indices, [len(left)])
    left_sizes = members.value_lengths().to_numpy()
    right_sizes = candidates.value_lengths().to_numpy()
    starts = np.repeat(sizes_to_offsets(right_sizes)[:-1], left_sizes)
    counts = np.repeat(right_sizes, left_sizes)

    roots = np.arange(len(nodes))
    for batch in batch_slices(counts, _VALUES_PER_BATCH):
        right_indices = concat_ranges(starts[batch], counts[batch])
        differing_bits = np.repeat(left[batch], counts[batch]) ^ right[right_indices]
        is_match = np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance
        union_components(
            roots,
            np.repeat(left_nodes[batch], counts[batch])[is_match],
            right_nodes[right_indices[is_match]],
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's id, text ``digest``, fingerprint, ``rank`` and its group's minimum rank (``first``)."""
    words = docs.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        split_on_whitespace(lower_ascii("text")).alias("words"),
    )
    fingerprints = stash(
        compute_simhash(
            explode_shingles(words, shingle_words),
            ["doc_id", "digest"],
            col("shingle"),
            lit(1),
        )
    )
    roots = find_component_roots(
        build_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    rank = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumns(
        {"root": coalesce("root", "fingerprint"), "rank": rank}
    )
    return join_lookup(
        with_roots, with_roots.groupBy("root").agg(F.min("rank").alias("first")), "root"
    )
