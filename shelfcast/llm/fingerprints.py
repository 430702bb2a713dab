"""SimHash document fingerprinting and near-duplicate search using permuted block tables.

Based on Charikar (2002) and Manku, Jain and Das Sarma (2007). Uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    col,
    explode,
    least,
    lit,
    lower,
    octet_length,
    size,
    transform,
    xxhash64,
)

from shelfcast.llm.simhash import (
    BITS,
    SLICE_SIZE,
    distance,
    probe_hash_tables,
    bit_mask,
    build_hash_tables,
    compute_simhash,
)
from shelfcast.llm.words import explode_shingles, split_on_whitespace
from shelfcast.operators.balance import join_lookup

FULL_WEIGHT_BYTES = 32


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), term_words: int = 3
) -> DataFrame:
    """Return the ``keys`` and a 64-bit SimHash ``fingerprint`` of each document's full ``text``.

    Terms are lowercased shingles of ``term_words`` words; a shorter text forms a single term. A term's
    weight is its frequency times its byte length, capped at ``FULL_WEIGHT_BYTES`` per occurrence. Length
    is a proxy for rarity that, unlike document frequency, does not depend on the corpus, so fingerprints
    are stable across runs.

    Null, empty and blank texts have fingerprint 0, and tied bits resolve to 0. Null keys are preserved.
    Rows are deduplicated on keys and text. Other columns are ignored.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    words_df = docs.select(
        *keys, xxhash64("text"), split_on_whitespace(lower("text"))
    ).toDF(*key_aliases, "digest", "words")
    weight = least(octet_length("shingle"), lit(FULL_WEIGHT_BYTES))
    simhash_df = compute_simhash(
        explode_shingles(words_df, term_words),
        [*key_aliases, "digest"],
        col("shingle"),
        weight,
    )
    return simhash_df.select(*key_aliases, "fingerprint").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Find each distinct fingerprint's neighbours within Hamming distance ``radius``, as ``fingerprint, matches``.

    Fingerprints within this distance differ in at most ``radius`` of the ``blocks``. Each combination of
    ``blocks - radius`` blocks forms the prefix of one permuted table. Lookups use only the prefix, so the
    permutation reduces to a bitmask. More blocks give more tables with smaller buckets, but the same result.

    A fingerprint's matches may be split across several rows of bounded size, and each match appears once.
    Nulls and fingerprints with no matches are omitted.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"need more blocks than the radius, and at most {BITS}: {radius=}, {blocks=}"
        )
    block_bits = [
        range(BITS * block // blocks, BITS * (block + 1) // blocks)
        for block in range(blocks)
    ]
    masks = array(
        *(
            bit_mask(list(chain(*prefix_blocks)))
            for prefix_blocks in combinations(block_bits, blocks - radius)
        )
    )
    distinct_df = fingerprints.select("fingerprint").dropna().distinct()
    candidates_df = probe_hash_tables(
        build_hash_tables(distinct_df, masks, slice_size, least=2), array("key")
    )

    def is_match(candidate: Column) -> Column:
        diff_bits = candidate.bitwiseXOR(col("fingerprint"))
        first_table = (
            array_position(
                transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), True
            )
            - 1
        )
        return bit_count(diff_bits).between(1, radius) & (first_table == col("table"))

    return (
        candidates_df.select("table", "others", explode("members").alias("fingerprint"))
        .select("fingerprint", F.filter("others", is_match).alias("matches"))
        .filter(size("matches") > 0)
    )


def with_neighbour_count(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Set ``n_close`` to the number of other distinct fingerprints within Hamming distance ``radius`` (0 for null)."""
    counts = find_similar_fingerprints(fingerprints, radius, radius + 3).groupBy(
        "fingerprint"
    )
    counts = counts.agg(F.sum(size("matches")).alias("n_close"))
    return join_lookup(
        fingerprints.drop("n_close"), counts, "fingerprint", "left"
    ).fillna(0, "n_close")
