"""Shared helpers for both SimHash operators: fingerprinting, and hash tables with buckets split into slices.

Everything is implemented with native Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from shelfcast.operators.balance import join_lookup
from shelfcast.workspace import stash

BITS = 64
SLICE_SIZE = 1024

_HALF_BITS = BITS // 2
_SLICE_KEYS = ["table", "key", "slice"]
_OTHER_SLICE_KEYS = ["table", "other_key", "other_slice"]


def compute_simhash(
    terms: DataFrame, keys: Sequence[str], term: Column, weight: Column
) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each group of terms.

    Each term's integer weight is added for bits set in its XXH64 hash (seed 42) and subtracted for unset
    bits. A fingerprint bit is 1 if its sum is positive. Null terms are ignored. The sums are aggregated
    map-side in the task that generates the terms, so only one row per document is shuffled.
    """
    weighted_hashes = terms.select(
        *keys,
        xxhash64(term).alias("hash"),
        when(term.isNull(), 0).otherwise(weight).alias("weight"),
    )
    # Pack the counters for two bits into each sum, one in each half of a long.
    packed_sums = [
        expr(f"sum(((hash >>> {bit}) & {1 << _HALF_BITS | 1}) * weight) AS tally{bit}")
        for bit in range(_HALF_BITS)
    ]
    bit_weights = [
        f"(tally{bit} & {(1 << _HALF_BITS) - 1})" for bit in range(_HALF_BITS)
    ]
    bit_weights += [f"(tally{bit} >>> {_HALF_BITS})" for bit in range(_HALF_BITS)]
    fingerprint_sql = " | ".join(
        f"if(2 * {bit_weight} > total, 1L << {bit}, 0L)"
        for bit, bit_weight in enumerate(bit_weights)
    )
    aggregated = weighted_hashes.groupBy(*keys).agg(
        F.sum("weight").alias("total"), *packed_sums
    )
    return aggregated.select(*keys, expr(fingerprint_sql).alias("fingerprint"))


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as an unsigned, 16-digit lowercase hex string."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def bit_mask(bits: Sequence[int]) -> Column:
    """Return a long literal with only the given bits set."""
    unsigned = sum(1 << bit for bit in bits)
    return lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("long")


def build_hash_tables(
    fingerprints: DataFrame, masks: Column, slice_size: int, least: int = 1
) -> DataFrame:
    """Build one hash table per mask over distinct fingerprints, materialised as ``table, key, slice, members`` rows.

    A bucket contains the fingerprints with the same masked value. Buckets are hash-partitioned into slices
    of about ``slice_size`` members, so row size stays bounded for large near-duplicate clusters. Buckets with
    fewer than ``least`` members are dropped.
    """
    entries = fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    ).select(
        "table", col("fingerprint").bitwiseAND(col("mask")).alias("key"), "fingerprint"
    )
    bucket_sizes = entries.groupBy("table", "key").count().filter(col("count") >= least)
    slice_index = pmod(xxhash64("fingerprint"), ceil(col("count") / slice_size))
    sliced_entries = join_lookup(entries, bucket_sizes, ["table", "key"]).withColumn(
        "slice", slice_index
    )
    return stash(
        sliced_entries.groupBy(*_SLICE_KEYS).agg(
            collect_list("fingerprint").alias("members")
        )
    )


def probe_hash_tables(tables: DataFrame, probe_keys: Column) -> DataFrame:
    """Look up each slice's ``probe_keys`` in its table, returning a ``table, members, others`` row per matching slice.

    The join on the bucket key carries only slice identifiers. Members are joined in afterwards, so that
    the comparisons for a large bucket are distributed across the cluster.
    """
    other_slices = tables.select(*_SLICE_KEYS, "members").toDF(
        *_OTHER_SLICE_KEYS, "others"
    )
    probes = tables.select(*_SLICE_KEYS, explode(probe_keys).alias("other_key"))
    slice_pairs = probes.join(
        other_slices.select(*_OTHER_SLICE_KEYS), ["table", "other_key"]
    )
    candidates = slice_pairs.join(tables, _SLICE_KEYS).join(
        other_slices, _OTHER_SLICE_KEYS
    )
    return candidates.repartition(*_SLICE_KEYS, "other_key", "other_slice").select(
        "table", "members", "others"
    )
