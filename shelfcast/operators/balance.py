"""Join and partitioning helpers for data that is skewed by store, product or file."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shelfcast.sources.files import estimate_input_bytes

# Target Parquet bytes per task: about half a million sales rows, which take roughly 200 MB to aggregate or sort.
TASK_FILE_BYTES = 4 * 2**20

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 5% at ten million keys.
BLOOM_FILTER_WORDS = 2**20


def prepare_skew_lookup(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a lookup aggregated by ``keys`` for a join with a potentially skewed DataFrame.

    Adaptive execution cannot split a skewed partition while the other side of the join reuses its
    aggregation's partitioning. An extra shuffle removes that constraint and provides size statistics:
    a small lookup is then broadcast, and a large one uses a skew join that splits the hot key across tasks.
    """
    return rows.repartition(xxhash64(*keys))


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_df`` that was aggregated by the join key."""
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(prepare_skew_lookup(lookup_df, keys), keys, how)


def join_facts(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two fact tables that grow with the sales data and have few rows per key.

    Neither side is ever broadcast. Spark would decide from file sizes, but this data compresses about 50x.
    """
    return left_df.hint("merge").join(right_df, list(keys), how)


def split_by_bloom_filter(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``reference_df`` and definite non-matches.

    Only a Bloom filter of bounded size is broadcast. More keys only add false positives to the first DataFrame.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    bit_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = reference_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = rows.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == bit_mask
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input file size to keep partitions bounded.

    Adaptive execution coalesces small aggregation or window partitions, but never splits large ones. The count
    grows by doubling, so that steps with nearly the same input files get the same count and share one shuffle.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_bytes = estimate_input_bytes(rows)
    while num_partitions * TASK_FILE_BYTES < input_bytes:
        num_partitions *= 2
    return rows.repartition(num_partitions, *keys)


def cluster_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance and sort by ``column`` before writing, to produce evenly sized files that support data skipping."""
    return rows.hint("rebalance", col(column)).sortWithinPartitions(column)
