"""Distributed row numbering and running totals for data too large to sort in one task.

An unpartitioned window, or one partitioned by a skewed store key, sorts all its rows in a single task.
Instead, rows are range-partitioned into sorted blocks that are processed independently, and only
per-block totals are exchanged. The blocks are materialized first, because range boundaries are
sampled and could change on recomputation.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.functions.exact import coalesce_zero
from shelfcast.functions.literals import array_literal
from shelfcast.functions.windows import preceding_rows, so_far
from shelfcast.workspace import materialize

Order = Sequence[str | Column]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def with_row_number(
    df: DataFrame, order_by: Order, output_column: str = "position"
) -> DataFrame:
    """Add a global one-based row number by ``order_by``. Output partitions and rows follow the same order."""
    blocks = materialize(
        # Break ties by source partition ID so that a skewed sort key is spread across many blocks.
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_block"),
            index_in_partition().alias("_index")
        )
    )
    block_sizes = dict(blocks.groupBy("_block").count().collect())
    block_starts = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    first_row_number = array_literal(list(block_starts), "long")[col("_block")]
    return blocks.select(
        *df.columns, (first_row_number + col("_index")).alias(output_column)
    )


def with_running_total(
    df: DataFrame, group_by: str, order_by: Order, amount: Column, output_column: str
) -> DataFrame:
    """Add the running total of ``amount`` per group, including the current row. Group keys must be non-null."""
    blocks = materialize(
        df.repartitionByRange(group_by, *order_by).withColumns(
            {"_block": spark_partition_id(), "_amount": amount}
        )
    )
    # Only a block's first group can continue from earlier blocks, so at most one row per block is broadcast.
    block_offsets = (
        blocks.groupBy(group_by, "_block")
        .agg(F.sum("_amount").alias("_total"))
        .withColumn(
            "_carried",
            F.sum("_total").over(
                preceding_rows(Window.partitionBy(group_by).orderBy("_block"))
            ),
        )
        .filter(col("_carried").isNotNull())
    )
    block_running_total = F.sum("_amount").over(
        so_far(Window.partitionBy(group_by, "_block").orderBy(*order_by))
    )
    return blocks.join(broadcast(block_offsets), [group_by, "_block"], "left").select(
        *df.columns,
        (block_running_total + coalesce_zero("_carried")).alias(output_column)
    )


def with_group_row_number(
    df: DataFrame, group_by: str, order_by: Order, output_column: str
) -> DataFrame:
    """Add a one-based row number within each group, ordered by ``order_by``."""
    return with_running_total(df, group_by, order_by, lit(1), output_column)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    n: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= n)
