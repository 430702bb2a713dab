"""Batch processing of complete series with NumPy.

``applyInPandas`` would call Python once per series, and for a few hundred rows the call overhead exceeds
the computation. Instead, each task streams its sorted rows and splits them at series boundaries.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.operators.balance import spread
from shelfcast.operators.features import history_order
from shelfcast.schemas import SERIES_KEY

# Enough for several hundred series, so the booster can group series of similar length.
BATCH_ROWS = 240_000


def repartition_by_series(history_df: DataFrame) -> DataFrame:
    """Repartition by series key, keeping partition size bounded regardless of the number of series.

    Adaptive execution would coalesce partitions by size, but fitting is compute-heavy even on small inputs.
    """
    return spread(history_df, SERIES_KEY)


def map_series(
    df: DataFrame,
    batch_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType,
    key: Sequence[str] = SERIES_KEY,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of complete series in history order, and return the columns in ``schema``.

    Each batch has an extra ``series`` column holding a zero-based series index. ``key`` may extend the
    series key to distinguish multiple histories of the same series.
    """
    key, output_cols = list(key), schema.fieldNames()

    def process_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rebatch_by_series(pdfs, key, batch_rows):
            yield batch_fn(batch)[output_cols]

    return (
        repartition_by_series(df)
        .sortWithinPartitions(*key, *history_order(df))
        .mapInPandas(process_partition, schema)
    )


def rebatch_by_series(
    pdfs: Iterator[pd.DataFrame], key: list[str], batch_rows: int
) -> Iterator[pd.DataFrame]:
    """Rebatch pandas DataFrames sorted by ``key`` so that no series is split across batches."""

    def build_batch(chunks: list[pd.DataFrame]) -> pd.DataFrame:
        batch = pd.concat(chunks, ignore_index=True)
        return batch.assign(series=batch.groupby(key, sort=False).ngroup())

    buffer: list[pd.DataFrame] = []
    for pdf in pdfs:
        is_full = sum(map(len, buffer)) + len(pdf) >= batch_rows
        split_index = (
            int(np.argmax(pdf.groupby(key, sort=False).ngroup())) if is_full else 0
        )
        if split_index:
            yield build_batch([*buffer, pdf.iloc[:split_index]])
            buffer = []
        buffer.append(pdf.iloc[split_index:])
    if sum(map(len, buffer)):
        yield build_batch(buffer)


def repeat_series(batch: pd.DataFrame, repeats: int) -> pd.DataFrame:
    """Repeat each series' first row ``repeats`` times, as a template for per-series results."""
    first_rows = batch.drop_duplicates("series")
    return first_rows.iloc[np.arange(len(first_rows)).repeat(repeats)].reset_index(
        drop=True
    )
