"""Shared streaming utilities: file sources, query startup and idempotent batch writes.

Spark checkpoints a stream's progress and replays an interrupted batch on restart. Every sink here
records the batch ID and skips batches it has already committed, which gives exactly-once semantics.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.sources.files import Folder
from shelfcast.sources.stored_table import NEW, StoredTable
from shelfcast.workspace import scratch_folder

BatchHandler = Callable[[DataFrame, int], None]

# Late rows are never dropped (no watermark), so state outgrows memory and must be stored on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing folder, with an optional limit on files per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def reader(self) -> DataStreamReader:
        # By default Spark ignores a file that is a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def rows(self, schema: StructType) -> DataFrame:
        """Read the Parquet files in the landing folder as a stream."""
        return self.reader().schema(schema).parquet(self.folder)


def backfill(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    folder: str,
    num_batches: int = 3,
) -> None:
    """Run a streaming job to completion on static ``tables``, one per source, in about ``num_batches`` batches."""
    with scratch_folder(tables[0].sparkSession) as staging_folder:
        sources = [
            _stage_source_files(df, f"{staging_folder}/{index}", num_batches)
            for index, df in enumerate(tables)
        ]
        job(*sources, folder).awaitTermination()


def _stage_source_files(df: DataFrame, folder: str, num_batches: int) -> Feed:
    """Write ``df`` in its existing row order, split into enough files for every batch to use all cores."""
    spark = df.sparkSession
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return Feed(
        spark, folder, math.ceil(Folder(spark, folder).file_count() / num_batches)
    )


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``batch_handler``, checkpointing under ``folder``.

    With a trigger ``interval`` such as "1 minute" the query keeps running. Without one it processes
    all available data and stops.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config at startup, so these settings can be unset immediately afterwards.
    conf = stream_df.sparkSession.conf
    missing_keys = [key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in missing_keys:
            conf.set(key, STATE_STORE_SETTINGS[key])
        return writer.start()
    finally:
        for key in missing_keys:
            conf.unset(key)


def make_upsert_handler(
    table: StoredTable, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> BatchHandler:
    """Build a handler for a stateful stream that applies ``transform`` to each batch and upserts the result."""

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The table already has this batch, but Spark only commits its state if the batch is executed.
            df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(transform(df), batch_id)

    return upsert_batch


def pre_aggregate_in_partitions(df: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Sum the ``summed`` columns by all other columns within each Arrow batch, without a shuffle.

    Deduplication and custom stateful operators shuffle every input row, and Spark allows no aggregation
    upstream of them. This map-side combine keeps heavily duplicated rows from skewing a single task.
    """
    key_columns = [name for name in df.columns if name not in summed]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key_columns, use_threads=False)
                .aggregate([(name, "sum") for name in summed])
            )
            yield from aggregated.rename_columns([*key_columns, *summed]).to_batches()

    return df.mapInArrow(aggregate_batches, df.select(*key_columns, *summed).schema)


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the batch start timestamp for ``is_new_in_batch``. A replayed batch keeps its original timestamp."""
    return df.withColumn("batch_time", current_timestamp())


def is_new_in_batch() -> Column:
    """Return an aggregate that flags a group as new to the target table if all its rows arrived in one batch."""
    return (F.min("batch_time") == F.max("batch_time")).alias(NEW)


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch=N`` of an append-only Parquet folder, unless it is already committed."""
    partition_path = f"{folder}/batch={batch_id}"
    if not Folder(df.sparkSession, partition_path).has("_SUCCESS"):
        df.write.parquet(partition_path, mode="overwrite")


def build_batch_date_filter(
    batch_df: DataFrame, date_column: str = "sale_date"
) -> Column:
    """Build a file-skipping predicate from the batch's distinct dates. The collect is bounded by the date range."""
    return col(date_column).isin(
        [day for (day,) in batch_df.select(date_column).distinct().collect()]
    )
