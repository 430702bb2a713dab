"""Streaming ingestion of sales files: valid records go to the sales table and invalid ones are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.validation import bad_records, good_sales, judge_lines
from shelfcast.plans.quarantine import (
    LINE_KEY_SCHEMA,
    LOADED_RECORDS_SCHEMA,
    QUARANTINED_RECORDS_SCHEMA,
)
from shelfcast.schemas import CSV_LINES_SCHEMA
from shelfcast.sources.sales_csv import number_lines, with_file_details
from shelfcast.streaming.runner import Feed, append_batch, start
from shelfcast.workspace import cached, run_concurrently


def read_ingested_sales(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(LOADED_RECORDS_SCHEMA)
        .parquet(f"{folder}/sales")
        .drop("batch")
    )


def read_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(QUARANTINED_RECORDS_SCHEMA)
        .parquet(f"{folder}/quarantine")
        .drop("batch")
    )


def ingest_lines(
    source: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of Parquet files containing raw CSV lines."""
    return start(
        source.rows(CSV_LINES_SCHEMA),
        lambda lines_df, batch_id: _write_batch(lines_df, folder, batch_id),
        folder,
        interval,
    )


def ingest_csv_files(
    source: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of the stores' raw CSV files."""
    text_df = with_file_details(source.reader().text(source.folder))
    return start(
        text_df,
        lambda batch_df, batch_id: _write_batch(
            number_lines(batch_df), folder, batch_id
        ),
        folder,
        interval,
    )


def _write_batch(lines_df: DataFrame, folder: str, batch_id: int) -> None:
    with cached(judge_lines(lines_df)) as validated_df:
        run_concurrently(
            lines_df.sparkSession,
            lambda: append_batch(
                good_sales(validated_df, *LINE_KEY_SCHEMA.fieldNames()),
                f"{folder}/sales",
                batch_id,
            ),
            lambda: append_batch(
                bad_records(validated_df).to(QUARANTINED_RECORDS_SCHEMA),
                f"{folder}/quarantine",
                batch_id,
            ),
        )
