"""Readers for the corpus tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id, quality, toxic``. Each label is 0, 1 or null."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id, text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id, url, html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat conversations, one row per turn: ``conv_id, turn, role, text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
