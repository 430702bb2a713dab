"""Permissive load: write valid records to the sales table and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from shelfcast.functions.exact import coalesce_zero
from shelfcast.operators.balance import ensure_min_partitions
from shelfcast.operators.validation import (
    bad_records,
    good_sales,
    is_record,
    judge_lines,
)
from shelfcast.schemas import INT, LONG, SALES_SCHEMA, TEXT, schema
from shelfcast.sources.stored_table import DELETED, StoredTable
from shelfcast.workspace import cached, materialize, run_concurrently

LINE_KEY_SCHEMA = schema(file_id=LONG, line_no=INT)
LOADED_RECORDS_SCHEMA = schema(LINE_KEY_SCHEMA, SALES_SCHEMA)
QUARANTINED_RECORDS_SCHEMA = schema(
    LINE_KEY_SCHEMA, file_path=TEXT, line=TEXT, reason=TEXT
)


def get_loaded_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/sales", LOADED_RECORDS_SCHEMA, ["file_id"])


def get_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/quarantine", QUARANTINED_RECORDS_SCHEMA, ["file_id"]
    )


def load_with_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Load ``lines`` into the sales and quarantine tables under ``folder`` and reconcile the counts per file.

    Both tables are keyed by file, so reloading a file replaces all of its existing rows.
    """
    spark = lines.sparkSession
    loaded_table = get_loaded_table(spark, folder)
    quarantine_table = get_quarantine_table(spark, folder)
    input_counts = materialize(
        lines.groupBy("file_id").agg(count_if(is_record()).alias("records"))
    )

    def upsert_by_file(table: StoredTable, df: DataFrame) -> None:
        tombstones = input_counts.select("file_id", lit(True).alias(DELETED))
        table.upsert(df.unionByName(tombstones, allowMissingColumns=True))

    with cached(judge_lines(ensure_min_partitions(lines))) as records:
        run_concurrently(
            spark,
            lambda: upsert_by_file(
                loaded_table, good_sales(records, *LINE_KEY_SCHEMA.fieldNames())
            ),
            lambda: upsert_by_file(quarantine_table, bad_records(records)),
        )
    return _reconcile_counts(input_counts, loaded_table.read(), quarantine_table.read())


def _reconcile_counts(
    input_counts: DataFrame, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Report each file's input record count alongside its loaded and quarantined counts and sales totals."""
    loaded_stats = loaded.groupBy("file_id").agg(
        count("*").alias("loaded"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue_inr").alias("total_revenue"),
    )
    quarantined_counts = quarantined.groupBy("file_id").agg(
        count("*").alias("quarantined")
    )
    return (
        input_counts.join(loaded_stats, "file_id", "left")
        .join(quarantined_counts, "file_id", "left")
        .select(
            "file_id",
            "records",
            coalesce_zero("loaded").alias("loaded"),
            coalesce_zero("quarantined").alias("quarantined"),
            "first_date",
            "last_date",
            "total_units",
            "total_revenue",
        )
    )
