"""Sales ETL queries: loading, validation, merging, corrections and export."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import corrections, quality, reports, validation
from shelfcast.operators.balance import ensure_min_partitions
from shelfcast.plans import exports, quarantine, sales_table, weekly_refresh
from shelfcast.schemas import SALES_COLUMNS
from shelfcast.sources import tables
from shelfcast.sources.stored_table import StoredTable
from shelfcast.workspace import new_run_folder, new_table_name


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.split_records(
        ensure_min_partitions(tables.read_csv_lines(spark, data_dir))
    )


def _create_sales_table(spark: SparkSession, data_dir: str) -> StoredTable:
    table = sales_table.sales_table(spark, new_run_folder(spark, "sales"))
    return sales_table.replace_sales(table, tables.sales(spark, data_dir))


def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fully valid input files into a typed table, and create the four demand views."""
    folder = new_run_folder(spark, "sales_load")
    input_path = tables.table_path(data_dir, "sales_csv_lines")
    report = sales_table.load_sales(
        spark, input_path, new_table_name(), f"{folder}/sales", f"{folder}/catalog"
    )
    return spark.table(report.table_name)


def sales_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish already typed sales as a catalog table, and read it back by name."""
    report = sales_table.publish(
        _create_sales_table(spark, data_dir),
        new_table_name(),
        new_run_folder(spark, "catalog"),
    )
    return spark.table(report.table_name)


def sales_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the sales table as a post-load check."""
    return reports.sales_totals(tables.sales(spark, data_dir)).select("sales_rows")


def sales_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record into its twelve string fields to inspect the raw store data."""
    return _records(spark, data_dir).select(
        "file_id", "line_no", "is_well_formed", *SALES_COLUMNS
    )


def sales_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid input records to typed sales rows without saving them."""
    return validation.good_sales(
        validation.judge(_records(spark, data_dir)), "file_id", "line_no"
    )


def sales_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the input files that violates a null, length, type or range constraint."""
    return validation.sales_violations(_records(spark, data_dir))


def sales_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones, and reconcile the counts per file."""
    return quarantine.load_with_quarantine(
        tables.read_csv_lines(spark, data_dir), new_run_folder(spark, "quarantine")
    )


def sales_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the input files into the sales table; ``file_id`` identifies a row's source file."""
    table = _create_sales_table(spark, data_dir)
    sales_table.merge_files(table, tables.read_csv_lines(spark, data_dir))
    return table.read().select(*SALES_COLUMNS, "file_id")


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the sales table; ``correction_id`` identifies a row's source correction."""
    table = _create_sales_table(spark, data_dir)
    sales_table.apply_corrections(table, tables.corrections(spark, data_dir))
    return table.read().select(*SALES_COLUMNS, "correction_id")


def weekly_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a weekly demand table from the corrections, and return the changed rows."""
    sales_df = tables.sales(spark, data_dir)
    corrections_df = tables.corrections(spark, data_dir)
    table = weekly_refresh.get_weekly_table(
        spark, new_run_folder(spark, "weekly_demand")
    )
    weekly_refresh.rebuild_weekly_demand(table, sales_df)
    corrected_df = corrections.corrected_sales(
        corrections.in_corrected_weeks(sales_df, corrections_df), corrections_df
    )
    return weekly_refresh.refresh_weekly_demand(table, corrected_df, corrections_df)


def sales_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate and save sales at one row per store, product and day, recording what was merged."""
    return tables.save(
        quality.sales_consolidate(tables.sales(spark, data_dir)),
        new_run_folder(spark, "consolidated"),
    )


def sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales as sorted CSV files in the loader's input format."""
    return exports.export_sales(
        tables.sales(spark, data_dir), new_run_folder(spark, "sales_export")
    )


def sales_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the typed sales, ordered by date, store and product."""
    return reports.sales_in_order(tables.sales(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with revenue recomputed from units and price."""
    return quality.line_revenue(tables.sales(spark, data_dir))


def revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row's reported revenue with units times price."""
    return quality.revenue_audit(tables.sales(spark, data_dir))


def master_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the IDs and labels on sales rows against the store and product master data."""
    return quality.master_mismatches(
        tables.sales(spark, data_dir),
        tables.stores(spark, data_dir),
        tables.products(spark, data_dir),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store reported no sales."""
    return quality.reporting_gaps(tables.sales(spark, data_dir))


def product_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's name and category history with effective dates."""
    return quality.product_label_history(tables.sales(spark, data_dir))
