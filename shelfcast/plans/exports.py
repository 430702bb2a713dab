"""File exports for downstream consumers: sorted sales CSVs and purchase orders by region."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace, xxhash64

from shelfcast.operators.ordering import with_row_number
from shelfcast.schemas import SERIES_DAY_KEY, TEXT, schema
from shelfcast.sources.result_csv import ROWS_PER_FILE
from shelfcast.sources.sales_csv import sales_line, write_sales_lines

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def export_sales(
    sales: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite ``folder`` with sales CSVs, globally sorted by date, store and product in file name order.

    Returns every ``line`` with its ``position``.
    """
    lines = with_row_number(
        sales.select(*SERIES_DAY_KEY, sales_line().alias("line")),
        [*SERIES_DAY_KEY, "line"],
    )
    write_sales_lines(lines, folder, rows_per_file)
    # The lines are already sorted, so take() and tail() read only the first and last partitions.
    preview_lines = [row.line for row in lines.take(PREVIEW_ROWS)]
    row_count = sum(row.position for row in lines.tail(1))
    log.info(
        "exported %d rows to %s, starting with:\n%s",
        row_count,
        folder,
        "\n".join(preview_lines),
    )
    return lines.select("position", "line")


def region_folder_name(region: Column) -> Column:
    """Build a short, readable folder name per region that is unique even on case-insensitive file systems."""
    sanitized_name = regexp_replace(region, "[^A-Za-z0-9]+", "_")
    return coalesce(
        concat(sanitized_name, lit("-"), F.hex(xxhash64(region))), lit("no-region")
    )


def export_purchase_orders(order_lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with order lines partitioned by region and return the saved lines."""
    by_region = order_lines.withColumn("order", region_folder_name(col("region"))).hint(
        "rebalance", col("order")
    )
    by_region.write.option("partitionOverwriteMode", "static").parquet(
        folder, mode="overwrite", partitionBy="order"
    )
    saved_lines = order_lines.sparkSession.read.schema(
        schema(order_lines.schema, order=TEXT)
    ).parquet(folder)
    return saved_lines.drop("order")
