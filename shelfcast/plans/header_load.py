"""Load sales files by header name rather than position, so that swapped columns cannot go undetected."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    regexp_replace,
    sort_array,
    when,
)

from shelfcast.functions.exact import coalesce_zero
from shelfcast.operators.balance import join_lookup, ensure_min_partitions
from shelfcast.operators.validation import (
    bad_records,
    good_sales,
    is_record,
    judge,
    parse_records,
    split_records,
)
from shelfcast.plans.sales_table import publish, replace_sales, sales_table
from shelfcast.schemas import SALES_COLUMNS
from shelfcast.sources import catalog
from shelfcast.sources.sales_csv import HEADER
from shelfcast.sources.tables import save
from shelfcast.workspace import cached, run_concurrently, stash

log = logging.getLogger(__name__)


def load_by_header(
    lines: DataFrame,
    table_name: str,
    folder: str | None = None,
    home: str | None = None,
) -> DataFrame:
    """Overwrite the sales table with the valid records in ``lines`` and return per-file load statistics.

    A file's ``header_status`` is "expected", "reordered" if it has the same columns in a different order,
    or otherwise "refused", in which case none of its records are loaded. Reordered and refused files are
    listed in the ``unexpected_headers`` folder, and invalid records in ``skipped_records``.
    """
    spark = lines.sparkSession
    catalog.parse_namespace(table_name)
    table = sales_table(
        spark, folder or catalog.get_default_table_folder(spark, table_name)
    )
    files = stash(_files(lines))
    status = col("header_status")
    unexpected_files = files.filter(status != "expected").select(
        "file_id", "file_path", "header_status", "header"
    )
    accepted_files = files.filter(status != "refused").select("file_id", "places")

    fields = array(*SALES_COLUMNS)
    column_mapping = {
        name: element_at(fields, col("places")[index])
        for index, name in enumerate(SALES_COLUMNS)
    }
    records = split_records(
        join_lookup(ensure_min_partitions(lines), accepted_files, "file_id")
    ).withColumns(column_mapping)
    with cached(judge(records.drop("places"))) as validated:
        replace_sales(table, table.clustered(good_sales(validated)))
        report, skipped_count, unexpected_file_count = run_concurrently(
            spark,
            lambda: save(
                _build_file_report(files, good_sales(validated, "file_id")),
                f"{table.folder}/loaded_files",
            ),
            lambda: save(
                bad_records(validated), f"{table.folder}/skipped_records"
            ).count(),
            lambda: save(
                unexpected_files, f"{table.folder}/unexpected_headers"
            ).count(),
        )
    log.info(
        "%d reordered or refused files are listed in %s/unexpected_headers",
        unexpected_file_count,
        table.folder,
    )
    log.info(
        "%d bad records were skipped and are listed in %s/skipped_records",
        skipped_count,
        table.folder,
    )
    publish(table, table_name, home)
    return report


def _files(lines: DataFrame) -> DataFrame:
    """Return each file's header, header status, record count and sales column positions (``places``)."""
    header = F.max(when(col("line_no") == 1, col("line"))).alias("header")
    files = lines.groupBy("file_id", "file_path").agg(
        header, count_if(is_record()).alias("records")
    )
    header_names = array(*SALES_COLUMNS)
    status = (
        when(header_names == lit(list(HEADER)), "expected")
        .when(sort_array(header_names) == lit(sorted(HEADER)), "reordered")
        .otherwise("refused")
    )
    column_positions = array(
        *(array_position(header_names, name).cast("int") for name in HEADER)
    )
    parsed = parse_records(files.withColumn("line", regexp_replace("header", "^﻿", "")))
    return parsed.select(
        *files.columns, status.alias("header_status"), column_positions.alias("places")
    )


def _build_file_report(files: DataFrame, loaded: DataFrame) -> DataFrame:
    totals = loaded.groupBy("file_id").agg(
        count("*").alias("loaded"),
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue_inr").alias("total_revenue"),
    )
    file_metadata = files.select("file_id", "header_status", "records")
    return file_metadata.join(totals, "file_id", "left").withColumn(
        "loaded", coalesce_zero("loaded")
    )
