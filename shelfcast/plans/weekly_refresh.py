"""Incrementally apply corrections to the stored weekly demand table without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.corrections import in_corrected_weeks, weekly_changes
from shelfcast.operators.demand import weekly_demand
from shelfcast.schemas import (
    DATE,
    LABELLED_SERIES_SCHEMA,
    REVENUE_TOTAL_TYPE,
    UNITS_TOTAL_TYPE,
    WEEKLY_KEY,
    schema,
)
from shelfcast.sources.stored_table import DELETED, StoredTable
from shelfcast.workspace import materialize

WEEKLY_DEMAND_SCHEMA = schema(
    LABELLED_SERIES_SCHEMA,
    week_start=DATE,
    weekly_units=UNITS_TOTAL_TYPE,
    weekly_revenue=REVENUE_TOTAL_TYPE,
)


def get_weekly_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, WEEKLY_DEMAND_SCHEMA, WEEKLY_KEY)


def rebuild_weekly_demand(table: StoredTable, sales: DataFrame) -> None:
    table.replace(weekly_demand(sales))


def refresh_weekly_demand(
    table: StoredTable, current_sales: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Recompute the weeks affected by ``corrections``, then upsert and return the changed rows.

    ``current_sales`` must already have the corrections applied, and only needs to cover the affected weeks.
    """
    existing = in_corrected_weeks(table.read(), corrections, "week_start")
    changes = materialize(
        weekly_changes(
            existing, weekly_demand(in_corrected_weeks(current_sales, corrections))
        )
    )
    table.upsert(
        changes.withColumnsRenamed(
            {"new_units": "weekly_units", "new_revenue": "weekly_revenue"}
        ).withColumn(DELETED, col("change") == "delete")
    )
    return changes
