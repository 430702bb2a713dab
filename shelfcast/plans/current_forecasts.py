"""Maintain the latest forecast per series and date by incrementally merging forecasts as they are issued."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    get,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from shelfcast.operators.balance import join_facts
from shelfcast.schemas import (
    DATE,
    FORECAST_UNITS_TYPE,
    SERIES_KEY,
    SERIES_KEY_SCHEMA,
    schema,
)
from shelfcast.sources.stored_table import NEW, StoredTable

MERGE_KEY = ["forecast_date", *SERIES_KEY]
# Each row holds the few forecasts issued for its series and date, latest first. This history is
# needed to deduplicate replayed issues and to order late-arriving ones.
ISSUES_BY_DATE_SCHEMA = schema(
    SERIES_KEY_SCHEMA,
    forecast_date=DATE,
    issued=ArrayType(schema(issue_date=DATE, forecast_units=FORECAST_UNITS_TYPE)),
)


def get_issue_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, ISSUES_BY_DATE_SCHEMA, MERGE_KEY)


def merge_issues(table: StoredTable, forecast: DataFrame) -> None:
    """Upsert a batch of issued forecasts, ignoring rows with null units and rows already merged."""
    incoming = (
        forecast.filter(col("forecast_units").isNotNull())
        .groupBy(*MERGE_KEY)
        .agg(collect_set(struct("issue_date", "forecast_units")).alias("incoming"))
    )
    existing = table.read(
        col("forecast_date") >= forecast.agg(F.min("forecast_date")).scalar()
    )
    merged_issues = sort_array(
        coalesce(array_union("issued", "incoming"), "incoming"), asc=False
    )
    table.upsert(
        join_facts(incoming, existing, MERGE_KEY, "left")
        .withColumn("merged", merged_issues)
        .filter(~col("merged").eqNullSafe(col("issued")))
        .select(
            *MERGE_KEY, col("issued").isNull().alias(NEW), col("merged").alias("issued")
        )
    )


def merge_backlog(
    table: StoredTable, forecast: DataFrame, num_batches: int = 2
) -> None:
    """Split a forecast backlog into ``num_batches`` issue date ranges and upsert each separately, oldest first."""
    min_date, max_date = forecast.agg(F.min("issue_date"), F.max("issue_date")).first()
    if min_date is None:
        return
    batch_span = timedelta((max_date - min_date).days // num_batches + 1)
    for start_date in (
        min_date + batch_index * batch_span for batch_index in range(num_batches)
    ):
        merge_issues(
            table,
            forecast.filter(
                (col("issue_date") >= start_date)
                & (col("issue_date") < start_date + batch_span)
            ),
        )


def current_forecasts(table: StoredTable) -> DataFrame:
    """Return the latest forecast, previous forecast and issue count for each series and date."""
    issued = col("issued")
    return table.read().select(
        *SERIES_KEY,
        "forecast_date",
        issued[0]["issue_date"].alias("issue_date"),
        issued[0]["forecast_units"].alias("forecast_units"),
        get(issued, 1)["forecast_units"].alias("previous_units"),
        size(issued).alias("issues"),
    )
