"""Streaming jobs that update daily demand, weekly demand and the product ranking as sales arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.calendar import week_start
from shelfcast.operators.demand import daily_measures, recent_sales
from shelfcast.operators.velocity import product_velocity
from shelfcast.schemas import (
    DAILY_KEY,
    DATE,
    INT,
    LABELLED_SERIES_SCHEMA,
    LABEL_COLUMNS,
    LONG,
    REVENUE_TOTAL_TYPE,
    SALES_SCHEMA,
    SERIES_KEY,
    SERIES_KEY_SCHEMA,
    TEXT,
    UNITS_TOTAL_TYPE,
    schema,
)
from shelfcast.settings import VELOCITY_DAYS
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.runner import (
    Feed,
    is_new_in_batch,
    pre_aggregate_in_partitions,
    start,
    make_upsert_handler,
    with_batch_time,
)

_PRODUCT_SCHEMA = schema(product_id=TEXT, product_name=TEXT, category=TEXT)


def daily_table(spark: SparkSession, folder: str) -> StoredTable:
    measures_schema = schema(
        total_units=UNITS_TOTAL_TYPE,
        total_revenue=REVENUE_TOTAL_TYPE,
        had_promotion=INT,
        had_stockout=INT,
    )
    return StoredTable(
        spark,
        f"{folder}/daily",
        schema(schema(sale_date=DATE), LABELLED_SERIES_SCHEMA, measures_schema),
        DAILY_KEY,
    )


def keep_daily_demand(
    source: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the daily aggregates changed by each batch. Duplicates are counted and late rows are never dropped."""
    daily_df = (
        with_batch_time(source.rows(SALES_SCHEMA))
        .groupBy(*DAILY_KEY)
        .agg(*daily_measures(), is_new_in_batch())
    )
    return start(
        daily_df,
        make_upsert_handler(daily_table(source.spark, folder)),
        folder,
        interval,
    )


def weekly_table(spark: SparkSession, folder: str) -> StoredTable:
    table_schema = schema(
        SERIES_KEY_SCHEMA,
        week_start=DATE,
        distinct_rows=LONG,
        weekly_units=UNITS_TOTAL_TYPE,
        weekly_revenue=REVENUE_TOTAL_TYPE,
    )
    return StoredTable(
        spark, f"{folder}/weekly", table_schema, ["week_start", *SERIES_KEY]
    )


def keep_weekly_demand(
    source: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the weekly aggregates changed by each batch. Rows are deduplicated no matter how late they arrive."""
    weekly_df = (
        with_batch_time(
            pre_aggregate_in_partitions(source.rows(SALES_SCHEMA)).dropDuplicates()
        )
        .groupBy(*SERIES_KEY, week_start("sale_date").alias("week_start"))
        .agg(
            count("*").alias("distinct_rows"),
            F.sum("units_sold").alias("weekly_units"),
            F.sum("revenue_inr").alias("weekly_revenue"),
            is_new_in_batch(),
        )
    )
    return start(
        weekly_df,
        make_upsert_handler(weekly_table(source.spark, folder)),
        folder,
        interval,
    )


def ranking_table(spark: SparkSession, folder: str) -> StoredTable:
    table_schema = schema(
        _PRODUCT_SCHEMA, units_last_30d=UNITS_TOTAL_TYPE, demand_rank=INT
    )
    return StoredTable(
        spark, f"{folder}/ranking", table_schema, _PRODUCT_SCHEMA.fieldNames()
    )


def keep_product_velocity(
    source: Feed, folder: str, interval: str | None = None, days: int = VELOCITY_DAYS
) -> StreamingQuery:
    """Overwrite the product ranking after each batch.

    The sliding window only moves forward, so expired dates can never contribute again. The job
    therefore stores only the totals per product and date within the window, and evicts the rest.
    """
    key_columns = ["sale_date", "product_id", *LABEL_COLUMNS]
    window_totals = StoredTable(
        source.spark,
        f"{folder}/window",
        schema(_PRODUCT_SCHEMA, sale_date=DATE, units_sold=UNITS_TOTAL_TYPE),
        key_columns,
    )
    ranking = ranking_table(source.spark, folder)

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        combined_df = window_totals.read().unionByName(
            sales_df.select(*key_columns, "units_sold")
        )
        window_totals.replace(
            recent_sales(combined_df, days)
            .groupBy(*key_columns)
            .agg(F.sum("units_sold").alias("units_sold")),
            batch_id,
        )
        ranking.replace(product_velocity(window_totals.read(), days), batch_id)

    return start(
        source.rows(SALES_SCHEMA).select(*key_columns, "units_sold"),
        process_batch,
        folder,
        interval,
    )
