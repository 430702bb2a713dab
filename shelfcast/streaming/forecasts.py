"""Streaming jobs that compare forecasts with actual sales and generate reorder recommendations."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    max_by,
    transform,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from shelfcast.operators.replenishment import compute_plan_orders, with_plan_totals
from shelfcast.schemas import (
    DATE,
    FORECAST_UNITS_TYPE,
    INT,
    ISSUED_FORECAST_SCHEMA,
    LONG,
    SALES_SCHEMA,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_KEY_SCHEMA,
    TEXT,
    UNITS_TOTAL_TYPE,
    schema,
)
from shelfcast.settings import AnomalyRule, ReorderPolicy
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.runner import (
    Feed,
    pre_aggregate_in_partitions,
    start,
    make_upsert_handler,
)

# Dates are passed to Python as epoch days, and units as strings to preserve decimal precision.
_PLAN_STATE_SCHEMA = schema(
    issues=ArrayType(INT), days=ArrayType(INT), units=ArrayType(TEXT)
)
_CURRENT_PLAN_SCHEMA = schema(
    SERIES_KEY_SCHEMA, issue=INT, days=ArrayType(INT), units=ArrayType(TEXT)
)


def monitor_table(spark: SparkSession, folder: str) -> StoredTable:
    status_schema = schema(
        issue_date=DATE,
        forecast_units=FORECAST_UNITS_TYPE,
        actual_units=UNITS_TOTAL_TYPE,
        status=TEXT,
    )
    return StoredTable(
        spark,
        f"{folder}/monitor",
        schema(schema(sale_date=DATE), SERIES_KEY_SCHEMA, status_schema),
        SERIES_DAY_KEY,
    )


def keep_forecast_monitor(
    sales_source: Feed,
    forecast_source: Feed,
    folder: str,
    interval: str | None = None,
    rule: AnomalyRule = AnomalyRule(),
) -> StreamingQuery:
    """Classify each day's sales as "above", "below" or "on_track" against the latest forecast issued before that day.

    Both streams are unioned into one aggregation by series and date. Unlike a stream-stream join, this
    keeps a single state row per key, and it does not matter which side arrives first.
    """
    actuals_df = (
        sales_source.rows(SALES_SCHEMA)
        .where(col("units_sold").isNotNull())
        .select(*SERIES_DAY_KEY, "units_sold")
    )
    forecasts_df = (
        forecast_source.rows(ISSUED_FORECAST_SCHEMA)
        .where(
            col("forecast_units").isNotNull()
            & (col("issue_date") < col("forecast_date"))
        )
        .select(
            col("forecast_date").alias("sale_date"),
            *SERIES_KEY,
            "issue_date",
            "forecast_units",
        )
    )
    daily_df = (
        actuals_df.unionByName(forecasts_df, allowMissingColumns=True)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.max("issue_date").alias("issue_date"),
            max_by("forecast_units", "issue_date").alias("forecast_units"),
            F.sum("units_sold").alias("actual_units"),
        )
    )
    actual = col("actual_units")
    forecast = col("forecast_units")
    status = (
        when(actual > forecast * rule.high, "above")
        .when(actual < forecast * rule.low, "below")
        .otherwise("on_track")
    )
    status_df = daily_df.where(actual.isNotNull() & forecast.isNotNull()).withColumn(
        "status", status
    )
    return start(
        status_df,
        make_upsert_handler(monitor_table(sales_source.spark, folder)),
        folder,
        interval,
    )


def advice_table(spark: SparkSession, folder: str) -> StoredTable:
    table_schema = schema(
        SERIES_KEY_SCHEMA,
        issue_date=DATE,
        plan_rows=INT,
        recommended_reorder_qty=LONG,
        reorder_before=DATE,
    )
    return StoredTable(spark, f"{folder}/advice", table_schema, SERIES_KEY)


def keep_reorder_advice(
    source: Feed,
    folder: str,
    interval: str | None = None,
    policy: ReorderPolicy = ReorderPolicy(),
) -> StreamingQuery:
    """Upsert each series' reorder recommendation from its latest issued plan, which may span many batches.

    The series state holds that plan and any newer plans whose units are still all null. Older plans can no
    longer affect the result and are evicted. The advice table is only written, never read.
    """
    forecasts_df = source.rows(ISSUED_FORECAST_SCHEMA).select(
        *SERIES_KEY,
        unix_date("issue_date").alias("issue"),
        unix_date("forecast_date").alias("day"),
        col("forecast_units").cast("string").alias("units"),
    )
    plan_updates_df = (
        pre_aggregate_in_partitions(forecasts_df)
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            _update_plan_state,
            _CURRENT_PLAN_SCHEMA,
            _PLAN_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    dates = transform("days", date_from_unix_date).alias("forecast_date")
    steps = arrays_zip(
        dates, col("units").cast(ArrayType(FORECAST_UNITS_TYPE)).alias("units")
    )
    plans_df = plan_updates_df.select(
        *SERIES_KEY,
        date_from_unix_date("issue").alias("issue_date"),
        steps.alias("steps"),
    )
    orders_df = compute_plan_orders(with_plan_totals(plans_df), policy)
    return start(
        orders_df,
        make_upsert_handler(advice_table(source.spark, folder)),
        folder,
        interval,
    )


def _update_plan_state(
    series: tuple[str, str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming forecast rows into the series state and emit the current plan if the state changed."""
    previous_rows = {
        (issue, day): units for issue, day, units in zip(*(state.getOption or ()))
    }
    rows = dict(previous_rows)
    for pdf in pdf_iter:
        rows.update(
            zip(zip(pdf["issue"].tolist(), pdf["day"].tolist()), pdf["units"].tolist())
        )
    latest_issue = max(
        (issue for (issue, _), units in rows.items() if units is not None), default=None
    )
    rows = {
        key: rows[key]
        for key in sorted(rows)
        if latest_issue is None or key[0] >= latest_issue
    }
    if rows == previous_rows:
        return
    state.update((*map(list, zip(*rows)), list(rows.values())))
    if plan := {
        day: units for (issue, day), units in rows.items() if issue == latest_issue
    }:
        yield pd.DataFrame(
            [(*series, latest_issue, list(plan), list(plan.values()))],
            columns=_CURRENT_PLAN_SCHEMA.fieldNames(),
        )
