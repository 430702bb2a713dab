"""Streaming job backfills. Each replays its stored input in batches and returns its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import tables
from shelfcast.streaming import alerts, demand, forecasts, ingest, store_figures
from shelfcast.streaming.runner import backfill
from shelfcast.workspace import new_run_folder


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines with exactly-once semantics, quarantining invalid records."""
    folder = new_run_folder(spark, "stream_ingest")
    backfill(ingest.ingest_lines, [tables.read_csv_lines(spark, data_dir)], folder)
    return ingest.read_ingested_sales(spark, folder)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily demand table from the sales stream, including late-arriving rows."""
    folder = new_run_folder(spark, "stream_daily")
    backfill(demand.keep_daily_demand, [tables.sales(spark, data_dir)], folder)
    return demand.daily_table(spark, folder).read()


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly demand from a source with at-least-once delivery."""
    folder = new_run_folder(spark, "stream_weekly")
    backfill(demand.keep_weekly_demand, [tables.sales(spark, data_dir)], folder)
    return demand.weekly_table(spark, folder).read()


def stream_product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rolling 30-day product ranking as the latest sale date advances."""
    folder = new_run_folder(spark, "stream_velocity")
    backfill(demand.keep_product_velocity, [tables.sales(spark, data_dir)], folder)
    return demand.ranking_table(spark, folder).read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract spike and drop alerts as sales arrive, and return the active alerts."""
    folder = new_run_folder(spark, "stream_alerts")
    backfill(alerts.keep_anomaly_alerts, [tables.sales(spark, data_dir)], folder)
    return alerts.standing_alerts(spark, folder).read()


def stream_corrected_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each store's KPIs from out-of-order corrections and voids."""
    folder = new_run_folder(spark, "stream_figures")
    job = partial(store_figures.keep_store_figures, tables.sales(spark, data_dir))
    backfill(job, [tables.corrections(spark, data_dir)], folder)
    return store_figures.store_figures(spark, folder).read()


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sales and forecast streams, and flag days with large forecast errors."""
    folder = new_run_folder(spark, "stream_monitor")
    input_dfs = [
        tables.sales(spark, data_dir),
        tables.planner_forecasts(spark, data_dir),
    ]
    backfill(forecasts.keep_forecast_monitor, input_dfs, folder)
    return forecasts.monitor_table(spark, folder).read()


def stream_reorder_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' reorder recommendation as forecast rows arrive."""
    folder = new_run_folder(spark, "stream_advice")
    backfill(
        forecasts.keep_reorder_advice,
        [tables.planner_forecasts(spark, data_dir)],
        folder,
    )
    return forecasts.advice_table(spark, folder).read()
