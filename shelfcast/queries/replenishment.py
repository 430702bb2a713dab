"""Planner forecast queries: publishing, accuracy, reorder recommendations and order evaluation."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, inventory, order_review, replenishment
from shelfcast.operators.demand import series_days
from shelfcast.plans import current_forecasts, exports
from shelfcast.schemas import (
    FORECAST_SCHEMA,
    METRICS_SCHEMA,
    PLAN_KEY,
    RECOMMENDATIONS_SCHEMA,
    SERIES_KEY,
)
from shelfcast.sources import tables
from shelfcast.sources.result_csv import read_csv, write_csv
from shelfcast.workspace import materialize, new_run_folder


def _load_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return replenishment.build_forecast_plans(tables.planner_forecasts(spark, data_dir))


def _load_sales_and_forecasts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.sales(spark, data_dir), tables.planner_forecasts(spark, data_dir)


def _compute_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.forecast_accuracy(
        accuracy.forecast_pairs(*_load_sales_and_forecasts(spark, data_dir))
    )


def _build_current_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    recommendations_df = replenishment.build_reorder_recommendations(
        tables.planner_forecasts(spark, data_dir)
    )
    return replenishment.get_latest_plans(recommendations_df).select(
        *RECOMMENDATIONS_SCHEMA.fieldNames()
    )


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's reorder quantity, peak day and action, and write them as CSV."""
    recommendations_df = replenishment.build_reorder_recommendations(
        tables.planner_forecasts(spark, data_dir)
    )
    recommendations_df = materialize(recommendations_df.drop("reorder_before"))
    write_csv(recommendations_df, new_run_folder(spark, "recommendations"))
    return recommendations_df


def lead_time_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's total forecast demand over the lead time and its reorder deadline."""
    return replenishment.with_reorder_point(_load_plans(spark, data_dir)).select(
        *PLAN_KEY, "lead_time_units", "reorder_before"
    )


def reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each plan's reorder quantity into lead-time demand and safety stock."""
    plans_df = replenishment.with_reorder_point(_load_plans(spark, data_dir))
    return plans_df.select(
        *PLAN_KEY, "lead_time_units", "safety_stock", "recommended_reorder_qty"
    )


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plan's peak demand day, breaking ties by earliest date."""
    plans_df = replenishment.with_peak_demand(_load_plans(spark, data_dir))
    return plans_df.select(*PLAN_KEY, "peak_demand_date", "peak_demand_units")


def reorder_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by current reorder quantity in descending order."""
    orders_df = replenishment.compute_current_orders(
        tables.planner_forecasts(spark, data_dir)
    )
    return replenishment.rank_by_reorder_quantity(
        orders_df.select(*SERIES_KEY, "issue_date", "recommended_reorder_qty")
    )


def recommendation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first eight current recommendations, ordered by store and product."""
    return replenishment.preview_recommendations(
        _build_current_recommendations(spark, data_dir)
    )


def regional_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current store orders by region and product, and export one purchase order per region."""
    orders_df = replenishment.compute_current_orders(
        tables.planner_forecasts(spark, data_dir)
    )
    order_lines_df = replenishment.regional_purchase_plan(
        orders_df, tables.stores(spark, data_dir), tables.products(spark, data_dir)
    )
    return exports.export_purchase_orders(
        order_lines_df, new_run_folder(spark, "purchase_orders")
    )


def reorder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each historical order with actual demand during its lead time."""
    return order_review.reorder_coverage(*_load_sales_and_forecasts(spark, data_dir))


def reorder_policy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare twenty combinations of lead and safety days by order quantity and demand coverage."""
    return order_review.reorder_policy_grid(*_load_sales_and_forecasts(spark, data_dir))


def error_based_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' safety stock from historical lead-time errors, alongside the fixed-rule value."""
    return order_review.error_based_safety_stock(
        *_load_sales_and_forecasts(spark, data_dir)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate planner forecasts against actual sales per series, ranking the most accurate first."""
    return accuracy.accuracy_ranking(_compute_accuracy_metrics(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planner forecast error and bias by horizon and category."""
    pairs_df = accuracy.forecast_pairs(*_load_sales_and_forecasts(spark, data_dir))
    return accuracy.forecast_error_by_horizon(
        pairs_df, tables.products(spark, data_dir)
    )


def forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' latest forecast as CSV, and read it back with the schema the dashboard uses."""
    folder = new_run_folder(spark, "forecast")
    write_csv(
        replenishment.get_latest_issue(tables.planner_forecasts(spark, data_dir)).to(
            FORECAST_SCHEMA
        ),
        folder,
    )
    return read_csv(spark, folder, FORECAST_SCHEMA)


def results_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' current recommendation as CSV, and read it back."""
    folder = new_run_folder(spark, "recommendations")
    write_csv(_build_current_recommendations(spark, data_dir), folder)
    return read_csv(spark, folder, RECOMMENDATIONS_SCHEMA)


def results_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write planner accuracy metrics as CSV, and read them back with the declared schema."""
    folder = new_run_folder(spark, "metrics")
    write_csv(_compute_accuracy_metrics(spark, data_dir).to(METRICS_SCHEMA), folder)
    return read_csv(spark, folder, METRICS_SCHEMA)


def current_forecast_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all issued forecasts in batches into one table of current forecasts and their previous values."""
    table = current_forecasts.get_issue_table(
        spark, new_run_folder(spark, "current_forecasts")
    )
    current_forecasts.merge_backlog(table, tables.planner_forecasts(spark, data_dir))
    return current_forecasts.current_forecasts(table)


def inventory_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the reorder policy on all history, net of stock and open orders, and report inventory and lost sales."""
    return inventory.inventory_replay(series_days(tables.sales(spark, data_dir)))
