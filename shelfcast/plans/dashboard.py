"""Precompute dashboard datasets so that the dashboard never scans the sales table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators import reports
from shelfcast.operators.accuracy import accuracy_ranking
from shelfcast.operators.replenishment import rank_by_reorder_quantity
from shelfcast.schemas import LABEL_COLUMNS, SERIES_KEY
from shelfcast.sources.result_csv import ForecastResults, read_results
from shelfcast.sources.tables import save
from shelfcast.workspace import materialize, run_concurrently


def refresh_dashboard(
    sales: DataFrame, results: ForecastResults, folder: str
) -> dict[str, DataFrame]:
    """Overwrite every dataset under ``folder`` and return the saved DataFrames by name."""
    spark = sales.sparkSession
    # Most datasets do not need dates, so they share a single scan of the sales table.
    totals, metrics = run_concurrently(
        spark,
        lambda: materialize(reports.sales_totals(sales, *SERIES_KEY, *LABEL_COLUMNS)),
        lambda: materialize(results.metrics),
    )
    dataset_builders: dict[str, Callable[[], DataFrame]] = {
        "headline": lambda: reports.kpi_labels(reports.sales_kpis(totals, metrics)),
        "stores": lambda: reports.store_list(totals),
        "store_products": lambda: reports.store_products(totals),
        "actual_vs_forecast": lambda: reports.actual_vs_forecast(
            sales, results.forecast
        ),
        "recommendations": lambda: rank_by_reorder_quantity(results.recommendations),
        "category_revenue": lambda: reports.category_revenue(totals),
        "accuracy": lambda: accuracy_ranking(metrics),
    }
    write_tasks = (
        lambda name=name: save(dataset_builders[name](), f"{folder}/{name}")
        for name in dataset_builders
    )
    return dict(zip(dataset_builders, run_concurrently(spark, *write_tasks)))


def build_forecast_chart(sales: DataFrame, results_folder: str) -> DataFrame:
    """Combine each series' recent actuals with its forecast from a published run, without training a model."""
    return reports.actual_vs_forecast(
        sales, read_results(sales.sparkSession, results_folder).forecast
    )


def build_series_chart(
    sales: DataFrame, results_folder: str, store_id: str, product_id: str
) -> DataFrame:
    """Return the chart data for one series. The filter is pushed down to both scans."""
    series_filter = (col("store_id") == store_id) & (col("product_id") == product_id)
    return build_forecast_chart(sales, results_folder).filter(series_filter)
