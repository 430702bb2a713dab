"""Dashboard queries: filter options, KPIs, charts and rollups."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, replenishment, reports, summaries
from shelfcast.operators.demand import series_days
from shelfcast.plans.dashboard import refresh_dashboard
from shelfcast.sources import tables
from shelfcast.sources.result_csv import ForecastResults
from shelfcast.workspace import new_run_folder


def _build_planner_results(spark: SparkSession, data_dir: str) -> ForecastResults:
    """Build ``ForecastResults`` from the planner forecasts."""
    forecasts_df = tables.planner_forecasts(spark, data_dir)
    return ForecastResults(
        forecast=replenishment.get_latest_issue(forecasts_df),
        metrics=accuracy.forecast_accuracy(
            accuracy.forecast_pairs(tables.sales(spark, data_dir), forecasts_df)
        ),
        recommendations=replenishment.get_latest_plans(
            replenishment.build_reorder_recommendations(forecasts_df)
        ),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard datasets, and return the KPIs with their labels."""
    folder = new_run_folder(spark, "dashboard")
    return refresh_dashboard(
        tables.sales(spark, data_dir), _build_planner_results(spark, data_dir), folder
    )["headline"]


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs without saving them."""
    totals_df = reports.sales_totals(tables.sales(spark, data_dir))
    return reports.sales_kpis(
        totals_df, _build_planner_results(spark, data_dir).metrics
    )


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs formatted for display on the dashboard."""
    labelled_df = reports.kpi_labels(sales_kpis(spark, data_dir))
    return labelled_df.select(
        "revenue_label", "units_label", "error_label", "stockout_label"
    )


def store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stores in display order for the store filter."""
    return reports.store_list(tables.sales(spark, data_dir))


def store_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's products and their names in display order for the dashboard filters."""
    return reports.store_products(tables.sales(spark, data_dir))


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales and forecast rows for the dashboard's default series."""
    sales_df = tables.sales(spark, data_dir)
    return reports.series_slice(
        sales_df,
        tables.planner_forecasts(spark, data_dir),
        *reports.opening_choice(sales_df)
    )


def recent_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' units sold on its last 60 observed dates."""
    return reports.recent_actuals(tables.sales(spark, data_dir))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each series' last 60 dates of actuals with its latest forecast for the chart."""
    latest_forecast_df = replenishment.get_latest_issue(
        tables.planner_forecasts(spark, data_dir)
    )
    return reports.actual_vs_forecast(tables.sales(spark, data_dir), latest_forecast_df)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and its share of the total."""
    return reports.category_revenue(
        reports.sales_totals(tables.sales(spark, data_dir), "category")
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly sales rollups at chain, region and store level, with and without a category breakdown."""
    return tables.save(
        reports.sales_rollup(tables.sales(spark, data_dir)),
        new_run_folder(spark, "sales_rollup"),
    )


def approx_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sketches per category and month, and estimate distinct active stores, products and series from them."""
    sketches_df = summaries.activity_sketches(tables.sales(spark, data_dir))
    return summaries.build_activity_profile(
        tables.save(sketches_df, new_run_folder(spark, "activity_sketches"))
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of store-level daily demand for each product."""
    return summaries.compute_demand_quantiles(
        series_days(tables.sales(spark, data_dir))
    )


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 1% of each month's units."""
    return summaries.find_top_sellers(tables.sales(spark, data_dir))
