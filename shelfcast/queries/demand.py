"""Queries for daily and weekly demand, product velocity and demand anomalies."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import anomalies, demand, velocity, view_sql
from shelfcast.sources import tables
from shelfcast.sources.catalog import publish_temp_view


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish units, revenue and flags per date, store and product as ``vw_daily_demand``."""
    return publish_temp_view(
        demand.daily_demand(tables.sales(spark, data_dir)), view_sql.DAILY_VIEW
    )


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish units and revenue per store, product and week as ``vw_weekly_demand``."""
    return publish_temp_view(
        demand.weekly_demand(tables.sales(spark, data_dir)), view_sql.WEEKLY_VIEW
    )


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish products ranked by units sold in the last 30 days as ``vw_product_velocity_30d``."""
    return publish_temp_view(
        velocity.product_velocity(tables.sales(spark, data_dir)), view_sql.VELOCITY_VIEW
    )


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spikes and drops in the daily demand view as ``vw_demand_anomalies``."""
    return publish_temp_view(
        anomalies.demand_anomalies(daily_demand(spark, data_dir)), view_sql.ANOMALY_VIEW
    )


def demand_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four views and query each for its row count and total units."""
    for publish_view in weekly_demand, product_velocity, demand_anomalies:
        publish_view(spark, data_dir)
    units_column_by_view = {
        view_sql.DAILY_VIEW: "total_units",
        view_sql.WEEKLY_VIEW: "weekly_units",
        view_sql.VELOCITY_VIEW: "units_last_30d",
        view_sql.ANOMALY_VIEW: "total_units",
    }
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view}' AS view_name, count(*) AS row_count, sum({column}) AS units FROM {view}"
            for view, column in units_column_by_view.items()
        )
    )


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dated at most 30 days before the latest sale date."""
    return demand.recent_sales(tables.sales(spark, data_dir))


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the model input: rows, stores, products, series and dates."""
    return demand.demand_profile(tables.sales(spark, data_dir))


def series_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill every series over the table's full date range, flagging the missing days."""
    return demand.series_calendar(
        tables.sales(spark, data_dir), tables.products(spark, data_dir)
    )


def velocity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-day product ranking for every Sunday."""
    return velocity.velocity_history(tables.sales(spark, data_dir))


def store_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's three fastest- and three slowest-moving products over the last 30 days."""
    return velocity.store_movers(tables.sales(spark, data_dir))


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products by revenue share (ABC) and weekly demand variability (XYZ)."""
    return velocity.abc_xyz_classes(tables.sales(spark, data_dir))


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily row with the mean of the previous 14 rows and its anomaly type, if any."""
    return anomalies.trailing_average(
        demand.daily_demand(tables.sales(spark, data_dir))
    )


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each spike or drop with its likely cause: stockout, promotion, store-wide event or festive season."""
    return anomalies.anomaly_causes(demand.series_days(tables.sales(spark, data_dir)))


def anomaly_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days more than three standard deviations from their trailing mean."""
    return anomalies.anomaly_zscores(demand.series_days(tables.sales(spark, data_dir)))
