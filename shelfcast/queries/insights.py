"""Demand driver queries: seasonality, prices, promotions, stockouts and series similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.models import (
    clusters,
    discounts,
    embeddings,
    factors,
    neighbours,
    shortages,
)
from shelfcast.operators import pricing, seasonality, stockouts
from shelfcast.operators.demand import first_sale_date, series_days
from shelfcast.sources import tables
from shelfcast.workspace import materialize, new_run_folder


def _load_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_days(tables.sales(spark, data_dir))


def seasonal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trend, yearly, weekend and festive factors to each sales day, and adjust its units for them."""
    sales_df = tables.sales(spark, data_dir)
    return seasonality.add_seasonal_factors(
        series_days(sales_df), first_sale_date(sales_df)
    )


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate day-of-week and monthly seasonal indices for each product."""
    return seasonality.compute_seasonal_indices(_load_series_days(spark, data_dir))


def festive_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's festive-season demand uplift over the preceding four weeks."""
    return seasonality.festive_uplift(
        _load_series_days(spark, data_dir), tables.products(spark, data_dir)
    )


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to identify growing and declining demand."""
    return seasonality.compute_demand_trend(_load_series_days(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly demand year over year on a like-for-like basis."""
    return seasonality.year_over_year(_load_series_days(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's promotion uplift relative to nearby baseline days."""
    return pricing.promotion_uplift(_load_series_days(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity, controlling for store size and the promotion flag."""
    return pricing.price_elasticity(tables.sales(spark, data_dir))


def promotion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend promotion products, dates and discount levels for each store over the next 14 days."""
    return discounts.promotion_plan(
        tables.sales(spark, data_dir), tables.products(spark, data_dir)
    )


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units and revenue lost on every stockout day."""
    return stockouts.stockout_lost_sales(tables.sales(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stockout days into episodes, with their durations and the gaps between them."""
    return stockouts.stockout_episodes(tables.sales(spark, data_dir))


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a stockout probability model and score the last 28 days."""
    return shortages.stockout_risk(tables.sales(spark, data_dir))


def demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into a store effect, product base demand and a date effect."""
    return factors.demand_factors(_load_series_days(spark, data_dir))


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign series to four clusters by day-of-week profile, and save the centroids."""
    assignments_df, centroids_df = clusters.series_clusters(
        _load_series_days(spark, data_dir)
    )
    tables.save(centroids_df, new_run_folder(spark, "cluster_centres"))
    return assignments_df


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours by weekly demand pattern."""
    return neighbours.similar_products(
        neighbours.weekly_patterns(tables.sales(spark, data_dir))
    )


def store_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save store and product embeddings with 20% of series held out, then score the series."""
    levels_df = materialize(
        embeddings.with_test_flag(
            embeddings.series_levels(_load_series_days(spark, data_dir))
        )
    )
    model = embeddings.learn_embeddings(levels_df.filter(~col("is_test")))
    folder = new_run_folder(spark, "embeddings")
    tables.save(model.stores, f"{folder}/stores")
    tables.save(model.products, f"{folder}/products")
    return model.estimate(levels_df)
