"""Aggregate summaries of sales: approximate distinct counts, quantiles and top sellers."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from shelfcast.functions.calendar import month_start
from shelfcast.functions.levels import grouping_sets, level_name
from shelfcast.schemas import SERIES_KEY, UNITS_TOTAL_TYPE

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_BITS = 14
SKETCH_COUNT_COLUMNS = {
    "store_sketch": "store_count",
    "product_sketch": "product_count",
    "series_sketch": "series_count",
}
PROFILE_LEVELS = {
    "category_month": ("category", "month_start"),
    "category": ("category",),
    "month": ("month_start",),
    "all": (),
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def activity_sketches(sales: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the stores, products and series with sales, per category and month."""
    return (
        sales.filter(col("units_sold") > 0)
        .groupBy("category", month_start("sale_date").alias("month_start"))
        .agg(
            count("*").alias("sales_rows"),
            hll_sketch_agg(xxhash64("store_id"), SKETCH_BITS).alias("store_sketch"),
            hll_sketch_agg(xxhash64("product_id"), SKETCH_BITS).alias("product_sketch"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), SKETCH_BITS).alias("series_sketch"),
        )
    )


def build_activity_profile(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct counts per category and month and at every rollup level."""
    dimensions = ["category", "month_start"]
    return (
        sketches.groupingSets(grouping_sets(PROFILE_LEVELS), *dimensions)
        .agg(
            level_name(PROFILE_LEVELS, dimensions).alias("level"),
            F.sum("sales_rows").alias("sales_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(sketch_col)).alias(count_col)
                for sketch_col, count_col in SKETCH_COUNT_COLUMNS.items()
            ),
        )
        .select("level", *dimensions, "sales_rows", *SKETCH_COUNT_COLUMNS.values())
    )


def compute_demand_quantiles(
    daily_sales: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate each product's quantiles of daily units per store, within a relative error of ``rank_error`` in rank."""
    units = col("units").cast("double")
    product_stats = daily_sales.groupBy("product_id").agg(
        count("*").alias("days"),
        percentile_approx(units, list(QUANTILES.values()), round(1 / rank_error)).alias(
            "quantiles"
        ),
        F.max(units).alias("max_units"),
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return product_stats.select("product_id", "days", *quantile_cols, "max_units")


def find_top_sellers(
    sales: DataFrame, min_share: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of a month's positive units.

    Sums per product and month are partially aggregated map-side, just as a sketch would be, so no
    sketch is needed and ``estimated_units`` is exact.
    """
    product_totals = (
        sales.filter(col("units_sold") > 0)
        .groupBy(month_start("sale_date").alias("month_start"), "product_id")
        .agg(F.sum("units_sold").alias("units"))
    )
    monthly_totals = product_totals.groupBy("month_start").agg(
        F.sum("units").cast(UNITS_TOTAL_TYPE).alias("month_units")
    )
    return (
        # Safe to broadcast: there is only one row per calendar month.
        product_totals.join(broadcast(monthly_totals), "month_start")
        .filter(col("units") >= col("month_units") * min_share)
        .select(
            "month_start",
            "product_id",
            col("units").cast("double").alias("estimated_units"),
            "month_units",
        )
    )
