"""Promotion uplift and price elasticity of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    log,
    unix_date,
    var_pop,
    weekday,
    when,
)

from shelfcast.functions.exact import safe_divide, ratio, sum_of_means
from shelfcast.schemas import SERIES_KEY, UNITS_TOTAL_TYPE

# The baseline for a promoted day uses the same weekday up to this many weeks before and after it.
BASELINE_WEEKS = 4


def promotion_uplift(series_days: DataFrame) -> DataFrame:
    """Compare each product's units on promoted days with nearby non-promoted days, excluding stockouts."""
    window = (
        Window.partitionBy(*SERIES_KEY, weekday("sale_date"))
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, 7 * BASELINE_WEEKS)
    )
    return (
        series_days.filter(~col("stockout"))
        .withColumn("ordinary", when(~col("promoted"), col("units")))
        .withColumns(
            {
                "nearby_units": F.sum("ordinary").over(window),
                "nearby_days": count("ordinary").over(window),
            }
        )
        .filter(col("promoted") & (col("nearby_days") > 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("promoted_days"),
            F.sum("units").cast(UNITS_TOTAL_TYPE).alias("promoted_units"),
            sum_of_means(
                col("nearby_units"), col("nearby_days"), 2 * BASELINE_WEEKS
            ).alias("baseline_units"),
        )
        .withColumn("lift", safe_divide(col("promoted_units"), col("baseline_units")))
    )


def price_moments(sales: DataFrame) -> DataFrame:
    """Compute moments of log price and log units per series and promotion flag, from positive in-stock sales.

    ``price_spread`` is the centred sum of squares of log price, or null if the price is constant.
    ``co_spread`` is the centred sum of cross-products, or exactly 0 if either price or units is constant.
    """
    price = col("unit_price_inr")
    units = col("units_sold")
    is_valid = (
        (units > 0)
        & (price > 0)
        & col("on_promotion").isNotNull()
        & ~col("stockout_flag").eqNullSafe(True)
    )
    price_varies = F.min(price) < F.max(price)
    units_vary = F.min(units) < F.max(units)
    row_count = count("*")
    return (
        sales.filter(is_valid)
        .withColumns({"x": log(price), "y": log(units)})
        .groupBy(*SERIES_KEY, "on_promotion")
        .agg(
            row_count.alias("observations"),
            avg("x").alias("log_price"),
            avg("y").alias("log_units"),
            when(price_varies, row_count * var_pop("x")).alias("price_spread"),
            when(price_varies & units_vary, row_count * covar_pop("x", "y"))
            .otherwise(0.0)
            .alias("co_spread"),
        )
    )


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate each product's slope of log units on log price, controlling for store and promotion status."""
    return (
        price_moments(sales)
        .groupBy("product_id")
        .agg(
            F.sum("observations").alias("observations"),
            count_distinct("store_id").alias("store_count"),
            ratio(F.sum("co_spread"), F.sum("price_spread")).alias("elasticity"),
        )
    )
