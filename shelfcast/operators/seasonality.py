"""Demand seasonality: weekday and monthly indices, festive uplift, year-over-year growth and trend."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    datediff,
    dayofyear,
    explode,
    least,
    lit,
    month,
    sin,
    struct,
    unix_date,
    weekday,
    when,
    year,
)

from shelfcast.functions.calendar import (
    FESTIVE_SEASONS,
    Season,
    festive_factor,
    is_weekend,
    month_start,
)
from shelfcast.functions.exact import safe_divide, ratio, sum_of_means
from shelfcast.functions.windows import series_window
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, UNITS_TOTAL_TYPE

# Seasonality assumptions: the weekend demand multiplier, and the day of year on which the yearly
# sine wave crosses its mean going upwards.
WEEKEND_FACTOR = 1.25
YEARLY_CYCLE_START_DAY = 260

FESTIVE_BASE_DAYS = 28
LONGEST_SEASON_DAYS = max(season.max_days for season in FESTIVE_SEASONS)
# 52 weeks, so that year-over-year comparisons fall on the same weekday.
RETAIL_YEAR_DAYS = 364


def add_seasonal_factors(
    series_days: DataFrame,
    origin_date: Column,
    amplitude: float = 0.25,
    daily_growth: float = 0.00015,
) -> DataFrame:
    """Add the assumed trend and seasonal factors, and divide units by their product to get ``adjusted_units``.

    The trend factor is 1 on ``origin_date``.
    """
    sale_date = col("sale_date")
    factors = {
        "trend": 1 + daily_growth * datediff(sale_date, origin_date),
        "yearly": 1
        + amplitude
        * sin(math.tau * (dayofyear(sale_date) - YEARLY_CYCLE_START_DAY) / 365),
        "weekend": when(is_weekend(sale_date), WEEKEND_FACTOR).otherwise(1.0),
        "festive": festive_factor(sale_date),
    }
    return (
        series_days.select(*SERIES_DAY_KEY, "units")
        .withColumns(factors)
        .withColumn("factor", math.prod(map(col, factors)))
        .withColumn("adjusted_units", ratio(col("units"), col("factor")))
    )


def compute_seasonal_indices(series_days: DataFrame) -> DataFrame:
    """Compute each product's weekday and monthly seasonal indices, relative to the mean demand of its series.

    Normalizing by each series' mean prevents a large store's opening dates from biasing the indices.
    """
    slot_by_cycle = create_map(
        lit("weekday"), weekday("sale_date"), lit("month"), month("sale_date")
    )
    cycle_window = Window.partitionBy(*SERIES_KEY, "cycle")
    return (
        series_days.select(
            *SERIES_KEY, "units", explode(slot_by_cycle).alias("cycle", "slot")
        )
        .groupBy(*SERIES_KEY, "cycle", "slot")
        .agg(count("*").alias("days"), F.sum("units").alias("units"))
        .withColumn(
            "level",
            ratio(F.sum("units").over(cycle_window), F.sum("days").over(cycle_window)),
        )
        .filter(col("level") > 0)
        .groupBy("product_id", "cycle", "slot")
        .agg(
            F.sum("days").alias("days"),
            ratio(F.sum("units"), F.sum(col("days") * col("level"))).alias(
                "seasonal_index"
            ),
        )
    )


def festive_uplift(series_days: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each category's daily demand in each festive season with the preceding four weeks.

    Only series with sales in both periods are included, so openings and closures are not mistaken for uplift.
    """
    sale_date = col("sale_date")

    def classify_period(season: Season) -> Column:
        is_baseline = datediff(season.start(sale_date), sale_date).between(
            1, FESTIVE_BASE_DAYS
        )
        period = struct(lit(season.name).alias("season"), is_baseline.alias("is_base"))
        return when(is_baseline | season.holds(sale_date), period)

    season_units = when(~col("is_base"), col("units"))
    baseline_units = when(col("is_base"), col("units"))
    series_totals = (
        series_days.withColumn(
            "period", coalesce(*map(classify_period, FESTIVE_SEASONS))
        )
        .filter(col("period").isNotNull())
        .select(*SERIES_KEY, year(sale_date).alias("year"), "period.*", "units")
        .groupBy(*SERIES_KEY, "year", "season")
        .agg(
            F.sum(season_units).alias("season_units"),
            count(season_units).alias("season_days"),
            F.sum(baseline_units).alias("base_units"),
            count(baseline_units).alias("base_days"),
        )
        .filter(least("season_days", "base_days") > 0)
    )
    return (
        series_totals.join(products, "product_id", "left")
        .groupBy("year", "season", "category")
        .agg(
            count("*").alias("series_count"),
            sum_of_means(
                col("season_units"), col("season_days"), LONGEST_SEASON_DAYS
            ).alias("season_daily_units"),
            sum_of_means(col("base_units"), col("base_days"), FESTIVE_BASE_DAYS).alias(
                "base_daily_units"
            ),
        )
        .withColumn(
            "lift", safe_divide(col("season_daily_units"), col("base_daily_units"))
        )
    )


def compute_demand_trend(series_days: DataFrame) -> DataFrame:
    """Compute the least-squares slope of units against date for each series, using exact sums."""
    x = unix_date("sale_date").cast("long")
    y = col("units")
    sums = series_days.groupBy(*SERIES_KEY).agg(
        count("*").alias("days"),
        F.sum(x).cast("decimal(19,0)").alias("x"),
        F.sum(x * x).cast("decimal(19,0)").alias("xx"),
        F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"),
    )
    n = col("days")
    mean = ratio(col("y"), n)
    slope = ratio(
        n * col("xy") - col("x") * col("y"), n * col("xx") - col("x") * col("x")
    )
    return sums.filter(n >= 2).select(
        *SERIES_KEY,
        "days",
        mean.alias("mean_units"),
        slope.alias("slope_per_day"),
        safe_divide(slope, mean).alias("daily_growth"),
    )


def year_over_year(series_days: DataFrame) -> DataFrame:
    """Compare each store's monthly units with the prior year, using only products and days present in both years."""
    prior_year_window = series_window([unix_date("sale_date")]).rangeBetween(
        -RETAIL_YEAR_DAYS, -RETAIL_YEAR_DAYS
    )
    return (
        series_days.withColumn("prior_units", F.max("units").over(prior_year_window))
        .filter(col("prior_units").isNotNull())
        .groupBy("store_id", month_start("sale_date").alias("month_start"))
        .agg(
            count("*").alias("pairs"),
            count_distinct("product_id").alias("product_count"),
            F.sum("units").cast(UNITS_TOTAL_TYPE).alias("units"),
            F.sum("prior_units").cast(UNITS_TOTAL_TYPE).alias("prior_units"),
        )
        .withColumn("growth_ratio", safe_divide(col("units"), col("prior_units")))
    )
