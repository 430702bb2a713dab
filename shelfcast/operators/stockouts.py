"""Stockout analysis: episode durations and estimated lost sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    greatest,
    lag,
    last,
    lit,
    row_number,
    struct,
    when,
)

from shelfcast.functions.exact import ratio, to_summable_units
from shelfcast.functions.windows import (
    series_window,
    so_far,
    trailing_count,
    trailing_sum,
    whole,
)
from shelfcast.operators.demand import series_dates
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY


def with_lost_units(daily_sales: DataFrame, lookback_rows: int = 14) -> DataFrame:
    """Add ``expected_units`` (mean of the last ``lookback_rows`` in-stock days) and ``lost_units`` to stockout days."""
    units, (summable_units, scale) = col("_units"), to_summable_units(
        col("units"), daily_sales.schema["units"].dataType
    )
    stock_status_window = Window.partitionBy(*SERIES_KEY, "in_stock").orderBy(
        "sale_date"
    )
    baseline_demand = struct(
        (units + trailing_sum(units, stock_status_window, lookback_rows - 1)).alias(
            "total"
        ),
        (1 + trailing_count(units, stock_status_window, lookback_rows - 1)).alias(
            "days"
        ),
    )
    last_baseline = last("usual", ignorenulls=True).over(so_far(series_window()))
    total = col("usual.total")
    days = col("usual.days")
    return (
        daily_sales.withColumns(
            {
                "_units": summable_units,
                "in_stock": col("units").isNotNull() & ~col("stockout"),
            }
        )
        .withColumn("usual", when(col("in_stock"), baseline_demand))
        .withColumn("usual", when(col("stockout"), last_baseline))
        .select(
            *daily_sales.columns,
            ratio(ratio(total, lit(scale)), days).alias("expected_units"),
            ratio(
                ratio(greatest(total - units * days, lit(0)), lit(scale)), days
            ).alias("lost_units"),
        )
    )


def stockout_lost_sales(sales: DataFrame, lookback_rows: int = 14) -> DataFrame:
    """Estimate lost units and revenue for each stockout day, using the forward-filled unit price."""
    last_price = last("price", ignorenulls=True).over(so_far(series_window()))
    return (
        with_lost_units(
            series_dates(sales).withColumn("unit_price_inr", last_price), lookback_rows
        )
        .filter(col("stockout") & col("units").isNotNull())
        .select(
            *SERIES_DAY_KEY, "units", "expected_units", "lost_units", "unit_price_inr"
        )
        .withColumn("lost_revenue", col("lost_units") * col("unit_price_inr"))
    )


def stockout_episodes(sales: DataFrame) -> DataFrame:
    """Group each series' consecutive stockout dates into episodes, with the days since the previous episode."""
    # Non-stockout rows collapse into one row per series, kept only to determine the series' last date.
    dates = sales.groupBy(
        *SERIES_KEY, when(col("stockout_flag"), col("sale_date")).alias("out_date")
    ).agg(F.max("sale_date").alias("last_date"))
    date_window = series_window(["out_date"])
    episodes = (
        dates.select(
            *SERIES_KEY,
            "out_date",
            F.max("last_date").over(whole(date_window)).alias("series_end"),
            # Gaps and islands: a date minus its row number is constant across consecutive dates.
            date_sub("out_date", row_number().over(date_window)).alias("episode"),
        )
        .filter(col("out_date").isNotNull())
        .groupBy(*SERIES_KEY, "series_end", "episode")
        .agg(F.min("out_date").alias("start_date"), F.max("out_date").alias("end_date"))
    )
    previous_end = lag("end_date").over(series_window(["start_date"]))
    return episodes.select(
        *SERIES_KEY,
        "start_date",
        "end_date",
        (datediff("end_date", "start_date") + 1).alias("days"),
        datediff("start_date", previous_end).alias("days_since_previous"),
        (col("end_date") == col("series_end")).alias("is_ongoing"),
    )
