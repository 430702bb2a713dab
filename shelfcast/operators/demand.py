"""Daily and weekly demand aggregates, on which all other analyses are built.

A *series* is one store and product pair. Its sales are aggregated at two daily grains:

* *daily rows* keep each product label variant separate, and include days with null units;
* *series days* have one row per date with non-null units, regardless of labels.

Both use map-side partial aggregation, so a series with many duplicate rows is reduced before
the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from shelfcast.functions.exact import coalesce_zero
from shelfcast.functions.windows import series_window
from shelfcast.operators import view_sql
from shelfcast.schemas import DAILY_KEY, LABEL_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.settings import VELOCITY_DAYS


def first_sale_date(sales: DataFrame) -> Column:
    """Return the earliest sale date as a scalar subquery."""
    return sales.agg(F.min("sale_date")).scalar()


def last_sale_date(sales: DataFrame) -> Column:
    """Return the latest sale date as a scalar subquery. Every report uses it as the as-of date."""
    return sales.agg(F.max("sale_date")).scalar()


def recent_sales(sales: DataFrame, lookback_days: int = VELOCITY_DAYS) -> DataFrame:
    """Return rows dated on or after the latest sale date minus ``lookback_days``."""
    # Subtract inside the subquery: Spark only pushes the filter down to Parquet if the result is used directly.
    return sales.filter(
        col("sale_date")
        >= sales.agg(date_sub(F.max("sale_date"), lookback_days)).scalar()
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Aggregate sales to daily rows: units, revenue and 0/1 flags per date, series and label variant."""
    return sales.sparkSession.sql(view_sql.daily_demand("{sales}"), sales=sales)


def daily_measures() -> list[Column]:
    """Return the daily view's four aggregate expressions, for use with other grouping keys."""
    return [
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue_inr").alias("total_revenue"),
        bool_or("on_promotion").cast("int").alias("had_promotion"),
        bool_or("stockout_flag").cast("int").alias("had_stockout"),
    ]


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue per series, label variant and week, including partial weeks."""
    return sales.sparkSession.sql(view_sql.weekly_demand("{sales}"), sales=sales)


def series_dates(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per series and date. ``units`` is null if all of its input values are null."""
    return sales.groupBy(*SERIES_DAY_KEY).agg(
        F.sum("units_sold").alias("units"),
        bool_or(col("on_promotion").eqNullSafe(True)).alias("promoted"),
        bool_or(col("stockout_flag").eqNullSafe(True)).alias("stockout"),
        F.max("unit_price_inr").alias("price"),
    )


def series_days(sales: DataFrame) -> DataFrame:
    """Return series days: non-null ``units``, the maximum ``price``, and the ``promoted`` and ``stockout`` flags."""
    return series_dates(sales).filter(col("units").isNotNull())


def demand_profile(sales: DataFrame) -> DataFrame:
    """Profile the model input in one row: its date range and counts of rows, daily rows, stores, products and series."""
    series_stats_df = (
        sales.groupBy(*DAILY_KEY)
        .count()
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("count").alias("sales_rows"),
            count("*").alias("daily_rows"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )
    return series_stats_df.agg(
        coalesce_zero(F.sum("sales_rows")).alias("sales_rows"),
        coalesce_zero(F.sum("daily_rows")).alias("daily_rows"),
        count_distinct("store_id").alias("store_count"),
        count_distinct("product_id").alias("product_count"),
        count("*").alias("series_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def fill_gaps(
    observed_df: DataFrame,
    end: Column,
    start: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fill each series' missing dates from ``start`` (by default its first date) through ``end``.

    ``observed_df`` has one row per series and date, with ``carry`` columns and numeric measures. Added rows copy ``carry``,
    set measures to 0 and set ``is_observed`` to false. Each row is exploded over the gap after it, which avoids a join.
    """
    window = series_window()
    sale_date = col("sale_date")
    range_start = (
        sale_date
        if start is None
        else when(lag(sale_date).over(window).isNull(), start).otherwise(sale_date)
    )
    range_end = coalesce(date_sub(lead(sale_date).over(window), 1), end)
    is_observed = col("_date") == sale_date
    measures = [
        when(is_observed, col(field.name))
        .otherwise(lit(0).cast(field.dataType))
        .alias(field.name)
        for field in observed_df.schema
        if field.name not in (*SERIES_DAY_KEY, *carry)
    ]
    return (
        observed_df.withColumns({"_opens": range_start, "_closes": range_end})
        .withColumn("_date", explode(sequence("_opens", "_closes")))
        .select(
            col("_date").alias("sale_date"),
            *SERIES_KEY,
            *carry,
            *measures,
            is_observed.alias("is_observed")
        )
    )


def series_calendar(
    sales: DataFrame,
    products_df: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a row for every series and date in the range (by default the table's), labelled from ``products_df``."""
    if start is not None:
        sales = sales.filter(col("sale_date") >= start)
    if end is not None:
        sales = sales.filter(col("sale_date") <= end)
    # Join products to one row per series to limit skew. Labels then join on the series key, which gap filling also uses.
    labels_df = (
        sales.select(*SERIES_KEY)
        .distinct()
        .join(products_df.select("product_id", *LABEL_COLUMNS), "product_id", "left")
    )
    filled_df = fill_gaps(
        sales.groupBy(*SERIES_DAY_KEY)
        .agg(*daily_measures())
        .join(labels_df, list(SERIES_KEY), "left"),
        start=first_sale_date(sales) if start is None else lit(start),
        end=last_sale_date(sales) if end is None else lit(end),
        carry=LABEL_COLUMNS,
    )
    return filled_df.select(
        *DAILY_KEY,
        "total_units",
        "total_revenue",
        "had_promotion",
        "had_stockout",
        "is_observed"
    )
