"""Reorder quantities and deadlines derived from a forecast.

A *plan* is one series' forecast rows in date order; if the forecast has an ``issue_date``, each
issue is a separate plan. Rows are deduplicated. Rows with null units count towards the lead time
but are excluded from sums and means. Stock on hand is not taken into account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    col,
    collect_set,
    concat,
    count,
    desc,
    element_at,
    lit,
    rank,
    size,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.types import DecimalType

from shelfcast.functions.exact import coalesce_zero, ratio, rounded_mean
from shelfcast.operators.ordering import top_n_per_group, with_row_number
from shelfcast.schemas import LABEL_COLUMNS, PLAN_KEY, SERIES_KEY
from shelfcast.settings import ReorderPolicy

_PLAN_UNITS_TYPE = DecimalType(24, 4)


def get_plan_key(df: DataFrame) -> list[str]:
    return [name for name in PLAN_KEY if name in df.columns]


def _sum_units(steps: Column) -> Column:
    zero = lit(0).cast(_PLAN_UNITS_TYPE)
    return aggregate(
        steps["units"],
        zero,
        lambda acc, x: (acc + coalesce_zero(x)).cast(_PLAN_UNITS_TYPE),
    )


def group_forecast_into_plans(
    forecast: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a forecast to one row per plan, dropping plans whose units are all null.

    ``steps`` is a date-sorted array of structs with ``forecast_date``, ``units`` and the columns in ``carry``.
    Duplicates are dropped before the shuffle, so the array is no longer than the plan's horizon.
    """
    step = struct("forecast_date", col("forecast_units").alias("units"), *carry)
    return (
        forecast.groupBy(*get_plan_key(forecast))
        .agg(
            sort_array(collect_set(step)).alias("steps"),
            F.max("forecast_units").alias("peak_units"),
        )
        .filter(col("peak_units").isNotNull())
    )


def with_plan_totals(plans: DataFrame) -> DataFrame:
    """Add ``known_steps`` and ``total_units``, the count and sum of each plan's non-null units."""
    steps = col("steps")
    return plans.withColumns(
        {
            "total_units": _sum_units(steps),
            "known_steps": size(array_compact(steps["units"])),
        }
    )


def build_forecast_plans(forecast: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Group a forecast into plans and add the totals that the reorder calculations require."""
    return with_plan_totals(group_forecast_into_plans(forecast, carry))


def get_latest_plans(plans: DataFrame) -> DataFrame:
    """Return the most recently issued plan for each series."""
    return top_n_per_group(plans, SERIES_KEY, [desc("issue_date")], 1).drop("position")


def get_latest_issue(forecast: DataFrame) -> DataFrame:
    """Return the distinct rows of each series' latest issue, even if all their units are null."""
    issue_rank = rank().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("issue_date"))
    )
    return (
        forecast.distinct()
        .withColumn("age", issue_rank)
        .filter(col("age") == 1)
        .drop("age")
    )


def with_lead_time_demand(plans: DataFrame, lead_days: Column) -> DataFrame:
    """Add the demand over a plan's first ``lead_days`` steps and their end date (null if the plan is shorter)."""
    return plans.withColumns(
        {
            "lead_time_units": _sum_units(F.slice("steps", lit(1), lead_days)),
            "reorder_before": try_element_at("steps", lead_days)["forecast_date"],
        }
    )


def reorder_quantity(safety_days: Column) -> Column:
    """Return lead-time demand plus ``safety_days`` times the plan's mean daily demand, rounded half to even."""
    n_steps = col("known_steps")
    return rounded_mean(
        col("lead_time_units") * n_steps + col("total_units") * safety_days, n_steps, 0
    ).cast("long")


def with_reorder_point(
    plans: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Add ``lead_time_units``, ``reorder_before``, ``safety_stock`` and ``recommended_reorder_qty``."""
    return with_lead_time_demand(plans, lit(policy.lead_days)).withColumns(
        {
            "safety_stock": ratio(
                col("total_units") * policy.safety_days, col("known_steps")
            ),
            "recommended_reorder_qty": reorder_quantity(lit(policy.safety_days)),
        }
    )


def with_peak_demand(plans: DataFrame) -> DataFrame:
    """Add the plan's highest forecast and the earliest date on which it occurs."""
    peak_step = array_position("steps.units", col("peak_units")).cast("int")
    return plans.withColumns(
        {
            "peak_demand_date": element_at("steps", peak_step)["forecast_date"],
            "peak_demand_units": col("peak_units").cast("double"),
        }
    )


def build_reorder_recommendations(
    forecast: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Return each plan's reorder quantity, deadline, peak demand and ``action`` message.

    The deadline and message are null for plans shorter than the lead time.
    """
    plans = with_peak_demand(
        with_reorder_point(build_forecast_plans(forecast, LABEL_COLUMNS), policy)
    )
    action = concat(
        lit("Reorder ~"),
        col("recommended_reorder_qty").cast("string"),
        lit(" units before "),
        col("reorder_before").cast("string"),
        lit(" to cover lead time + safety stock."),
    )
    return plans.select(
        *get_plan_key(forecast),
        *(col("steps")[0][label].alias(label) for label in LABEL_COLUMNS),
        rounded_mean(col("total_units"), col("known_steps"), 1)
        .cast("double")
        .alias("avg_forecast_daily_units"),
        "recommended_reorder_qty",
        "peak_demand_date",
        "peak_demand_units",
        "reorder_before",
        action.alias("action"),
    )


def compute_plan_orders(
    plans: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Return each issued plan's row count, reorder quantity and deadline."""
    return with_reorder_point(plans, policy).select(
        *SERIES_KEY,
        "issue_date",
        size("steps").alias("plan_rows"),
        "recommended_reorder_qty",
        "reorder_before",
    )


def compute_current_orders(
    forecast: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Compute each series' order from its most recently issued plan."""
    return compute_plan_orders(
        with_plan_totals(get_latest_plans(group_forecast_into_plans(forecast))), policy
    )


def rank_by_reorder_quantity(orders: DataFrame) -> DataFrame:
    """Add ``position``, ranking by ``recommended_reorder_qty`` descending and breaking ties by series key."""
    return with_row_number(orders, [desc("recommended_reorder_qty"), *SERIES_KEY])


def preview_recommendations(recommendations: DataFrame, n: int = 8) -> DataFrame:
    """Return the first ``n`` recommendations by series key as a preview of a run."""
    return recommendations.orderBy(*SERIES_KEY).limit(n)


def regional_purchase_plan(
    orders: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate positive store orders by region and product, and value them at list price."""
    quantity = col("recommended_reorder_qty")
    order_lines = (
        orders.filter(quantity > 0)
        .join(stores, "store_id", "left")
        .groupBy("region", "product_id")
        .agg(
            count("*").alias("store_count"),
            F.sum(quantity).alias("total_quantity"),
            F.min("reorder_before").alias("order_before"),
        )
    )
    order_value = (col("total_quantity") * col("list_price_inr")).cast(
        DecimalType(30, 2)
    )
    return order_lines.join(products, "product_id", "left").select(
        *order_lines.columns, order_value.alias("value_inr")
    )
