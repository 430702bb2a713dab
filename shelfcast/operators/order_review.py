"""Backtests of past orders against actual lead-time demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.operators.accuracy import in_forecast_period
from shelfcast.operators.balance import join_facts
from shelfcast.operators.demand import last_sale_date, series_dates
from shelfcast.operators.replenishment import (
    build_forecast_plans,
    reorder_quantity,
    with_lead_time_demand,
)
from shelfcast.schemas import PLAN_KEY, SERIES_KEY, UNITS_TOTAL_TYPE
from shelfcast.settings import ReorderPolicy

# The z-score for a 95% service level (probability of no stockout).
SERVICE_FACTOR = 1.645


def lead_time_outcomes(
    sales: DataFrame, forecast: DataFrame, lead_days: Sequence[int]
) -> DataFrame:
    """Return one row per plan and lead time, with ``actual_units`` and ``had_stockout`` for that period.

    ``is_finished`` is true if the plan has a deadline on or before the last sale date. Sales within the
    forecast period are collected into one array per series before being joined to the plans.
    """
    sales_by_series = (
        series_dates(in_forecast_period(sales, forecast))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("sale_date", "units", "stockout")).alias("sold"))
    )
    plans = join_facts(
        build_forecast_plans(forecast), sales_by_series, SERIES_KEY, "left"
    )
    plans = with_lead_time_demand(
        plans.withColumn("lead_days", explode(lit(list(lead_days)))), col("lead_days")
    )
    first_date = col("steps")[0]["forecast_date"]
    deadline = col("reorder_before")
    lead_time_sales = F.filter(
        "sold", lambda day: day["sale_date"].between(first_date, deadline)
    )
    actual_units = aggregate(
        lead_time_sales["units"],
        lit(0).cast(UNITS_TOTAL_TYPE),
        lambda acc, x: (acc + coalesce_zero(x)).cast(UNITS_TOTAL_TYPE),
    )
    return plans.withColumns(
        {
            "actual_units": coalesce_zero(actual_units),
            "had_stockout": array_contains(
                lead_time_sales["stockout"], True
            ).eqNullSafe(True),
            "is_finished": (deadline <= last_sale_date(sales)).eqNullSafe(True),
        }
    ).drop("sold", "steps")


def _shortfall() -> Column:
    return greatest(col("actual_units") - col("quantity"), lit(0)).cast(
        UNITS_TOTAL_TYPE
    )


def reorder_coverage(
    sales: DataFrame, forecast: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Check whether each finished plan's reorder quantity covered its actual lead-time demand."""
    return (
        lead_time_outcomes(sales, forecast, [policy.lead_days])
        .filter("is_finished")
        .withColumn("quantity", reorder_quantity(lit(policy.safety_days)))
        .withColumn("shortfall", _shortfall())
        .select(
            *PLAN_KEY,
            "quantity",
            col("reorder_before").alias("deadline"),
            "actual_units",
            "shortfall",
            (col("shortfall") == 0).alias("is_covered"),
            "had_stockout",
        )
    )


def reorder_policy_grid(
    sales: DataFrame,
    forecast: DataFrame,
    lead_days: Sequence[int] = (3, 5, 7, 10),
    safety_days: Sequence[int] = (0, 1, 2, 3, 5),
) -> DataFrame:
    """Compute the total order quantity and demand coverage for each combination of lead and safety days."""
    return (
        lead_time_outcomes(sales, forecast, lead_days)
        .filter("is_finished")
        .withColumn("safety_days", explode(lit(list(safety_days))))
        .withColumn("quantity", reorder_quantity(col("safety_days")))
        .withColumn("shortfall", _shortfall())
        .groupBy("lead_days", "safety_days")
        .agg(
            count("*").alias("plans"),
            count_if(col("shortfall") == 0).alias("covered_plans"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("shortfall").cast(UNITS_TOTAL_TYPE).alias("shortfall_units"),
        )
    )


def error_based_safety_stock(
    sales: DataFrame,
    forecast: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
    service_factor: float = SERVICE_FACTOR,
    min_plans: int = 3,
) -> DataFrame:
    """Compute safety stock from each series' lead-time RMSE, alongside the fixed-rule value for its latest plan."""
    forecast_error = when(
        col("is_finished"), col("actual_units") - col("lead_time_units")
    )
    fixed_rule_stock = ratio(
        col("total_units") * policy.safety_days, col("known_steps")
    )
    return (
        lead_time_outcomes(sales, forecast, [policy.lead_days])
        .withColumn("error", forecast_error)
        .groupBy(*SERIES_KEY)
        .agg(
            count("error").alias("plans"),
            sqrt(ratio(F.sum(col("error") * col("error")), count("error"))).alias(
                "rmse"
            ),
            max_by(fixed_rule_stock, "issue_date").alias("fixed_rule_stock"),
        )
        .filter(col("plans") >= min_plans)
        .select(
            *SERIES_KEY,
            "plans",
            "rmse",
            (service_factor * col("rmse")).alias("safety_stock"),
            "fixed_rule_stock",
        )
    )
