"""Simulation of the reorder policy on historical demand, measuring stock levels and lost sales per series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from shelfcast.functions.exact import ratio, rounded_mean
from shelfcast.functions.windows import series_window, trailing_sum
from shelfcast.operators.demand import fill_gaps
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, UNITS_TOTAL_TYPE
from shelfcast.settings import ReorderPolicy


def inventory_replay(
    series_days: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
    lookback_days: int = 14,
) -> DataFrame:
    """Simulate a daily order-up-to policy per series, ordering net of stock on hand and open orders.

    The target level covers the lead and safety days at the mean demand of the last ``lookback_days`` dates.
    Missing dates and net returns count as zero demand. Stock starts at the first target level. Each later day
    fulfils demand, then receives the order placed ``lead_days`` earlier, then places an order in whole units.
    """
    window, demand = series_window(), col("demand")
    daily_demand = series_days.select(
        *SERIES_DAY_KEY, greatest("units", lit(0)).alias("demand")
    )
    target_numerator = (demand + trailing_sum(demand, window, lookback_days - 1)) * (
        policy.lead_days + policy.safety_days
    )
    target_level = rounded_mean(target_numerator, lit(lookback_days), 0)
    simulation_inputs = (
        fill_gaps(daily_demand, end=col("sale_date"))
        .withColumns({"target": target_level, "number": row_number().over(window)})
        .filter(col("number") >= lookback_days)
        .select(
            *SERIES_DAY_KEY,
            *(
                (100 * col(name)).cast("long").alias(name)
                for name in ("demand", "target")
            ),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("sale_date", "demand", "target"))).alias(
                "dates"
            )
        )
        .withColumn("days", size("dates") - 1)
        .filter(col("days") > 0)
    )
    final_state = _simulate_inventory(col("dates"), policy.lead_days)

    def to_units(hundredths_column: str) -> Column:
        return (col(hundredths_column).cast("decimal(20,0)") / 100).cast(
            UNITS_TOTAL_TYPE
        )

    return simulation_inputs.select(
        *SERIES_KEY, "days", inline(array(final_state))
    ).select(
        *SERIES_KEY,
        col("days").cast("long"),
        to_units("demanded").alias("demand_units"),
        to_units("lost").alias("lost_units"),
        col("ordered").alias("ordered_units"),
        "short_days",
        ratio(to_units("held"), col("days")).alias("avg_stock"),
        to_units("stock").alias("closing_stock"),
        col("open").alias("open_units"),
    )


def _simulate_inventory(daily_inputs: Column, lead_days: int) -> Column:
    """Return the final inventory state. Orders are in whole units; stock and demand are in hundredths of a unit."""

    def build_state(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def simulate_day(state: Column, day: Column) -> Column:
        received = state["orders"][0]
        lost = greatest(day["demand"] - state["stock"], zero)
        stock = state["stock"] - day["demand"] + lost + 100 * received
        on_order = state["open"] - received
        order_qty = call_function(
            "div", greatest(day["target"] - stock - 100 * on_order, zero) + 99, lit(100)
        )
        return build_state(
            stock=stock,
            orders=array_append(F.slice(state["orders"], 2, lead_days), order_qty),
            open=on_order + order_qty,
            demanded=state["demanded"] + day["demand"],
            lost=state["lost"] + lost,
            ordered=state["ordered"] + order_qty,
            short_days=state["short_days"] + (lost > 0).cast("long"),
            held=state["held"] + stock,
        )

    zero = lit(0).cast("long")
    totals = dict.fromkeys(
        ["open", "demanded", "lost", "ordered", "short_days", "held"], zero
    )
    initial_state = build_state(
        stock=daily_inputs[0]["target"], orders=array_repeat(zero, lead_days), **totals
    )
    return aggregate(
        F.slice(daily_inputs, lit(2), size(daily_inputs)), initial_state, simulate_day
    )
