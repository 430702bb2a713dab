"""Hierarchical forecast reconciliation across the series, store, product and chain levels.

Every node in the hierarchy has a base forecast and a weight. Reconciliation finds the non-negative series
forecasts that minimise the sum over all nodes of squared deviation from the base, divided by weight. After
scaling by the weights, the Hessian's eigenvalues lie between 1 and 4 for any chain size, so each gradient step
with momentum (Polyak, 1964) cuts the error to a third. A step takes three Spark aggregations and joins.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_sub, greatest, lit, weekday

from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.operators.balance import join_facts, join_lookup
from shelfcast.schemas import SERIES_KEY, TEXT
from shelfcast.workspace import scratch_folder, stash

LEVELS = {"store": ["store_id"], "product": ["product_id"], "chain": []}
_STEP, _MOMENTUM = 4 / 9, 1 / 9


def reconciled_forecast(
    forecasts_df: DataFrame,
    sales: DataFrame,
    weeks: int = 4,
    tolerance: float = 9e-5,
    max_iterations: int = 100,
) -> DataFrame:
    """Return ``base_units``, ``weight`` and ``reconciled_units`` per node and date of the latest issued forecast.

    A series' base is its issued forecast, and its weight is that value floored at 1. An aggregate node's weight is the
    sum of its series' weights, and its base is their mean sales on that weekday over the ``weeks`` up to the issue date.
    """
    with scratch_folder(sales.sparkSession) as scratch_dir:
        series_df = stash(
            _solve_reconciliation(
                stash(_series_nodes(forecasts_df, sales, weeks), scratch_dir),
                scratch_dir,
                tolerance,
                max_iterations,
            )
        )

    def aggregate_level(level: str, id_cols: list[str], base_col: str) -> DataFrame:
        totals_df = series_df.groupBy("forecast_date", *id_cols).agg(
            F.sum(base_col).cast("decimal(24,4)").alias("base_units"),
            F.sum("weight").cast("decimal(20,1)").alias("weight"),
            F.sum("units").alias("reconciled_units"),
        )
        padded_df = totals_df.withColumns(
            {name: lit(None).cast(TEXT) for name in SERIES_KEY if name not in id_cols}
        )
        return padded_df.select(
            "forecast_date",
            lit(level).alias("level"),
            *SERIES_KEY,
            *totals_df.columns[-3:],
        )

    aggregate_dfs = (
        aggregate_level(level, id_cols, "usual_units")
        for level, id_cols in LEVELS.items()
    )
    return reduce(
        DataFrame.union,
        aggregate_dfs,
        aggregate_level("series", list(SERIES_KEY), "forecast_units"),
    )


def _series_nodes(forecasts_df: DataFrame, sales: DataFrame, weeks: int) -> DataFrame:
    issue_date = lit(forecasts_df.agg(F.max("issue_date")).first()[0]).cast("date")
    units = col("forecast_units")
    latest_df = forecasts_df.filter(
        (col("issue_date") == issue_date) & units.isNotNull()
    )
    latest_df = (
        latest_df.select("forecast_date", *SERIES_KEY, units)
        .distinct()
        .withColumn("weekday", weekday("forecast_date"))
    )
    weekday_means_df = (
        sales.filter(
            col("sale_date").between(date_sub(issue_date, 7 * weeks - 1), issue_date)
        )
        .groupBy(*SERIES_KEY, weekday("sale_date").alias("weekday"))
        .agg((F.sum("units_sold") / weeks).alias("usual_units"))
    )
    initial_state = dict.fromkeys(
        ["units", "previous"], greatest(units, lit(0)).cast("double")
    )
    return join_facts(
        latest_df, weekday_means_df, [*SERIES_KEY, "weekday"], "left"
    ).withColumns(
        {
            "usual_units": coalesce_zero("usual_units"),
            "weight": greatest(units, lit(1)),
            **initial_state,
        }
    )


def _solve_reconciliation(
    series_df: DataFrame, scratch_dir: str, tolerance: float, max_iterations: int
) -> DataFrame:
    units, gradient = col("units"), col("slope")
    updated_units = (
        units - _STEP * col("weight") * gradient + _MOMENTUM * (units - col("previous"))
    )
    for _ in range(max_iterations):
        series_df = stash(_with_gradient(series_df), scratch_dir)
        if series_df.filter(
            (gradient < -tolerance) | (gradient > tolerance) & (units > 0)
        ).isEmpty():
            return series_df
        series_df = series_df.withColumns(
            {"units": greatest(updated_units, lit(0.0)), "previous": units}
        )
    raise RuntimeError(
        f"the forecasts were still more than {tolerance} off after {max_iterations} steps"
    )


def _with_gradient(series_df: DataFrame) -> DataFrame:
    """Add the gradient as ``slope``: (units - base) / weight, summed over a series and its three aggregate nodes."""
    gradient_df = series_df.withColumn(
        "slope", ratio(col("units") - col("forecast_units"), col("weight"))
    )
    deviation = ratio(F.sum("units") - F.sum("usual_units"), F.sum("weight")).alias(
        "shift"
    )
    for id_cols in LEVELS.values():
        keys = ["forecast_date", *id_cols]
        deviations_df = series_df.groupBy(*keys).agg(deviation)
        # The chain level is safe to broadcast: one row per date.
        gradient_df = (
            join_lookup(gradient_df, deviations_df, keys)
            if id_cols
            else gradient_df.join(broadcast(deviations_df), keys)
        )
        gradient_df = gradient_df.withColumn("slope", col("slope") + col("shift")).drop(
            "shift"
        )
    return gradient_df
