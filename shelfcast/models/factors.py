"""Decompose demand into store strength x product base demand x date effect.

Raw totals would understate a store that carries slow-moving products or opened after the festive
season. Iterative proportional fitting (raking) separates the three effects: each *sweep* rescales the
product, store and date factors in turn so that each member's fitted total matches its actual total.

Unaccelerated sweeps converge slowly when a few series dominate demand. Each sweep therefore starts from
the combination of recent iterates that minimises the residual (Anderson acceleration; Walker and Ni, 2011).
An extrapolation that lowers the Poisson likelihood is rejected, which preserves the convergence guarantee.

Sales are read once and aggregated to one row per series. Store and product factors remain DataFrames.
Only the date factors, one value per calendar day, are held in a NumPy array on the driver.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    unix_date,
)

from shelfcast.functions.literals import array_literal
from shelfcast.models.series_batches import repartition_by_series
from shelfcast.schemas import DOUBLE, LONG, SERIES_KEY, TEXT, UNITS_TOTAL_TYPE, schema
from shelfcast.workspace import cached, run_concurrently, scratch_folder, stash

FACTORS_SCHEMA = schema(
    dimension=TEXT, member=TEXT, days=LONG, actual_units=UNITS_TOTAL_TYPE, factor=DOUBLE
)

# Anderson acceleration limits: the number of sweeps combined, and a log factor's maximum shift from the last iterate.
SWEEP_HISTORY_SIZE = 5
MAX_EXTRAPOLATION = 2.0


class _Calendar:
    """The sorted dates that have sales, with the total units for each."""

    def __init__(self, units_by_day: dict[int, float]):
        self.days = sorted(units_by_day)
        self.units = self.in_order(units_by_day)

    def in_order(self, values_by_day: dict[int, float]) -> np.ndarray:
        return np.array([values_by_day[day] for day in self.days])

    def look_up(self, values: np.ndarray, day: Column) -> Column:
        """Return the value for ``day`` from ``values``, which must be in calendar order."""
        dense = np.zeros(self.days[-1] - self.days[0] + 1)
        dense[np.subtract(self.days, self.days[0])] = values
        return array_literal(dense.tolist(), "double")[day - self.days[0]]


@dataclass(frozen=True)
class _SweepHistory:
    """The log factors (``logs``) and updates (``steps``) of recent sweeps, newest first.

    ``stores`` has both as array columns. ``overlaps`` is the Gram matrix of the sweeps' steps.
    """

    stores: DataFrame
    date_logs: np.ndarray
    date_steps: np.ndarray
    overlaps: np.ndarray
    products: DataFrame | None = None
    likelihood: float = -np.inf
    worst_miss: float = np.inf


def demand_factors(
    days: DataFrame, tolerance: float = 0.00095, max_sweeps: int = 200
) -> DataFrame:
    """Estimate a ``factor`` for every store, product and date from the series days with positive units.

    Store factors and date factors each average 1. Every member's fitted and actual units agree
    to within ``tolerance``.
    """
    sale = struct(unix_date("sale_date").alias("day"), "units")
    aggregations = count("*").alias("days"), F.sum("units").alias("units")
    with scratch_folder(days.sparkSession) as scratch_dir:
        # Repartition by series first to build each list once, instead of shuffling and merging partial lists.
        sales_by_series = repartition_by_series(days.filter(col("units") > 0)).groupBy(
            *SERIES_KEY
        )
        series = stash(
            sales_by_series.agg(*aggregations, collect_list(sale).alias("sold")),
            scratch_dir,
        )
        date_totals = stash(
            series.select(inline("sold")).groupBy("day").agg(*aggregations), scratch_dir
        )
        calendar = _Calendar(
            dict(date_totals.select("day", col("units").cast("double")).collect())
        )
        if not calendar.days:
            return days.sparkSession.createDataFrame([], FACTORS_SCHEMA)
        # Cache partitioned by series, so that each sweep shuffles the factors rather than the day lists.
        with cached(
            repartition_by_series(series.withColumn("sold", col("sold.day")))
        ) as cached_series:
            return stash(
                _normalise_factors(
                    _rake(cached_series, calendar, scratch_dir, tolerance, max_sweeps),
                    date_totals,
                    calendar,
                )
            )


def _normalise_factors(
    history: _SweepHistory, date_totals: DataFrame, calendar: _Calendar
) -> DataFrame:
    """Union all factors, normalising stores and dates to mean 1 and rescaling products to compensate."""

    def to_factor_rows(
        df: DataFrame, dimension: str, member: Column, factor: Column
    ) -> DataFrame:
        projected = df.select(
            lit(dimension),
            member.cast("string"),
            "days",
            col("units").cast(UNITS_TOTAL_TYPE),
            factor,
        )
        return projected.toDF(*FACTORS_SCHEMA.fieldNames())

    store_factor = col("factor")
    date_factors = np.exp(history.date_logs[0])
    store_mean = history.stores.agg(avg(store_factor)).scalar()
    date_mean = float(date_factors.mean())
    date_factor = calendar.look_up(date_factors / date_mean, col("day"))
    return (
        to_factor_rows(
            history.stores, "store", col("store_id"), store_factor / store_mean
        )
        .union(
            to_factor_rows(
                history.products,
                "product",
                col("product_id"),
                col("factor") * store_mean * date_mean,
            )
        )
        .union(
            to_factor_rows(date_totals, "date", date_from_unix_date("day"), date_factor)
        )
    )


def _rake(
    series: DataFrame,
    calendar: _Calendar,
    scratch_dir: str,
    tolerance: float,
    max_sweeps: int,
) -> _SweepHistory:
    stores = (
        series.select("store_id")
        .distinct()
        .withColumns(dict.fromkeys(["logs", "steps"], lit([0.0])))
    )
    zeros = np.zeros((1, len(calendar.days)))
    history = _SweepHistory(stores, zeros, zeros, np.zeros((0, 0)))
    for _ in range(max_sweeps):
        candidate = _run_sweep(series, calendar, scratch_dir, history)
        if candidate.worst_miss <= tolerance:
            return candidate
        extrapolation_failed = (
            len(history.overlaps) > 1 and candidate.likelihood < history.likelihood
        )
        history = (
            replace(history, overlaps=history.overlaps[:1, :1])
            if extrapolation_failed
            else candidate
        )
    raise RuntimeError(
        f"the factors were still more than {tolerance} off after {max_sweeps} sweeps"
    )


def _extrapolate_log_factors(history: _SweepHistory) -> tuple[Column, np.ndarray]:
    """Extrapolate store and date log factors by combining recent sweeps to minimise the residual."""
    weights = np.ones(1)
    if len(history.overlaps) > 1:
        weights = np.linalg.solve(
            history.overlaps + 1e-10 * np.diag(history.overlaps.diagonal()),
            np.ones(len(history.overlaps)),
        )
    weights /= weights.sum()
    logs = col("logs")
    store_delta = (
        sum(logs[lag] * weight for lag, weight in enumerate(weights.tolist())) - logs[0]
    )
    date_delta = weights @ history.date_logs[: len(weights)] - history.date_logs[0]
    return (
        logs[0]
        + greatest(least(store_delta, lit(MAX_EXTRAPOLATION)), lit(-MAX_EXTRAPOLATION)),
        history.date_logs[0] + date_delta.clip(-MAX_EXTRAPOLATION, MAX_EXTRAPOLATION),
    )


def _run_sweep(
    series: DataFrame, calendar: _Calendar, scratch_dir: str, history: _SweepHistory
) -> _SweepHistory:
    store_start, date_start = _extrapolate_log_factors(history)
    initial_stores = history.stores.select(
        "store_id", "logs", "steps", store_start.alias("start")
    )
    exposure = aggregate(
        "sold",
        lit(0.0),
        lambda acc, day: acc + calendar.look_up(np.exp(date_start), day),
    )
    totals = stash(
        series.select(*SERIES_KEY, "days", "units", exposure.alias("exposure")),
        scratch_dir,
    )

    def update_factors(
        fixed_df: DataFrame, join_key: str, fixed_factor: Column, group_key: str
    ) -> DataFrame:
        """Solve for each member's factor so that fitted and actual units match, holding the other two fixed."""
        return (
            totals.join(
                fixed_df.select(join_key, fixed_factor.alias("other")), join_key
            )
            .groupBy(group_key)
            .agg(
                F.sum("days").alias("days"),
                F.sum("units").alias("units"),
                F.sum(col("exposure") * col("other")).alias("rest"),
            )
            .withColumn("factor", col("units") / col("rest"))
        )

    num_retained = min(len(history.overlaps), SWEEP_HISTORY_SIZE - 1)
    log_factor = log("factor")
    steps = col("steps")
    products = stash(
        update_factors(initial_stores, "store_id", exp("start"), "product_id"),
        scratch_dir,
    )
    stores = stash(
        update_factors(products, "product_id", col("factor"), "store_id")
        .join(initial_stores, "store_id")
        .withColumn("logs", array_prepend(F.slice("logs", 1, num_retained), log_factor))
        .withColumn(
            "steps",
            array_prepend(F.slice("steps", 1, num_retained), log_factor - col("start")),
        ),
        scratch_dir,
    )
    daily_weights = _rest_by_day(series, stores, products)
    log_likelihood_term = F.sum(col("units") * log_factor)
    summary = stores.agg(
        F.max(F.abs(steps[0])),
        log_likelihood_term + products.agg(log_likelihood_term).scalar(),
        array(
            *(
                F.sum(col("units") * steps[0] * steps[lag])
                for lag in range(num_retained + 1)
            )
        ),
    )
    daily_weight_rows, (max_store_step, log_likelihood, store_dot_products) = (
        run_concurrently(series.sparkSession, daily_weights.collect, summary.first)
    )

    date_log = np.log(calendar.units / calendar.in_order(dict(daily_weight_rows)))
    date_steps = np.vstack([date_log - date_start, history.date_steps[:num_retained]])
    gram_matrix = np.pad(history.overlaps[:num_retained, :num_retained], (1, 0))
    gram_matrix[0] = gram_matrix[:, 0] = store_dot_products + date_steps @ (
        calendar.units * date_steps[0]
    )
    # Product totals matched before the store and date updates, so those two steps bound every relative error.
    error_bound = np.expm1(max_store_step + np.abs(date_steps[0]).max())
    date_logs = np.vstack([date_log, history.date_logs[:num_retained]])
    return _SweepHistory(
        stores,
        date_logs,
        date_steps,
        gram_matrix,
        products,
        log_likelihood + calendar.units @ date_log,
        error_bound,
    )


def _rest_by_day(
    series: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """For each day, sum store factor times product factor over the series with sales on that day."""
    weights = (
        series.select(*SERIES_KEY)
        .join(
            stores.select("store_id", col("factor").alias("store_factor")), "store_id"
        )
        .join(products.select("product_id", "factor"), "product_id")
        .select(*SERIES_KEY, (col("store_factor") * col("factor")).alias("weight"))
    )
    # Use a shuffle hash join: a sort-merge join would re-sort the rows holding the day lists in every sweep.
    weighted = series.join(weights.hint("shuffle_hash"), list(SERIES_KEY))
    return (
        weighted.withColumn("day", explode("sold")).groupBy("day").agg(F.sum("weight"))
    )
