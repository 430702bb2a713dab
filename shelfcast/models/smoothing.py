"""Forecasting methods that need no training. Each is a fold over a series' daily history.

``key`` may extend the series key to forecast multiple histories of the same series. When several forecasts
share an input, pass the output of ``collect_histories`` so that it is aggregated and sorted only once.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
)

from shelfcast.functions.calendar import dates_after
from shelfcast.operators.balance import spread
from shelfcast.operators.features import LOOKBACKS
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import HORIZON_DAYS

# Demand is intermittent above this average demand interval (ADI), in days (Syntetos and Boylan).
INTERMITTENT_ADI_THRESHOLD = Decimal("1.32")
WARM_UP_DAYS = 14


def collect_histories(days: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Collect each series into one ``history`` array sorted by date. The date range bounds the array size."""
    if "history" in days.columns:
        return days
    day_struct = struct("sale_date", col("units").cast("double").alias("units"))
    return (
        spread(days.select(*key, day_struct.alias("day")), key)
        .groupBy(*key)
        .agg(
            sort_array(collect_list("day")).alias("history"),
            F.max("day.sale_date").alias("last_date"),
        )
    )


def truncate_histories(histories_df: DataFrame, cutoff_date: Column) -> DataFrame:
    """Remove days after ``cutoff_date`` from each history, and drop histories that start after it."""
    started_df = histories_df.where(col("history")[0]["sale_date"] <= cutoff_date)
    truncated_df = started_df.withColumn(
        "history", F.filter("history", lambda day: day["sale_date"] <= cutoff_date)
    )
    return truncated_df.withColumn("last_date", element_at("history", -1)["sale_date"])


def _mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value) / size(
        values
    )


def recursive_baseline_forecast(
    days: DataFrame, horizon_days: int = HORIZON_DAYS, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Forecast recursively, predicting the mean of the model's lag and rolling mean features at each step.

    A history shorter than a lookback falls back to its overall mean, so every series gets a forecast.
    """

    def append_prediction(units: Column, _: Column) -> Column:
        features = []
        for lookback in LOOKBACKS:
            window_size = least(size(units), lit(lookback))
            rolling_mean = _mean(F.slice(units, -window_size, window_size))
            features += [
                coalesce(try_element_at(units, lit(-lookback)), rolling_mean),
                rolling_mean,
            ]
        return array_append(units, greatest(sum(features) / len(features), lit(0.0)))

    if "history" not in days.columns:
        days = top_n_per_group(
            days.select(*key, "sale_date", "units"),
            key,
            [desc("sale_date")],
            max(LOOKBACKS),
        )
    tail_size = least(size("history"), lit(max(LOOKBACKS)))
    extended_units = aggregate(
        sequence(lit(1), lit(horizon_days)),
        F.slice("history.units", -tail_size, tail_size),
        append_prediction,
    )
    return (
        collect_histories(days, key)
        .select(
            *key,
            "last_date",
            posexplode(F.slice(extended_units, -horizon_days, horizon_days)).alias(
                "at", "units"
            ),
        )
        .select(
            *key,
            (col("at") + 1).alias("step"),
            date_add("last_date", col("at") + 1).alias("forecast_date"),
            col("units").alias("forecast_units"),
        )
    )


def smoothing_forecast(
    days: DataFrame,
    level_rate: float = 0.2,
    weekday_rate: float = 0.1,
    horizon_days: int = HORIZON_DAYS,
    key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Forecast by exponential smoothing with weekday offsets, initialising the level to the first 14 days' mean."""

    @arrow_udf("level double, offsets array<double>")
    def compute_state(
        initial_level: pa.Array, dates: pa.Array, units_sold: pa.Array
    ) -> pa.Array:
        """Vectorise each step across the batch's series, since Spark would interpret the fold day by day."""
        level = np.array(initial_level, float)
        offsets = np.zeros((len(initial_level), 7))
        weekdays = np.array(pc.day_of_week(dates.flatten()))
        units = np.array(units_sold.flatten())
        lengths = np.array(dates.value_lengths())
        start_indices = lengths.cumsum() - lengths
        for step in range(WARM_UP_DAYS, lengths.max(initial=0)):
            active_series = np.flatnonzero(lengths > step)
            day_indices = start_indices[active_series] + step
            error = (
                units[day_indices]
                - level[active_series]
                - offsets[active_series, weekdays[day_indices]]
            )
            level[active_series] += level_rate * error
            offsets[active_series, weekdays[day_indices]] += weekday_rate * error
        state = pa.array(level, from_pandas=True), pa.array(
            list(offsets), pa.list_(pa.float64())
        )
        return pa.StructArray.from_arrays(state, ["level", "offsets"])

    final_state = compute_state(
        _mean(F.slice("history.units", 1, WARM_UP_DAYS)),
        "history.sale_date",
        "history.units",
    )
    forecast = greatest(
        col("level") + col("offsets")[weekday("forecast_date")], lit(0.0)
    )
    return (
        collect_histories(days, key)
        .where(size("history") >= WARM_UP_DAYS)
        .select(*key, "last_date", inline(array(final_state)))
        .withColumn("forecast_date", explode(dates_after("last_date", horizon_days)))
        .select(*key, "forecast_date", "level", forecast.alias("forecast_units"))
    )


def intermittent_forecast(days: DataFrame, rate: float = 0.1) -> DataFrame:
    """Forecast intermittent demand with Croston's method: smoothed demand size divided by smoothed demand interval."""
    history = col("history")
    demand_days = size("history")

    def smooth(values: Column) -> Column:
        return aggregate(
            values,
            values[0].cast("double"),
            lambda level, value: level + rate * (value - level),
        )

    intervals = transform(
        F.slice(history, lit(2), demand_days),
        lambda day, index: datediff(day["sale_date"], history[index]["sale_date"]),
    )
    span_days = datediff("last_date", history[0]["sale_date"])
    return (
        collect_histories(days.where(col("units") > 0))
        .where(
            (demand_days >= 2)
            & (span_days > (demand_days - 1) * INTERMITTENT_ADI_THRESHOLD)
        )
        .select(
            *SERIES_KEY,
            demand_days.cast("long").alias("demand_days"),
            smooth(history["units"]).alias("demand_size"),
            smooth(intervals).alias("demand_spacing"),
        )
        .withColumn("daily_rate", col("demand_size") / col("demand_spacing"))
    )
