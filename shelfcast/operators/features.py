"""Model inputs: the label, eight features, the minimum-history check and the train/validation split.

Lags and rolling means are row-based rather than date-based, and always exclude the current row.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    month,
    row_number,
    weekday,
    when,
)

from shelfcast.functions.calendar import dates_after, is_weekend
from shelfcast.functions.exact import coalesce_zero, ratio, to_summable_units
from shelfcast.functions.windows import (
    series_window,
    so_far,
    trailing_count,
    trailing_sum,
    whole,
)
from shelfcast.operators.demand import fill_gaps, last_sale_date
from shelfcast.schemas import (
    DAILY_KEY,
    DAILY_SORT_COLUMNS,
    DOUBLE,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from shelfcast.settings import HORIZON_DAYS, ForecastSettings

# Lookback sizes (in rows) for lags and rolling means, and the feature columns in model input order.
LOOKBACKS = (7, 14)
FEATURES = (
    "dow",
    "month",
    "is_weekend",
    "on_promotion",
    "lag_7",
    "lag_14",
    "roll_7_mean",
    "roll_14_mean",
)


def daily_demand_to_history(daily_demand: DataFrame) -> DataFrame:
    """Convert the daily demand view to the history schema: daily rows with ``units_sold`` and ``on_promotion``."""
    return daily_demand.select(
        *DAILY_KEY,
        col("total_units").alias("units_sold"),
        col("had_promotion").alias("on_promotion"),
    )


def series_days_to_history(series_days: DataFrame) -> DataFrame:
    """Convert series days to the history schema, with no label columns and no null units or promotion flags."""
    return series_days.select(
        *SERIES_DAY_KEY,
        col("units").alias("units_sold"),
        col("promoted").cast("int").alias("on_promotion"),
    )


def history_order(history: DataFrame) -> list[str]:
    """Return the sort columns within a series: the date, then any label columns present."""
    return [name for name in DAILY_SORT_COLUMNS if name in history.columns]


def calendar_features(df: DataFrame, date_column: str = "sale_date") -> DataFrame:
    """Add ``dow`` (Monday is 0), ``month`` and ``is_weekend`` (0 or 1)."""
    return df.withColumns(
        {
            "dow": weekday(date_column),
            "month": month(date_column),
            "is_weekend": is_weekend(date_column).cast("int"),
        }
    )


def lag_features(history: DataFrame, lags: Sequence[int] = LOOKBACKS) -> DataFrame:
    """Add ``lag_N``, the units sold N rows earlier."""
    window, units = series_window(history_order(history)), col("units_sold")
    if history.schema["units_sold"].dataType != DOUBLE:
        # Cast only when needed: even a no-op cast prevents Spark from merging this window with the previous one.
        units = units.cast(DOUBLE)
    return history.withColumns({f"lag_{n}": lag(units, n).over(window) for n in lags})


def rolling_features(
    history: DataFrame,
    window_sizes: Sequence[int] = LOOKBACKS,
    double_units: bool = False,
) -> DataFrame:
    """Add ``roll_N_mean``, the mean of the previous N rows; null unless all N have non-null units.

    ``double_units`` casts ``units_sold`` to double before the sort. It does not affect the precision of the means.
    """
    window = series_window(history_order(history))
    units_sold = col("units_sold")
    units, scale = to_summable_units(units_sold, history.schema["units_sold"].dataType)

    def rolling_mean(size: int) -> Column:
        is_full_window = trailing_count(col("_units"), window, size) == size
        total = ratio(trailing_sum(col("_units"), window, size), lit(scale))
        return when(is_full_window, total / size)

    mean_columns = {f"roll_{size}_mean": rolling_mean(size) for size in window_sizes}
    prepared = history.withColumns(
        {
            "_units": units,
            "units_sold": units_sold.cast(DOUBLE) if double_units else units_sold,
        }
    )
    return prepared.withColumns(mean_columns).drop("_units")


def feature_table(history: DataFrame) -> DataFrame:
    """Return every history row with its label ``units_sold`` and the eight features."""
    key_columns = [name for name in DAILY_KEY if name in history.columns]
    features = calendar_features(
        lag_features(rolling_features(history, double_units=True))
    )
    return features.select(*key_columns, "units_sold", *FEATURES)


def is_complete() -> Column:
    """Return a predicate for rows usable in training: the label and all features are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in ("units_sold", *FEATURES)))


def complete_feature_rows(features: DataFrame) -> DataFrame:
    return features.filter(is_complete())


def series_eligibility(
    features: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each series' date range, row counts and whether it has enough complete rows to fit a model."""
    return (
        features.groupBy(*SERIES_KEY)
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            count("*").alias("daily_rows"),
            count_if(is_complete()).alias("complete_rows"),
        )
        .withColumn("is_eligible", col("complete_rows") >= settings.min_complete_rows)
    )


def with_split(
    features: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Add the series-level ``is_eligible`` flag and each row's ``split``.

    The latest complete rows of a series are held out as "validation"; its other complete rows are "train".
    Incomplete rows get a null split.
    """
    window = series_window(history_order(features))
    complete_marker = when(is_complete(), 1)
    complete_count, running_count = (
        count(complete_marker).over(frame(window)) for frame in (whole, so_far)
    )
    is_held_out = running_count > complete_count - settings.holdout_rows
    split = when(is_complete(), when(is_held_out, "validation").otherwise("train"))
    return features.withColumns(
        {"split": split, "is_eligible": complete_count >= settings.min_complete_rows}
    )


def eligible_series(
    features: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Filter to eligible series and add ``split``. Incomplete rows are kept because forecast lookbacks need them."""
    return with_split(features, settings).filter("is_eligible").drop("is_eligible")


def holdout_split(
    features: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the training and validation rows of every eligible series."""
    return complete_feature_rows(eligible_series(features, settings))


def forecast_horizon(df: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Generate the ``horizon_days`` dates following each series' own last date."""
    last_dates = df.groupBy(*SERIES_KEY).agg(F.max("sale_date").alias("last_date"))
    return last_dates.select(
        *SERIES_KEY,
        explode(dates_after("last_date", horizon_days)).alias("forecast_date"),
    )


def next_step_features(
    history: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the feature row for the day after each series ends, assuming no promotion.

    Means ignore null units, and missing lags are imputed with the series mean.
    """
    window = series_window(history_order(history))
    units = col("units_sold")
    lag_offset = col("back")

    def mean(value: Column) -> Column:
        return ratio(F.sum(value), count(value))

    lookback_features = (
        history.withColumn(
            "back", count("*").over(whole(window)) - row_number().over(window) + 1
        )
        .groupBy(*SERIES_KEY)
        .agg(
            date_add(F.max("sale_date"), 1).alias("forecast_date"),
            date_add(F.max("sale_date"), horizon_days).alias("horizon_end"),
            *(
                coalesce(mean(when(lag_offset == n, units)), mean(units)).alias(
                    f"lag_{n}"
                )
                for n in LOOKBACKS
            ),
            *(
                mean(when(lag_offset <= n, units)).alias(f"roll_{n}_mean")
                for n in LOOKBACKS
            ),
        )
    )
    return (
        calendar_features(lookback_features, "forecast_date")
        .withColumn("on_promotion", lit(0))
        .select(*SERIES_KEY, "forecast_date", "horizon_end", *FEATURES)
    )


def calendar_day_features(sales: DataFrame) -> DataFrame:
    """Compute lags and rolling means by calendar day. Gaps are zero-filled, so ``lag_7`` is the same weekday."""
    observed = sales.groupBy(*SERIES_DAY_KEY).agg(
        coalesce_zero(F.sum("units_sold")).alias("units_sold")
    )
    gap_filled = fill_gaps(observed, end=last_sale_date(sales)).drop("is_observed")
    return (
        rolling_features(lag_features(gap_filled))
        .withColumn("units_sold", col("units_sold").cast("double"))
        .withColumnRenamed("units_sold", "units")
    )
