"""Per-series model selection between the boosted model and two cheaper challengers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, least, lit, size, when

from shelfcast.functions.exact import coalesce_zero
from shelfcast.models.diagnostics import recursive_backtest
from shelfcast.models.forecaster import unrounded_forecast
from shelfcast.models.pooled_forecasts import OWN_MODEL_DAYS
from shelfcast.models.smoothing import (
    collect_histories,
    truncate_histories,
    recursive_baseline_forecast,
    smoothing_forecast,
)
from shelfcast.operators.balance import join_facts
from shelfcast.operators.demand import last_sale_date, series_days
from shelfcast.operators.features import series_days_to_history
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.workspace import stash

CHALLENGER_METHODS = {
    "baseline": recursive_baseline_forecast,
    "smoothing": smoothing_forecast,
}
# Listed in tie-breaking order, cheapest first.
METHODS = CHALLENGER_METHODS | {
    "boosted": lambda daily_df: unrounded_forecast(series_days_to_history(daily_df))
}


def best_model_forecast(sales: DataFrame) -> DataFrame:
    """Forecast each established series with the ``method`` that had the lowest MAE in a shared backtest.

    Series without a backtest score default to the boosted model. Only the selected method runs the live forecast.
    """
    daily_df = stash(series_days(sales).select(*SERIES_DAY_KEY, "units", "promoted"))
    histories_df = stash(collect_histories(daily_df))
    errors_df = _backtest_errors(
        histories_df, stash(recursive_backtest(daily_df, last_sale_date(sales)))
    )
    maes = {method: col(f"{method}_mae") for method in METHODS}
    best_methods = (
        when(mae == least(*maes.values()), method) for method, mae in maes.items()
    )
    established_df = histories_df.filter(size("history") >= OWN_MODEL_DAYS).select(
        *SERIES_KEY
    )
    selection_df = stash(
        join_facts(established_df, errors_df, SERIES_KEY, "left").withColumns(
            {
                "scored_days": coalesce_zero("scored_days"),
                "method": coalesce(*best_methods, lit("boosted")),
            }
        )
    )
    input_dfs = dict.fromkeys(CHALLENGER_METHODS, histories_df) | {"boosted": daily_df}
    forecast_dfs = [
        forecast_fn(
            join_facts(
                input_dfs[method],
                selection_df.filter(col("method") == method),
                SERIES_KEY,
                "left_semi",
            )
        )
        for method, forecast_fn in METHODS.items()
    ]
    live_df = reduce(
        DataFrame.union,
        (
            df.select(*SERIES_KEY, "forecast_date", "forecast_units")
            for df in forecast_dfs
        ),
    )
    return join_facts(live_df, selection_df, SERIES_KEY).select(
        *SERIES_KEY,
        "forecast_date",
        "scored_days",
        *maes.values(),
        "method",
        "forecast_units",
    )


def _backtest_errors(histories_df: DataFrame, backtest_df: DataFrame) -> DataFrame:
    """Compute each method's mean absolute error on the origins and dates of the boosted model's backtest."""
    key = [*SERIES_KEY, "origin"]
    training_df = truncate_histories(
        join_facts(histories_df, backtest_df.select(*key).distinct(), SERIES_KEY),
        col("origin"),
    )
    scored_df = backtest_df.withColumnsRenamed(
        {"sale_date": "forecast_date", "forecast_units": "boosted"}
    )
    for method, forecast_fn in CHALLENGER_METHODS.items():
        predictions_df = forecast_fn(training_df, key=key).select(
            *key, "forecast_date", col("forecast_units").alias(method)
        )
        scored_df = join_facts(scored_df, predictions_df, [*key, "forecast_date"])
    maes = (
        avg(F.abs(col(method) - col("actual_units"))).alias(f"{method}_mae")
        for method in METHODS
    )
    return scored_df.groupBy(*SERIES_KEY).agg(count("*").alias("scored_days"), *maes)
