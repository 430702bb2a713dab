"""Validation, forecasts and reorder recommendations from one boosted model per store and product.

Spark builds the features, filters and splits the series, fits the models and computes the metrics. Only
prediction and recursive forecasting run in Python, inside the task that holds the series.
"""

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, concat, forall, size, when
from pyspark.sql.types import StructType

from shelfcast.models.recursion import predict_rows, forecast_recursively
from shelfcast.models.series_batches import repartition_by_series, repeat_series
from shelfcast.models.series_models import (
    ModelSpec,
    FittedModels,
    map_models,
    pack_series,
)
from shelfcast.operators.accuracy import forecast_accuracy
from shelfcast.operators.features import (
    LOOKBACKS,
    eligible_series,
    feature_table,
    with_split,
)
from shelfcast.operators.replenishment import build_reorder_recommendations
from shelfcast.schemas import (
    DAILY_KEY,
    DOUBLE,
    LABEL_COLUMNS,
    LONG,
    MODEL_FORECAST_SCHEMA,
    SERIES_KEY,
    TEXT,
    schema,
)
from shelfcast.settings import ForecastSettings, ReorderPolicy
from shelfcast.sources.result_csv import ForecastResults
from shelfcast.workspace import materialize

VALIDATION = "validation"
FORECAST = "forecast"
SIZE = "size"


def eligible_feature_rows(history: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return the feature rows of eligible series, with their ``split``, using a single shuffle."""
    return eligible_series(feature_table(repartition_by_series(history)), settings)


def is_training(row: Column) -> Column:
    return row["split"] == "train"


def has_split(row: Column) -> Column:
    """Check whether a packed row is complete, i.e. assigned to the training or validation split."""
    return row["split"].isNotNull()


def select_boundary_rows(rows: Column, tail_size: int = 0) -> Column:
    """Select the packed rows a forecast needs: the first, for its labels, and at least the last ``tail_size``.

    Missing values in the tail are imputed from the full history, so a series that has any keeps all its rows.
    """
    tail_size = max(tail_size, *LOOKBACKS)
    tail = F.slice(rows, -tail_size, tail_size)
    can_trim = (size(rows) > tail_size) & forall(tail, has_split)
    return when(can_trim, concat(F.slice(rows, 1, 1), tail)).otherwise(rows)


def validate_batch(batch: pd.DataFrame, fitted: FittedModels) -> pd.DataFrame:
    """Predict the validation rows one step ahead, using models fitted on the training rows."""
    holdout = batch[batch["split"] == VALIDATION]
    return holdout.assign(prediction=predict_rows(fitted.model, holdout))


def forecast_batch(
    batch: pd.DataFrame, fitted: FittedModels, horizon_days: int
) -> pd.DataFrame:
    """Forecast the horizon using models fitted on all complete rows. Labels come from each series' first row."""
    forecast = forecast_recursively(fitted.model, batch, horizon_days)
    future_rows = repeat_series(batch, horizon_days)
    return future_rows.assign(
        split=FORECAST,
        sale_date=forecast.dates,
        units_sold=float("nan"),
        prediction=forecast.units,
    )


def _prediction_schema(history: DataFrame) -> StructType:
    key_schema = history.select(
        *(name for name in DAILY_KEY if name in history.columns)
    ).schema
    return schema(key_schema, split=TEXT, units_sold=DOUBLE, prediction=DOUBLE)


def _fit_and_predict(
    history: DataFrame,
    settings: ForecastSettings,
    training_filter: Callable[[Column], Column],
    predict_fn: Callable[[pd.DataFrame, FittedModels], pd.DataFrame],
    required_rows: Column,
) -> DataFrame:
    series = pack_series(eligible_feature_rows(history, settings))
    return map_models(
        series,
        [ModelSpec(training_filter, settings.boosting)],
        predict_fn,
        _prediction_schema(history),
        required_rows,
    )


def _as_forecast(predictions: DataFrame) -> DataFrame:
    return predictions.where(col("split") == FORECAST).select(
        *SERIES_KEY,
        *(name for name in LABEL_COLUMNS if name in predictions.columns),
        col("sale_date").alias("forecast_date"),
        col("prediction").alias("forecast_units"),
    )


def _round_forecast(forecast: DataFrame) -> DataFrame:
    return forecast.withColumn("forecast_units", bround("forecast_units", 1))


def holdout_predictions(
    history: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each series' holdout rows with a ``prediction`` from actual lags, neither clipped nor rounded."""
    holdout = F.filter("rows", lambda row: row["split"] == VALIDATION)
    return _fit_and_predict(
        history, settings, is_training, validate_batch, holdout
    ).drop("split")


def validation_metrics(holdout: DataFrame) -> DataFrame:
    """Compute each series' ``mae``, ``avg_daily_units`` and ``mae_pct`` over its holdout predictions."""
    pairs = holdout.select(
        *SERIES_KEY,
        col("units_sold").cast("decimal(18,2)").alias("actual"),
        col("prediction").cast("decimal(28,12)").alias("predicted"),
    )
    return forecast_accuracy(pairs).drop("pairs")


def unrounded_forecast(
    history: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each series' ``forecast_units`` for the days after its own last date."""
    predict_fn = partial(forecast_batch, horizon_days=settings.horizon_days)
    return _as_forecast(
        _fit_and_predict(
            history, settings, has_split, predict_fn, select_boundary_rows(col("rows"))
        )
    )


def demand_forecast(
    history: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the forecast as published, rounded to one decimal place."""
    return _round_forecast(unrounded_forecast(history, settings))


def forecast_results(
    history: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    policy: ReorderPolicy = ReorderPolicy(),
) -> ForecastResults:
    """Compute the forecast, validation metrics and reorder recommendations in one pass over a labelled history."""
    return forecast_results_with_row_counts(history, settings, policy)[0]


def forecast_results_with_row_counts(
    history: DataFrame, settings: ForecastSettings, policy: ReorderPolicy
) -> tuple[ForecastResults, DataFrame]:
    """Compute the results and, in the same pass, the ``daily_rows`` count of every series, eligible or not."""
    if policy.lead_days > settings.horizon_days:
        raise ValueError(
            f"{policy.lead_days} lead days do not fit a forecast of {settings.horizon_days} days"
        )

    def count_and_predict(
        batch: pd.DataFrame, validation_fit: FittedModels, final_fit: FittedModels
    ) -> pd.DataFrame:
        frames = [repeat_series(batch, 1).assign(split=SIZE, prediction=float("nan"))]
        if len(batch := batch[batch["is_eligible"]]):
            batch = batch.assign(series=batch.groupby("series").ngroup())
            frames += [
                validate_batch(batch, validation_fit),
                forecast_batch(batch, final_fit, settings.horizon_days),
            ]
        return pd.concat(frames)

    series = pack_series(
        with_split(feature_table(repartition_by_series(history)), settings)
    )
    series = series.withColumn("daily_rows", size("rows"))
    model_specs = [
        ModelSpec(lambda row: row["is_eligible"] & is_training(row), settings.boosting),
        ModelSpec(lambda row: row["is_eligible"] & has_split(row), settings.boosting),
    ]
    output_schema = schema(_prediction_schema(history), daily_rows=LONG)
    required_rows = select_boundary_rows(col("rows"), settings.holdout_rows)
    output = materialize(
        map_models(series, model_specs, count_and_predict, output_schema, required_rows)
    )
    forecast = _round_forecast(_as_forecast(output)).to(MODEL_FORECAST_SCHEMA)
    metrics = validation_metrics(output.where(col("split") == VALIDATION))
    row_counts = output.where(col("split") == SIZE).select(*SERIES_KEY, "daily_rows")
    return (
        ForecastResults(
            forecast, metrics, build_reorder_recommendations(forecast, policy)
        ),
        row_counts,
    )
