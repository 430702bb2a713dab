"""Model fitting and recursive multi-step forecasting for a batch of series.

Each day's features depend on earlier predictions, which window functions cannot express, so this runs
in the task that holds the models. Each step mirrors ``features.next_step_features``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfcast.functions.calendar import SATURDAY
from shelfcast.models.boosting import BoostedTrees, fit
from shelfcast.operators.features import FEATURES, LOOKBACKS
from shelfcast.settings import BoostingSettings


class RecursiveForecast(NamedTuple):
    """Recursive predictions and their input features, ordered by series and date."""

    series: np.ndarray
    dates: np.ndarray
    features: np.ndarray
    units: np.ndarray


def feature_matrix(
    pdf: pd.DataFrame, feature_cols: Sequence[str] = FEATURES
) -> np.ndarray:
    return np.ascontiguousarray(pdf[list(feature_cols)].to_numpy(float))


def fit_rows(
    pdf: pd.DataFrame,
    settings: BoostingSettings,
    feature_cols: Sequence[str] = FEATURES,
) -> tuple[BoostedTrees, np.ndarray]:
    """Fit one model per series on complete feature rows, and return the models with each feature's split gain."""
    return fit(
        feature_matrix(pdf, feature_cols),
        pdf["units_sold"].to_numpy(),
        pdf["series"].to_numpy(),
        settings,
    )


def predict_rows(
    model: BoostedTrees,
    pdf: pd.DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    trees: int | None = None,
) -> np.ndarray:
    return model.predict(
        feature_matrix(pdf, feature_cols), pdf["series"].to_numpy(), trees
    )


def forecast_recursively(
    model: BoostedTrees, batch: pd.DataFrame, horizon_days: int
) -> RecursiveForecast:
    """Forecast ``horizon_days`` days after each series' last date, assuming no promotions and flooring at 0.

    Each prediction is appended to the history unrounded. Means skip missing units, and any feature
    that is still missing is imputed with the mean of the full history.
    """
    grouped = batch.groupby("series")
    max_lookback = max(LOOKBACKS)
    num_series = grouped.ngroups
    last_dates = grouped.tail(1)["sale_date"].to_numpy("datetime64[D]")
    dates = pd.DatetimeIndex(
        (last_dates[:, None] + np.arange(1, horizon_days + 1)).ravel()
    )
    calendar_features = {
        "dow": dates.dayofweek,
        "month": dates.month,
        "is_weekend": dates.dayofweek >= SATURDAY,
    }
    features = np.zeros((num_series, horizon_days, len(FEATURES)))
    for name, values in calendar_features.items():
        features[:, :, FEATURES.index(name)] = np.reshape(
            values, (num_series, horizon_days)
        )

    units = np.hstack(
        [
            grouped.tail(max_lookback)["units_sold"]
            .to_numpy()
            .reshape(num_series, max_lookback),
            np.zeros((num_series, horizon_days)),
        ]
    )
    history_sum = grouped["units_sold"].sum().to_numpy()
    history_count = grouped["units_sold"].count().to_numpy()
    for step in range(horizon_days):
        step_features = features[:, step]
        for lookback in LOOKBACKS:
            recent_units = np.ma.masked_invalid(
                units[:, max_lookback + step - lookback : max_lookback + step]
            )
            step_features[:, FEATURES.index(f"lag_{lookback}")] = recent_units[
                :, 0
            ].filled(np.nan)
            step_features[:, FEATURES.index(f"roll_{lookback}_mean")] = (
                recent_units.mean(axis=1).filled(np.nan)
            )
        overall_mean = (history_sum + units[:, max_lookback:].sum(axis=1)) / (
            history_count + step
        )
        np.copyto(step_features, overall_mean[:, None], where=np.isnan(step_features))
        units[:, max_lookback + step] = np.maximum(
            model.predict(step_features, np.arange(num_series)), 0
        )
    return RecursiveForecast(
        np.arange(num_series).repeat(horizon_days),
        dates.date,
        features.reshape(num_series * horizon_days, -1),
        units[:, max_lookback:].ravel(),
    )
