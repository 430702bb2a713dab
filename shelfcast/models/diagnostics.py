"""Backtesting, tuning, feature importance, what-if analysis and anomaly detection for the per-series boosted model.

Inputs are daily series data, in which every row after a series' first 14 has complete features.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    concat,
    date_add,
    date_sub,
    exists,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from shelfcast.functions.calendar import is_festive
from shelfcast.functions.exact import ratio
from shelfcast.functions.windows import series_window
from shelfcast.models.forecaster import (
    VALIDATION,
    forecast_batch,
    has_split,
    is_training,
    eligible_feature_rows,
    select_boundary_rows,
)
from shelfcast.models.recursion import (
    feature_matrix,
    fit_rows,
    predict_rows,
    forecast_recursively,
)
from shelfcast.models.series_batches import map_series, repeat_series
from shelfcast.models.series_models import (
    ModelSpec,
    FittedModels,
    map_models,
    pack_series,
)
from shelfcast.operators.features import (
    FEATURES,
    complete_feature_rows,
    series_days_to_history,
)
from shelfcast.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_KEY_SCHEMA,
    TEXT,
    UNITS_TOTAL_TYPE,
    schema,
)
from shelfcast.settings import BoostingSettings, ForecastSettings

# A residual RMSE below this is rounding noise, so the series' anomaly scores are set to 0.
MIN_RESIDUAL_SPREAD = 1e-6


def recursive_backtest(
    daily_df: DataFrame,
    last_date: Column,
    n_origins: int = 2,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run a rolling-origin backtest of the recursive forecast, with origins one horizon apart.

    One-step validation uses actual lags and so understates the error; this measures the multi-step error
    that planners see. A series is included if it has a record on the origin date and enough history.
    """
    horizon = settings.horizon_days
    origin = col("origin")
    series_df = (
        pack_series(eligible_feature_rows(series_days_to_history(daily_df), settings))
        .withColumn("periods_back", explode(sequence(lit(1), lit(n_origins))))
        .withColumn("origin", date_sub(last_date, col("periods_back") * horizon))
        .where(array_contains("rows.sale_date", origin))
    )
    return backtest_from_origin(
        series_df.drop("periods_back"), date_add(origin, horizon), settings
    )


def backtest_from_origin(
    series_df: DataFrame, end_date: Column, settings: ForecastSettings
) -> DataFrame:
    """Fit each packed series with enough history on the rows up to its ``origin`` and forecast to ``end_date``."""
    origin = col("origin")

    def is_training_row(row: Column) -> Column:
        return has_split(row) & (row["sale_date"] <= origin)

    def is_test_row(row: Column) -> Column:
        return (row["sale_date"] > origin) & (row["sale_date"] <= col("end"))

    eligible_df = (
        series_df.select(*SERIES_KEY, "origin", end_date.alias("end"), "rows")
        .where(size(F.filter("rows", is_training_row)) >= settings.min_complete_rows)
        .where(exists("rows", is_test_row))
    )
    # Bind the past rows to a lambda argument so the filter is evaluated once, however often they are referenced.
    past_rows = F.filter("rows", lambda row: row["sale_date"] <= origin)
    scoring_rows = concat(
        transform(array(past_rows), lambda rows: select_boundary_rows(rows))[0],
        F.filter("rows", is_test_row),
    )

    def backtest_batch(batch: pd.DataFrame, fitted: FittedModels) -> pd.DataFrame:
        is_past = batch["sale_date"] <= batch["origin"]
        past, future = batch[is_past], batch[~is_past]
        starts, ends = (
            part.groupby("series")["sale_date"].last().to_numpy("datetime64[D]")
            for part in (past, future)
        )
        forecast = forecast_batch(past, fitted, (ends - starts).max().item().days)
        matched = future.merge(
            forecast[["series", "sale_date", "prediction"]], on=["series", "sale_date"]
        )
        return matched.rename(
            columns={"units_sold": "actual_units", "prediction": "forecast_units"}
        )

    output_schema = schema(
        schema(origin=DATE),
        SERIES_KEY_SCHEMA,
        sale_date=DATE,
        actual_units=DOUBLE,
        forecast_units=DOUBLE,
    )
    return map_models(
        eligible_df,
        [ModelSpec(is_training_row, settings.boosting)],
        backtest_batch,
        output_schema,
        scoring_rows,
    )


def model_tuning(
    daily_df: DataFrame,
    depths: Sequence[int] = (2, 3),
    tree_counts: Sequence[int] = (50, 100, 200),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Grid search depth and tree count by validation MAE per series; ``is_best`` prefers smaller models on ties.

    A model with fewer trees is a prefix of one with more, so each depth is fitted only once.
    """

    def evaluate_grid(
        batch: pd.DataFrame, *models_by_depth: FittedModels
    ) -> pd.DataFrame:
        holdout = batch[batch["split"] == VALIDATION]
        trials = []
        for depth, (model, _) in zip(depths, models_by_depth):
            for n_trees in tree_counts:
                errors = (
                    predict_rows(model, holdout, trees=n_trees) - holdout["units_sold"]
                )
                scored = holdout.assign(mae=errors.abs()).groupby(
                    list(SERIES_KEY), as_index=False
                )
                trials.append(
                    scored.agg({"mae": "mean", "units_sold": "sum"}).assign(
                        depth=depth, trees=n_trees
                    )
                )
        return pd.concat(trials)

    series_df = pack_series(
        complete_feature_rows(
            eligible_feature_rows(series_days_to_history(daily_df), settings)
        )
    )
    specs = [
        ModelSpec(
            is_training, replace(settings.boosting, depth=depth, trees=max(tree_counts))
        )
        for depth in depths
    ]
    output_schema = schema(
        SERIES_KEY_SCHEMA, depth=INT, trees=INT, units_sold=DOUBLE, mae=DOUBLE
    )
    trials_df = map_models(series_df, specs, evaluate_grid, output_schema)
    return trials_df.select(
        *SERIES_KEY,
        "depth",
        "trees",
        ratio(
            col("units_sold").cast(UNITS_TOTAL_TYPE), lit(settings.holdout_rows)
        ).alias("avg_daily_units"),
        "mae",
        (row_number().over(series_window(["mae", "trees", "depth"])) == 1).alias(
            "is_best"
        ),
    )


def feature_importance(
    daily_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each feature's share of the total split gain per series, or all zeros if the model has no gain."""

    def compute_importance(batch: pd.DataFrame, fitted: FittedModels) -> pd.DataFrame:
        feature_gains = fitted.removed
        total_gain = feature_gains.sum(axis=1, keepdims=True)
        return repeat_series(batch, len(FEATURES)).assign(
            feature=np.tile(FEATURES, len(feature_gains)),
            training_rows=np.bincount(batch["series"]).repeat(len(FEATURES)),
            importance=(
                feature_gains / np.where(total_gain > 0, total_gain, 1)
            ).ravel(),
        )

    features_df = complete_feature_rows(
        eligible_feature_rows(series_days_to_history(daily_df), settings)
    )
    output_schema = schema(
        SERIES_KEY_SCHEMA, feature=TEXT, training_rows=LONG, importance=DOUBLE
    )
    return map_models(
        pack_series(features_df),
        [ModelSpec(has_split, settings.boosting)],
        compute_importance,
        output_schema,
    )


def promotion_timing(
    daily_df: DataFrame,
    min_promoted_days: int = 5,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast each date in the horizon both without a promotion and with only that date promoted.

    ``is_best`` marks the date with the largest uplift. Series with fewer than ``min_promoted_days``
    promoted days are excluded, as they have too little data to learn the effect.
    """

    def simulate_promotions(batch: pd.DataFrame, fitted: FittedModels) -> pd.DataFrame:
        model = fitted.model
        baseline = forecast_recursively(model, batch, settings.horizon_days)
        promoted_features = baseline.features.copy()
        promoted_features[:, FEATURES.index("on_promotion")] = 1
        return repeat_series(batch, settings.horizon_days).assign(
            forecast_date=baseline.dates,
            base_units=baseline.units,
            promoted_units=np.maximum(
                model.predict(promoted_features, baseline.series), 0
            ),
        )

    promoted_days = size(F.filter("rows.on_promotion", lambda flag: flag == 1))
    series_df = pack_series(
        eligible_feature_rows(series_days_to_history(daily_df), settings)
    ).where(promoted_days >= min_promoted_days)
    output_schema = schema(
        SERIES_KEY_SCHEMA, forecast_date=DATE, base_units=DOUBLE, promoted_units=DOUBLE
    )
    scenarios_df = map_models(
        series_df,
        [ModelSpec(has_split, settings.boosting)],
        simulate_promotions,
        output_schema,
    )
    uplift_window = series_window(
        [(col("promoted_units") - col("base_units")).desc(), "forecast_date"]
    )
    return scenarios_df.withColumn("is_best", row_number().over(uplift_window) == 1)


def _occasion_lift(batch: pd.DataFrame, learn_from: np.ndarray) -> np.ndarray:
    """Return each row's combined multiplicative lift from weekends, promotions and festivals.

    Lifts are fitted per series on the ``learn_from`` rows by ridge regression on log absolute units, to damp outliers.
    """
    design = feature_matrix(
        batch.assign(always=1), ["always", "is_weekend", "on_promotion", "is_festive"]
    )
    abs_units = batch["units_sold"].abs()
    series = batch["series"].to_numpy()
    # Offset by about a tenth of the median units to avoid log(0) on days without sales.
    offset = 0.1 * (
        1
        + abs_units[learn_from].groupby(series[learn_from]).median().to_numpy()[series]
    )
    train_design = design * learn_from[:, None]
    starts = np.searchsorted(series, np.unique(series))
    gram = np.add.reduceat(
        train_design[:, :, None] * train_design[:, None, :], starts
    ) + np.diag([0, 0.5, 0.5, 0.5])
    moments = np.add.reduceat(
        train_design * np.log(abs_units.to_numpy() + offset)[:, None], starts
    )
    log_lifts = np.linalg.solve(gram, moments[:, :, None])[series, 1:, 0]
    return np.exp((design[:, 1:] * log_lifts).sum(axis=1))


def model_anomalies(
    daily_df: DataFrame,
    threshold: float = 3.0,
    settings: ForecastSettings = ForecastSettings(
        boosting=BoostingSettings(trees=60, min_leaf_rows=20)
    ),
) -> DataFrame:
    """Detect anomalous days from model residuals, so that promotions and festivals do not trigger alerts.

    A model trained on an outlier would learn to predict it, so each series is split into two folds of
    alternating days and scored out of fold. Trees cannot learn days on which rare events coincide, so
    the weekend, promotion and festival lifts are divided out first. The adjusted series needs only a
    small model; a larger one would overfit and cause false positives.
    """
    feature_names = [*FEATURES, "is_festive"]
    boosting = settings.boosting

    def predict_out_of_fold(batch: pd.DataFrame) -> pd.DataFrame:
        is_odd = (batch.groupby("series").cumcount().to_numpy() & 1).astype(bool)
        expected = np.empty(len(batch))
        for is_test in is_odd, ~is_odd:
            lift = _occasion_lift(batch, learn_from=~is_test)
            model, _ = fit_rows(
                batch.assign(units_sold=batch["units_sold"] / lift)[~is_test],
                boosting,
                feature_names,
            )
            expected[is_test] = (
                predict_rows(model, batch[is_test], feature_names) * lift[is_test]
            )
        return batch.assign(
            units=batch["units_sold"], expected_units=np.maximum(expected, 0)
        )

    features_df = complete_feature_rows(
        eligible_feature_rows(series_days_to_history(daily_df), settings)
    ).withColumn("is_festive", is_festive(col("sale_date")).cast("int"))
    expected_df = map_series(
        features_df,
        predict_out_of_fold,
        schema(SERIES_KEY_SCHEMA, sale_date=DATE, units=DOUBLE, expected_units=DOUBLE),
    )
    residual = col("units") - col("expected_units")
    rmse = sqrt(avg(residual * residual).over(Window.partitionBy(*SERIES_KEY)))
    score = when(rmse >= MIN_RESIDUAL_SPREAD, ratio(residual, rmse)).otherwise(0.0)
    return expected_df.select(
        *SERIES_DAY_KEY, "units", "expected_units", score.alias("score")
    ).withColumn("is_anomaly", F.abs("score") > threshold)
