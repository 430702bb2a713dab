"""Store per-series models in a table, so that they can be trained once and reused in later runs.

Each row is one model: its series key, cutoff and settings, and its trees as flat arrays.
"""

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType

from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.forecaster import has_split, eligible_feature_rows
from shelfcast.models.series_batches import repartition_by_series, repeat_series
from shelfcast.models.series_models import (
    ModelSpec,
    FittedModels,
    map_models,
    pack_series,
)
from shelfcast.operators.balance import join_facts
from shelfcast.operators.features import (
    FEATURES,
    complete_feature_rows,
    series_days_to_history,
    feature_table,
)
from shelfcast.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_KEY_SCHEMA,
    schema,
)
from shelfcast.settings import ForecastSettings

_TREES_SCHEMA = schema(
    split_features=ArrayType(INT),
    thresholds=ArrayType(DOUBLE),
    leaf_values=ArrayType(DOUBLE),
)
_FITTED_SCHEMA = schema(
    SERIES_KEY_SCHEMA, _TREES_SCHEMA, base=DOUBLE, training_rows=LONG
)
_SETTINGS_SCHEMA = schema(trees=INT, depth=INT, learning_rate=DOUBLE, min_leaf_rows=INT)
MODELS_SCHEMA = schema(_FITTED_SCHEMA, _SETTINGS_SCHEMA, cutoff=DATE)


def train_models(
    daily_sales: DataFrame,
    cutoff: Column,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train one model per series with enough history up to ``cutoff``, using only that history."""
    tree_fields = _TREES_SCHEMA.fieldNames()

    def serialise_models(batch: pd.DataFrame, fitted: FittedModels) -> pd.DataFrame:
        model = fitted.model
        trees = {
            name: list(getattr(model, name).reshape(len(model.base), -1))
            for name in tree_fields
        }
        return repeat_series(batch, 1).assign(
            base=model.base, training_rows=np.bincount(batch["series"]), **trees
        )

    rows = complete_feature_rows(
        eligible_feature_rows(
            series_days_to_history(daily_sales.where(col("sale_date") <= cutoff)),
            settings,
        )
    )
    hyperparameters = {
        name: lit(value) for name, value in asdict(settings.boosting).items()
    }
    models = map_models(
        pack_series(rows),
        [ModelSpec(has_split, settings.boosting)],
        serialise_models,
        _FITTED_SCHEMA,
    )
    return models.withColumns({**hyperparameters, "cutoff": cutoff}).to(MODELS_SCHEMA)


def score_new_days(daily_sales: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each series' days after its model's cutoff, one step ahead, without retraining."""
    tree_fields = _TREES_SCHEMA.fieldNames()

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def predict(row) -> np.ndarray:
            model = BoostedTrees(
                np.array([row.base]),
                *(getattr(row, name).reshape(1, row.trees, -1) for name in tree_fields),
            )
            features = row.features.reshape(-1, len(FEATURES))
            return model.predict(features, np.zeros(len(features), int))

        for batch in batches:
            scored = batch.assign(
                prediction=[predict(row) for row in batch.itertuples()]
            )
            yield scored[
                [*SERIES_DAY_KEY, "training_rows", "actual_units", "prediction"]
            ]

    # Collect each series' new days into one row, so that the join does not duplicate its model for every day.
    new_days = (
        complete_feature_rows(
            feature_table(repartition_by_series(series_days_to_history(daily_sales)))
        )
        .where(col("sale_date") > models.agg(F.min("cutoff")).scalar())
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(
                struct("sale_date", "units_sold", array(*FEATURES).alias("features"))
            ).alias("days")
        )
    )
    scoring_input = (
        join_facts(new_days, models, SERIES_KEY)
        .withColumn(
            "days", F.filter("days", lambda day: day["sale_date"] > col("cutoff"))
        )
        .where(size("days") > 0)
        .select(
            *_FITTED_SCHEMA.fieldNames(),
            "trees",
            col("days.sale_date").alias("sale_date"),
            col("days.units_sold").alias("actual_units"),
            flatten("days.features").alias("features"),
        )
    )
    array_fields = {
        "sale_date": ArrayType(DATE),
        "actual_units": ArrayType(DOUBLE),
        "prediction": ArrayType(DOUBLE),
    }
    return (
        scoring_input.mapInPandas(
            score_batches, schema(SERIES_KEY_SCHEMA, training_rows=LONG, **array_fields)
        )
        .select(*SERIES_KEY, "training_rows", inline(arrays_zip(*array_fields)))
        .select(*SERIES_DAY_KEY, "training_rows", "actual_units", "prediction")
    )
