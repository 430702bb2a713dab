"""Separate training and scoring jobs that share a model store."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.models.model_store import MODELS_SCHEMA, score_new_days, train_models
from shelfcast.operators.demand import series_days
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import ForecastSettings
from shelfcast.sources.stored_table import StoredTable


def get_model_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, MODELS_SCHEMA, SERIES_KEY)


def train_and_save(
    sales: DataFrame,
    cutoff: Column,
    folder: str,
    settings: ForecastSettings = ForecastSettings(),
) -> None:
    """Train models on the sales up to ``cutoff`` and overwrite the model store."""
    get_model_table(sales.sparkSession, folder).replace(
        train_models(series_days(sales), cutoff, settings)
    )


def score_with_saved_models(sales: DataFrame, folder: str) -> DataFrame:
    """Score the days after each saved model's training cutoff."""
    return score_new_days(
        series_days(sales), StoredTable.open(sales.sparkSession, folder).read()
    )
