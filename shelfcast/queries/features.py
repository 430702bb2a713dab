"""Queries for each feature engineering step, from daily demand to the train/validation split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub

from shelfcast.operators import drift, features
from shelfcast.operators.balance import spread
from shelfcast.operators.demand import daily_demand, last_sale_date
from shelfcast.schemas import DAILY_KEY, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.settings import HORIZON_DAYS
from shelfcast.sources import tables


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units and promotion flag per daily row, which are the forecaster's only inputs."""
    return features.daily_demand_to_history(daily_demand(tables.sales(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weekday, month and weekend flag to the model input."""
    return features.calendar_features(model_input(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add units lagged by 7 and 14 rows to the model input."""
    return features.lag_features(model_input(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means over the previous 7 and 14 rows to the model input."""
    return features.rolling_features(model_input(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and the eight model features for every daily row."""
    return features.feature_table(model_input(spark, data_dir))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose label and eight features are all non-null."""
    return features.complete_feature_rows(feature_table(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series have the 60 complete rows required for training."""
    return features.series_eligibility(feature_table(spark, data_dir))


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feature rows of the eligible series, as passed to the training tasks."""
    return features.eligible_series(feature_table(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each eligible series into training and validation sets, holding out the last 14 rows."""
    history = features.daily_demand_to_history(
        daily_demand(spread(tables.sales(spark, data_dir), SERIES_DAY_KEY))
    )
    feature_rows = features.feature_table(spread(history, SERIES_KEY))
    return features.holdout_split(feature_rows).select(
        *DAILY_KEY, "units_sold", "split"
    )


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature row for the day after each series ends."""
    return features.next_step_features(model_input(spark, data_dir))


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 14 dates following the last date of each series."""
    return features.forecast_horizon(tables.sales(spark, data_dir))


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags and rolling means by calendar day, so that gaps do not shift the weekday."""
    return features.calendar_day_features(tables.sales(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between each series' last 14 days and its history, to identify models that need retraining."""
    cutoff = date_sub(last_sale_date(tables.sales(spark, data_dir)), HORIZON_DAYS)
    return drift.feature_drift(feature_table(spark, data_dir), cutoff)
