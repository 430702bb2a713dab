"""Forecasting queries: per-series boosted models, the global model and lightweight baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from shelfcast.models import (
    combined,
    diagnostics,
    forecaster,
    pooled_forecasts,
    reconciliation,
    selection,
    smoothing,
)
from shelfcast.operators import accuracy
from shelfcast.operators.balance import ensure_min_partitions
from shelfcast.operators.demand import last_sale_date, series_days
from shelfcast.operators.features import daily_demand_to_history
from shelfcast.plans import nightly, retrain, saved_models
from shelfcast.plans.dashboard import build_forecast_chart
from shelfcast.plans.end_to_end import run_end_to_end
from shelfcast.plans.forecast_run import run_forecast
from shelfcast.queries.demand import daily_demand
from shelfcast.schemas import LABEL_COLUMNS, SERIES_KEY
from shelfcast.settings import HORIZON_DAYS
from shelfcast.sources import tables
from shelfcast.sources.result_csv import write_csv
from shelfcast.sources.sales_csv import write_sales_csv
from shelfcast.workspace import (
    materialize,
    new_run_folder,
    new_table_name,
    scratch_folder,
)


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_demand_to_history(daily_demand(spark, data_dir))


def _load_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_days(tables.sales(spark, data_dir))


def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecaster, write its three outputs and return error metrics and reorder recommendations per series."""
    _, metrics, recommendations = run_forecast(
        daily_demand(spark, data_dir), new_run_folder(spark, "forecast_run")
    )
    columns = dict.fromkeys(
        [*SERIES_KEY, *LABEL_COLUMNS, *metrics.columns, *recommendations.columns]
    )
    return metrics.join(recommendations, list(SERIES_KEY)).select(*columns)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales as CSV, run the full pipeline on those files and return a summary per store."""
    folder = new_run_folder(spark, "end_to_end")
    with scratch_folder(spark) as csv_folder:
        write_sales_csv(
            ensure_min_partitions(tables.sales(spark, data_dir)), csv_folder
        )
        run = run_end_to_end(
            spark, csv_folder, folder, new_table_name(), home=f"{folder}/catalog"
        )
    return run.store_summary()


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the nightly state, ingest new files and corrections, and report the changes per series."""
    folder = new_run_folder(spark, "nightly")
    state = nightly.NightlyState(
        spark, folder, new_table_name(), home=f"{folder}/catalog"
    )
    state.start(tables.sales(spark, data_dir))
    initial_summary = state.series_summary()
    state.refresh(
        tables.table_path(data_dir, "sales_csv_lines"),
        tables.table_path(data_dir, "sales_corrections"),
    )
    return nightly.series_changes(initial_summary, state.series_summary())


def model_forecast_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a forecast run and chart each series' last 60 days of actuals against the saved forecast."""
    folder = new_run_folder(spark, "forecast_run")
    run_forecast(daily_demand(spark, data_dir), folder)
    return build_forecast_chart(tables.sales(spark, data_dir), folder)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a boosted model per series and predict its last 14 complete rows one step ahead."""
    return forecaster.holdout_predictions(_load_history(spark, data_dir))


def accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the series by their boosted model's validation error, lowest first."""
    return accuracy.accuracy_ranking(
        forecaster.validation_metrics(holdout_predictions(spark, data_dir))
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per series with its boosted model and write the forecast CSV."""
    forecast = materialize(forecaster.demand_forecast(_load_history(spark, data_dir)))
    write_csv(forecast, new_run_folder(spark, "forecast"))
    return forecast


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the boosted 14-day forecast against actuals, with cutoffs 14 and 28 days before the latest sale date."""
    sales = tables.sales(spark, data_dir)
    return diagnostics.recursive_backtest(series_days(sales), last_sale_date(sales))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on all but the last 14 days, then load them to score those days."""
    sales = tables.sales(spark, data_dir)
    model_folder = new_run_folder(spark, "models")
    saved_models.train_and_save(
        sales, date_sub(last_sale_date(sales), HORIZON_DAYS), model_folder
    )
    return saved_models.score_with_saved_models(sales, model_folder)


def changed_series_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a forecast for every series, then refit only those affected by corrections."""
    sales = tables.sales(spark, data_dir)
    table = retrain.get_forecast_table(spark, new_run_folder(spark, "forecasts"))
    retrain.forecast_new_sales(table, sales)
    retrain.retrain_corrected_series(table, sales, tables.corrections(spark, data_dir))
    return (
        table.read()
        .withColumn("retrained", col("revision").isNotNull())
        .drop("revision", "sales_state")
    )


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six hyperparameter combinations for each series' boosted model and save the best per series."""
    trials = materialize(diagnostics.model_tuning(_load_series_days(spark, data_dir)))
    tables.save(
        trials.filter("is_best").select(*SERIES_KEY, "depth", "trees", "mae"),
        new_run_folder(spark, "tuned"),
    )
    return trials


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative feature importances of each series' boosted model."""
    return diagnostics.feature_importance(_load_series_days(spark, data_dir))


def promotion_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which of the next 14 days has the highest promotion uplift in units for each series."""
    return diagnostics.promotion_timing(_load_series_days(spark, data_dir))


def model_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the model's prediction and flag large residuals."""
    return diagnostics.model_anomalies(_load_series_days(spark, data_dir))


def global_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days with one model across all stores and products, and write the live forecast."""
    forecast = materialize(
        pooled_forecasts.global_model_forecast(tables.sales(spark, data_dir))
    )
    tables.save(
        forecast.filter("is_live").drop("is_live", "actual_units"),
        new_run_folder(spark, "global_forecast"),
    )
    return forecast.drop("is_live")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of demand with a central estimate and a prediction interval."""
    return pooled_forecasts.forecast_intervals(tables.sales(spark, data_dir))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the series with too little history for their own model, using data from similar series."""
    return pooled_forecasts.cold_start_forecast(tables.sales(spark, data_dir))


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the boosted model and the planner forecasts per series over the same dates."""
    return combined.forecast_value_added(
        tables.sales(spark, data_dir), tables.planner_forecasts(spark, data_dir)
    )


def unconstrained_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of demand per series after imputing the sales lost to stockouts."""
    return combined.unconstrained_forecast(_load_series_days(spark, data_dir))


def whole_range_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an order for every active series, including cold-start series."""
    return combined.whole_range_orders(tables.sales(spark, data_dir))


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the boosted model against two baselines and write the best model's forecast for each series."""
    forecast = materialize(selection.best_model_forecast(tables.sales(spark, data_dir)))
    write_csv(
        forecast.select(*SERIES_KEY, "forecast_date", "method", "forecast_units"),
        new_run_folder(spark, "forecast"),
    )
    return forecast


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest series forecasts with store, product and chain forecasts, so that all levels add up."""
    return reconciliation.reconciled_forecast(
        tables.planner_forecasts(spark, data_dir), tables.sales(spark, data_dir)
    )


def recursive_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days for any series without training, using each prediction as input to the next step."""
    return smoothing.recursive_baseline_forecast(_load_series_days(spark, data_dir))


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per series using exponential smoothing with weekly seasonality."""
    return smoothing.smoothing_forecast(_load_series_days(spark, data_dir))


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily demand rate of slow movers from their demand sizes and inter-demand intervals."""
    return smoothing.intermittent_forecast(_load_series_days(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest two naive 14-day forecasts over the full history as a benchmark for other models."""
    return accuracy.baseline_backtest(tables.sales(spark, data_dir))
