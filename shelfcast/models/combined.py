"""Combined forecasting pipelines: forecast value added, unconstrained demand and full-assortment orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_list,
    count,
    datediff,
    inline,
    lit,
    struct,
)

from shelfcast.functions.exact import coalesce_zero, safe_divide
from shelfcast.functions.windows import series_window, whole
from shelfcast.models.diagnostics import backtest_from_origin
from shelfcast.models.forecaster import demand_forecast, eligible_feature_rows
from shelfcast.models.pooled_forecasts import cold_start_forecast
from shelfcast.models.series_batches import repartition_by_series
from shelfcast.models.series_models import pack_series
from shelfcast.operators.balance import join_facts
from shelfcast.operators.demand import last_sale_date, series_days
from shelfcast.operators.features import series_days_to_history
from shelfcast.operators.replenishment import build_forecast_plans, with_reorder_point
from shelfcast.operators.stockouts import with_lost_units
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, UNITS_TOTAL_TYPE
from shelfcast.settings import HORIZON_DAYS, ForecastSettings, ReorderPolicy


def forecast_value_added(
    sales_df: DataFrame,
    issued_df: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compare the MAE of the boosted forecast and the planners' forecast (``issued_df``) for each series.

    The model is backtested from every issue date at which the series had enough history, and both
    forecasts are scored on all days of that plan that have actuals. ``error_saved`` is the model's
    relative error reduction over the planners.
    """
    planned_df = (
        issued_df.filter(
            col("forecast_units").isNotNull()
            & (col("forecast_date") > col("issue_date"))
        )
        .select(
            *SERIES_KEY,
            "issue_date",
            "forecast_date",
            col("forecast_units").cast("double")
        )
        .toDF(*SERIES_KEY, "origin", "sale_date", "planned_units")
        .distinct()
    )
    spans_df = planned_df.groupBy(*SERIES_KEY, "origin").agg(
        F.max("sale_date").alias("plan_end")
    )
    spans_df = spans_df.groupBy(*SERIES_KEY).agg(
        collect_list(struct("origin", "plan_end")).alias("spans")
    )
    # Shuffle and sort the history once, before duplicating it for each issue date.
    series_df = join_facts(
        pack_series(
            eligible_feature_rows(
                series_days_to_history(series_days(sales_df)), settings
            )
        ),
        spans_df,
        SERIES_KEY,
    )
    backtest_df = backtest_from_origin(
        series_df.select(*SERIES_KEY, "rows", inline("spans")),
        col("plan_end"),
        settings,
    )
    return (
        join_facts(backtest_df, planned_df, ["origin", *SERIES_DAY_KEY])
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("days"),
            avg(F.abs(col("forecast_units") - col("actual_units"))).alias("model_mae"),
            avg(F.abs(col("planned_units") - col("actual_units"))).alias("planner_mae"),
        )
        .withColumn(
            "error_saved", 1 - safe_divide(col("model_mae"), col("planner_mae"))
        )
    )


def unconstrained_forecast(
    daily_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast unconstrained demand by adding units lost to stockouts back before fitting the boosted model.

    A model trained on stockout-censored sales underforecasts, and its orders cause further stockouts.
    """
    demand = (col("units") + coalesce_zero("lost_units")).cast(UNITS_TOTAL_TYPE)
    return demand_forecast(
        series_days_to_history(
            with_lost_units(repartition_by_series(daily_df)).withColumn("units", demand)
        ),
        settings,
    )


def whole_range_orders(
    sales_df: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Return a reorder recommendation for every active series, with the forecast ``method`` used.

    The boosted forecaster skips series with too little history, so these use the cold start forecast.
    A series is active if its latest record is less than one horizon old. Every plan covers the horizon after
    the latest sale date in the data, so a series with no recent records is first forecast across that gap.
    """
    as_of_date = last_sale_date(sales_df)
    forecast_date = col("forecast_date")
    series_end = F.max("sale_date").over(whole(series_window()))
    history_df = repartition_by_series(
        series_days_to_history(series_days(sales_df))
    ).withColumn("silent_days", datediff(as_of_date, series_end))
    extended_settings = ForecastSettings(horizon_days=2 * HORIZON_DAYS - 1)
    boosted_df = (
        demand_forecast(
            history_df.filter(col("silent_days") < HORIZON_DAYS), extended_settings
        )
        .filter(datediff(forecast_date, as_of_date).between(1, HORIZON_DAYS))
        .withColumn("method", lit("boosted"))
    )
    cold_start_df = cold_start_forecast(sales_df, live_only=True).select(
        *SERIES_KEY,
        forecast_date,
        bround("forecast_units", 1).alias("forecast_units"),
        lit("cold_start").alias("method")
    )
    plans_df = build_forecast_plans(
        boosted_df.unionByName(cold_start_df), carry=["method"]
    )
    return with_reorder_point(plans_df, policy).select(
        *SERIES_KEY,
        col("steps")[0]["method"].alias("method"),
        "recommended_reorder_qty",
        "reorder_before"
    )
