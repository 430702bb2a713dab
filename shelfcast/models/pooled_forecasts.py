"""Forecasts from the pooled model shared by all series.

Each forecast has two origins: a *live* origin at the latest date, and a *backtest* origin one horizon
earlier that can be evaluated against ``actual_units``. All forecasts assume no promotions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    signum,
    sqrt,
)

from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.models.pooled import (
    ORIGIN_SERIES_KEYS,
    fit_pooled,
    assign_to_serving_origins,
    shrink,
)
from shelfcast.models.ridge import fit_grouped_ridge
from shelfcast.operators.balance import join_lookup
from shelfcast.operators.features import LOOKBACKS
from shelfcast.settings import HORIZON_DAYS, ForecastSettings
from shelfcast.workspace import materialize

# The live origin and the backtest origin.
SERVED_ORIGINS = 2
# Minimum days of history required to fit a per-series boosted model.
OWN_MODEL_DAYS = ForecastSettings().min_complete_rows + max(LOOKBACKS)

# Each quantile's probability and standard normal z-score, which is the prior when residuals are scarce.
QUANTILES = {"p10": (0.1, -1.2816), "p50": (0.5, 0.0), "p90": (0.9, 1.2816)}
# Volume band boundaries in daily units. Each band has its own residual distribution.
VOLUME_BANDS = (0.5, 2.0, 8.0)


def _is_served() -> Column:
    return col("periods_back") < SERVED_ORIGINS


def _signed_log(level: Column) -> Column:
    """Apply a signed log1p transform, which is also defined for a series with more returns than sales."""
    return signum(level) * log1p(F.abs(level))


def global_model_forecast(
    sales: DataFrame,
    training_periods: int = 3,
    min_days: int = 14,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast every series with one model per origin. ``is_live`` marks the latest origin's rows.

    On top of the store and product effects, a ridge regression is fitted across all series on the
    preceding ``training_periods`` horizons. It weights the short-, medium- and long-term levels, along
    with the recent trends of the series' store and of its product across all stores.
    """
    pooled_fit = fit_pooled(sales, SERVED_ORIGINS + training_periods, horizon_days)
    short, middle, long = (col(f"level_{name}") for name in ("short", "middle", "long"))
    series_df = pooled_fit.levels.filter(col("history_days") >= min_days)
    for dimension in "store_id", "product_id":
        trend = coalesce_zero(ratio(F.sum(short - middle), F.sum(middle)))
        trends_df = pooled_fit.levels.groupBy("origin", dimension).agg(
            trend.alias(f"{dimension}_movement")
        )
        series_df = join_lookup(series_df, trends_df, ["origin", dimension])

    # High- and low-volume series share coefficients, so rows are scaled to similar variance. Residuals
    # are heavy-tailed, so rows far from the level in either direction are also downweighted.
    residual = col("actual_units") / col("pattern") - middle
    magnitude = 1 + F.abs(middle)
    scale = col("pattern") / sqrt(magnitude + residual * residual / magnitude)
    horizon_fraction = datediff("forecast_date", "origin") / horizon_days
    features = [
        short - middle,
        (short - middle) * horizon_fraction,
        long - middle,
        middle * col("store_id_movement"),
        middle * col("product_id_movement"),
    ]
    horizon_df = materialize(pooled_fit.over_horizon(series_df))
    coefficients_df = fit_grouped_ridge(
        assign_to_serving_origins(
            horizon_df.filter("is_plain_day"), SERVED_ORIGINS, training_periods
        ),
        "periods_back",
        [feature * scale for feature in features],
        residual * scale,
        penalties=[10.0] * len(features),
    )
    correction = sum(
        feature * col("coefficients")[index] for index, feature in enumerate(features)
    )
    forecast = greatest((middle + coalesce_zero(correction)) * col("pattern"), lit(0.0))
    return (
        # Safe to broadcast: one row of coefficients per origin.
        horizon_df.filter(_is_served())
        .join(broadcast(coefficients_df), "periods_back", "left")
        .select(
            *ORIGIN_SERIES_KEYS,
            "forecast_date",
            "actual_units",
            forecast.alias("forecast_units"),
            (col("periods_back") == 0).alias("is_live"),
        )
    )


def forecast_intervals(
    sales: DataFrame,
    training_periods: int = 2,
    min_days: int = OWN_MODEL_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast demand quantiles (``p10``, ``p50``, ``p90``) for risk-based inventory planning.

    The quantiles come from the same model's residuals over the preceding ``training_periods``
    horizons, standardised by each series' noise and estimated separately for each volume band.
    """
    pooled_fit = fit_pooled(sales, SERVED_ORIGINS + training_periods, horizon_days)
    point_forecast = col("level_middle") * col("pattern")
    horizon_df = materialize(
        pooled_fit.over_horizon(
            pooled_fit.levels.filter(col("history_days") >= min_days)
        ).select(
            *ORIGIN_SERIES_KEYS,
            "periods_back",
            "forecast_date",
            "actual_units",
            point_forecast.alias("centre"),
            (F.abs(point_forecast) * coalesce_zero("noise")).alias("spread"),
            sum(
                (point_forecast > boundary).cast("int") for boundary in VOLUME_BANDS
            ).alias("band"),
        )
    )
    # The quantile sketch processes every residual and has a relative rank error of at most 1/10,000.
    scaled_residual = (col("actual_units") - col("centre")) / col("spread")
    offsets = percentile_approx(
        scaled_residual, [probability for probability, _ in QUANTILES.values()], 10_000
    )
    quantiles_df = (
        assign_to_serving_origins(
            horizon_df.filter(col("spread") > 0), SERVED_ORIGINS, training_periods
        )
        .groupBy("periods_back", "band")
        .agg(count("*").alias("errors"), offsets.alias("offsets"))
    )

    def estimate_quantile(index: int, z_score: float) -> Column:
        offset = shrink(
            coalesce_zero(col("offsets")[index]),
            coalesce_zero("errors"),
            lit(z_score),
            prior_evidence=20,
        )
        return greatest(col("centre") + offset * col("spread"), lit(0.0))

    return (
        # Safe to broadcast: one row of quantiles per origin and band.
        horizon_df.filter(_is_served())
        .join(broadcast(quantiles_df), ["periods_back", "band"], "left")
        .select(
            *ORIGIN_SERIES_KEYS,
            "forecast_date",
            "actual_units",
            *(
                estimate_quantile(index, z_score).alias(name)
                for index, (name, (_, z_score)) in enumerate(QUANTILES.items())
            ),
        )
    )


def cold_start_forecast(
    sales: DataFrame,
    max_days: int = OWN_MODEL_DAYS - 1,
    prior_days: float = 0.25,
    horizon_days: int = HORIZON_DAYS,
    live_only: bool = False,
) -> DataFrame:
    """Forecast series with too little history for a per-series model.

    Each series uses its store's weekday pattern. Its level is shrunk towards a prior, weighted as
    ``prior_days`` days of sales: the product's level in established series, multiplied by the store
    effect across its established products. ``live_only`` keeps only the latest origin's rows.
    """
    pooled_fit = fit_pooled(sales, SERVED_ORIGINS, horizon_days, live_only)
    log_level = _signed_log(col("level_middle"))
    established_df = pooled_fit.levels.filter(
        col("history_days") > max_days
    ).withColumn("size", log_level)
    product_levels_df = established_df.groupBy("origin", "product_id").agg(
        avg("size").alias("product_size")
    )
    store_effects_df = (
        join_lookup(established_df, product_levels_df, ["origin", "product_id"])
        .groupBy("origin", "store_id")
        .agg(
            (F.sum(col("size") - col("product_size")) / (count("*") + 1)).alias(
                "store_strength"
            )
        )
    )
    cold_start_df = pooled_fit.levels.filter(col("history_days") <= max_days)
    cold_start_df = join_lookup(
        cold_start_df, product_levels_df, ["origin", "product_id"], "left"
    )
    cold_start_df = join_lookup(
        cold_start_df, store_effects_df, ["origin", "store_id"], "left"
    )
    prior = coalesce(col("product_size") + coalesce_zero("store_strength"), log_level)
    level = greatest(
        expm1(shrink(log_level, col("evidence_middle"), prior, prior_days)), lit(0.0)
    )
    return pooled_fit.over_horizon(cold_start_df.withColumn("level", level)).select(
        *ORIGIN_SERIES_KEYS,
        "forecast_date",
        col("history_days").cast("int"),
        "actual_units",
        (col("level") * col("pattern")).alias("forecast_units"),
    )
