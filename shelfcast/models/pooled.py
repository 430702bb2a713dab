"""Pooled demand model shared by all series:

    units = series level x store weekday effect x product occasion effect

An occasion is an ordinary day, a promotion, a festive day, a festive promotion or a stockout. Effects are
estimated from all series of a store or product and shrunk toward the chain-wide effect where data is sparse.
Levels are exponentially weighted averages of effect-adjusted demand, with short, middle and long half-lives.

The model is fitted at several forecast *origins* at once: the latest date and earlier ones, a horizon
apart. No fit uses data after its origin, so the earlier fits serve as backtests for estimating error.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    sqrt,
    weekday,
    when,
)

from shelfcast.functions.calendar import dates_after, is_festive
from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.functions.windows import series_window
from shelfcast.operators.balance import join_facts
from shelfcast.operators.demand import last_sale_date, recent_sales, series_days
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import HORIZON_DAYS
from shelfcast.workspace import materialize, run_concurrently

# Half-life, in days, of the exponential decay for each level.
HALF_LIVES = {"short": 4, "middle": 14, "long": 56}
# Weight of the chain-wide prior, in days of a store's or product's own data.
PRIOR_DAYS = 7
# A day with this multiple of the series' typical sales gets half the normal weight.
OUTLIER_FACTOR = 10
ORDINARY, FESTIVE = "ordinary", "festive"

ORIGIN_SERIES_KEYS = ("origin", *SERIES_KEY)


@dataclass(frozen=True)
class PooledFit:
    """The fitted effects and levels, per origin.

    ``levels`` has one row per origin and series with data less than a horizon before that origin. It holds
    ``periods_back`` (0 at the latest origin), ``history_days``, ``noise`` (the coefficient of variation
    among comparable days), and ``level_X`` and ``evidence_X`` (in ordinary days) for each half-life.
    """

    weekday_effects: DataFrame
    occasion_effects: DataFrame
    levels: DataFrame
    actuals: DataFrame
    cells: DataFrame
    horizon_days: int

    def over_horizon(self, series: DataFrame) -> DataFrame:
        """Expand rows shaped like ``levels`` to one per ``forecast_date``, with ``actual_units`` where known.

        ``pattern`` is the multiplier on the level for that date, assuming no promotion.
        ``is_plain_day`` indicates whether the date actually had neither a promotion nor a stockout.
        """
        day = col("forecast_date")
        horizon_rows = series.withColumn(
            "forecast_date", explode(dates_after("origin", self.horizon_days))
        ).withColumns(
            {
                "weekday": weekday(day),
                "occasion": when(is_festive(day), FESTIVE).otherwise(ORDINARY),
            }
        )
        rows_with_pattern = _with_pattern(
            horizon_rows, self.weekday_effects, self.occasion_effects
        )
        return join_facts(
            rows_with_pattern, self.actuals, ["forecast_date", *SERIES_KEY], "left"
        )

    def with_own_weekdays(self, horizon_rows: DataFrame) -> DataFrame:
        """Adjust ``pattern`` in ``over_horizon`` rows to use the series' weekday effect, shrunk toward its store's."""
        series_stats = _sum_actual_and_baseline_units(
            self.cells.filter(col("occasion") == ORDINARY), *SERIES_KEY, "weekday"
        )
        store_effect = col("weekday_effect")
        series_stats = series_stats.join(
            self.weekday_effects, ["origin", "store_id", "weekday"]
        ).select(
            *ORIGIN_SERIES_KEYS,
            "weekday",
            (_shrink_ratio(store_effect) / store_effect).alias("own_effect"),
        )
        horizon_rows = join_facts(
            horizon_rows, series_stats, [*ORIGIN_SERIES_KEYS, "weekday"], "left"
        )
        return horizon_rows.withColumn(
            "pattern", col("pattern") * coalesce("own_effect", lit(1.0))
        ).drop("own_effect")


def fit_pooled(
    sales: DataFrame,
    num_origins: int,
    horizon_days: int = HORIZON_DAYS,
    live_only: bool = False,
) -> PooledFit:
    """Fit the pooled model as of the latest date and ``num_origins - 1`` earlier origins, a horizon apart.

    Origins are fitted independently, so ``live_only`` fits just the latest date and gives the same result for it.
    """
    cells = _aggregate_cells(sales, num_origins, horizon_days)
    cells = materialize(cells.filter(col("periods_back") == 0) if live_only else cells)
    weekday_effects, occasion_effects = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            _estimate_effects(
                cells.filter(col("occasion") == ORDINARY), "store_id", "weekday"
            )
        ),
        lambda: materialize(
            _estimate_effects(
                cells.filter(col("occasion") != ORDINARY), "product_id", "occasion"
            )
        ),
    )
    active_cells = cells.filter(datediff("origin", "last_date") < horizon_days)
    actuals = series_days(recent_sales(sales, (num_origins - 1) * horizon_days)).select(
        *SERIES_KEY,
        col("sale_date").alias("forecast_date"),
        col("units").cast("double").alias("actual_units"),
        (~col("promoted") & ~col("stockout")).alias("is_plain_day"),
    )
    levels = materialize(
        _levels(_with_pattern(active_cells, weekday_effects, occasion_effects))
    )
    return PooledFit(
        weekday_effects, occasion_effects, levels, actuals, cells, horizon_days
    )


def assign_to_serving_origins(
    rows: DataFrame, num_serving_origins: int, lookback_origins: int
) -> DataFrame:
    """Assign rows with known actuals to each of the latest ``num_serving_origins`` origins that may train on them.

    An origin trains on the ``lookback_origins`` origins before it, whose horizons are fully observed by then.
    In the result, ``periods_back`` refers to the serving origin.
    """
    serving_periods = F.filter(
        lit(list(range(num_serving_origins))),
        lambda period: (col("periods_back") - period).between(1, lookback_origins),
    )
    return rows.filter(col("actual_units").isNotNull()).withColumn(
        "periods_back", explode(serving_periods)
    )


def _with_robust_weights(days: DataFrame, known_from: Column) -> DataFrame:
    """Cast units to double and add a ``trust`` weight that decays smoothly from 1 as they exceed typical sales.

    Outliers are downweighted, not clipped or dropped, so bulk orders or duplicate rows cannot distort the pooled
    effects. Typical sales are the series' geometric mean up to the row's date or, if later, ``known_from``.
    """
    units = col("units").cast("double")
    geometric_mean = exp(
        avg(log(when(units != 0, F.abs(units)))).over(series_window(["known_on"]))
    )
    robust_weight = 1 / (
        1 + coalesce_zero(units / (OUTLIER_FACTOR * geometric_mean)) ** 4
    )
    days_with_cutoff = days.withColumn("known_on", greatest("sale_date", known_from))
    return days_with_cutoff.withColumns({"units": units, "trust": robust_weight})


def _aggregate_cells(
    sales: DataFrame, num_origins: int, horizon_days: int
) -> DataFrame:
    """Aggregate the history by origin, series, weekday and occasion in a single pass."""
    day = col("sale_date")
    latest_date = last_sale_date(sales)
    occasion = (
        when(col("stockout"), "stockout")
        .when(
            col("promoted"),
            when(is_festive(day), "festive_promotion").otherwise("promotion"),
        )
        .when(is_festive(day), FESTIVE)
        .otherwise(ORDINARY)
    )
    units = col("units")
    robust_weight = col("trust")
    weights = {
        name: robust_weight * F.pow(0.5, datediff("origin", day) / half_life)
        for name, half_life in HALF_LIVES.items()
    }
    window = Window.partitionBy(*ORIGIN_SERIES_KEYS, "periods_back")
    is_ordinary = col("occasion") == ORDINARY
    baseline_units = ratio(
        *(
            F.sum(when(is_ordinary, col(name))).over(window)
            for name in ("moved", "trust")
        )
    )
    return (
        # Shuffle the daily rows by series once, before replicating them for each origin.
        _with_robust_weights(
            series_days(sales),
            known_from=date_sub(latest_date, (num_origins - 1) * horizon_days),
        )
        .select(
            *SERIES_KEY,
            day,
            units,
            robust_weight,
            weekday(day).alias("weekday"),
            occasion.alias("occasion"),
        )
        .withColumn("periods_back", explode(lit(list(range(num_origins)))))
        .withColumn("origin", date_sub(latest_date, col("periods_back") * horizon_days))
        .filter(day <= col("origin"))
        .withColumns(weights)
        .groupBy(*ORIGIN_SERIES_KEYS, "periods_back", "weekday", "occasion")
        .agg(
            count("*").alias("days"),
            F.sum(robust_weight).alias("trust"),
            F.sum(robust_weight * F.abs(units)).alias("moved"),
            F.max(day).alias("last_date"),
            *(F.sum(name).alias(f"days_{name}") for name in weights),
            *(
                F.sum(col(name) * col("units")).alias(f"units_{name}")
                for name in weights
            ),
            F.sum(col("long") * col("units") * col("units")).alias("squares_long"),
        )
        .withColumns(
            {
                "usual_units": baseline_units,
                "last_date": F.max("last_date").over(window),
            }
        )
    )


def _sum_actual_and_baseline_units(cells: DataFrame, *group_keys: str) -> DataFrame:
    """Sum the units sold or returned (``moved``) and the baseline for the same number of ordinary days (``usual``)."""
    baseline_units = (col("trust") * col("usual_units")).alias("usual")
    valid_cells = cells.filter(col("usual_units") > 0).select(
        "origin", *group_keys, "trust", "moved", baseline_units
    )
    return valid_cells.groupBy("origin", *group_keys).agg(
        *(F.sum(name).alias(name) for name in ("trust", "moved", "usual"))
    )


def _shrink_ratio(prior: Column) -> Column:
    return shrink(ratio(col("moved"), col("usual")), col("trust"), prior, PRIOR_DAYS)


def _estimate_effects(cells: DataFrame, entity_key: str, effect_key: str) -> DataFrame:
    """Estimate the actual-to-baseline ratio per store or product and ``effect_key``. The priors keep it positive."""
    entity_totals = _sum_actual_and_baseline_units(cells, entity_key, effect_key)
    # Small enough to broadcast: one row per origin and weekday or occasion.
    chain_stats = entity_totals.groupBy("origin", effect_key).agg(
        *(F.sum(name).alias(name) for name in ("trust", "moved", "usual"))
    )
    chain_stats = chain_stats.select(
        "origin", effect_key, _shrink_ratio(lit(1.0)).alias("chain")
    )
    return entity_totals.join(broadcast(chain_stats), ["origin", effect_key]).select(
        "origin",
        entity_key,
        effect_key,
        _shrink_ratio(col("chain")).alias(f"{effect_key}_effect"),
    )


def shrink(
    estimate: Column, evidence: Column, prior: Column, prior_evidence: float
) -> Column:
    """Return the mean of an estimate and a prior, weighted by the evidence for each."""
    return (estimate * evidence + prior * prior_evidence) / (evidence + prior_evidence)


def _with_pattern(
    rows: DataFrame, weekday_effects: DataFrame, occasion_effects: DataFrame
) -> DataFrame:
    rows = rows.join(weekday_effects, ["origin", "store_id", "weekday"], "left")
    rows = rows.join(occasion_effects, ["origin", "product_id", "occasion"], "left")
    weekday_effect, occasion_effect = (
        coalesce(name, lit(1.0)) for name in ("weekday_effect", "occasion_effect")
    )
    return rows.withColumn("pattern", weekday_effect * occasion_effect).drop(
        "weekday_effect", "occasion_effect"
    )


def _levels(cells: DataFrame) -> DataFrame:
    evidence = {
        name: F.sum(col(f"days_{name}") * col("pattern")) for name in HALF_LIVES
    }
    sum_squared_deviations = F.sum(
        col("squares_long") - ratio(col("units_long") ** 2, col("days_long"))
    )
    return cells.groupBy(*ORIGIN_SERIES_KEYS, "periods_back").agg(
        F.sum("days").alias("history_days"),
        ratio(
            sqrt(F.abs(sum_squared_deviations) * F.sum("days_long")),
            F.abs(F.sum("units_long")),
        ).alias("noise"),
        *(evidence[name].alias(f"evidence_{name}") for name in HALF_LIVES),
        *(
            ratio(F.sum(f"units_{name}"), evidence[name]).alias(f"level_{name}")
            for name in HALF_LIVES
        ),
    )
