"""Unit tests for the operators, using small inputs with hand-computed expected results."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfcast.functions.exact import rounded_ratio
from shelfcast.models import smoothing
from shelfcast.operators import demand, features, pricing, replenishment, seasonality
from shelfcast.schemas import (
    ISSUED_FORECAST_SCHEMA,
    PRODUCT_MASTER_SCHEMA,
    UNITS_TOTAL_TYPE,
    schema,
)
from shelfcast.settings import (
    AnomalyRule,
    BoostingSettings,
    ForecastSettings,
    ReorderPolicy,
)
from tests.support import (
    MONDAY,
    day,
    to_dicts,
    make_df,
    make_plan,
    make_sale,
    series,
    values,
)


def make_daily_demand(spark, rows):
    return demand.daily_demand(make_df(spark, rows))


def days(spark, rows):
    return demand.series_days(make_df(spark, rows))


def feature_table(spark, rows):
    return features.feature_table(
        features.daily_demand_to_history(make_daily_demand(spark, rows))
    )


def test_rounded_ratio_rounds_exact_quotient_half_even(spark):
    rng = random.Random(1)
    cases = [
        (
            Decimal(rng.randint(-999, 999)) / 100,
            Decimal(rng.choice([1, 2, 3, 4, 8, 20])),
        )
        for _ in range(300)
    ]
    cases.append((Decimal("250000000000000.01"), Decimal(10**15)))
    df = make_df(
        spark,
        [{"top": numerator, "bottom": denominator} for numerator, denominator in cases],
        schema(top=UNITS_TOTAL_TYPE, bottom=UNITS_TOTAL_TYPE),
    )
    for row in to_dicts(
        df.withColumn("ratio", rounded_ratio(col("top"), col("bottom"), 1))
    ):
        assert row["ratio"] == round(Fraction(row["top"]) / Fraction(row["bottom"]), 1)


def test_daily_demand_sums_by_day_and_preserves_nulls(spark):
    rows = [
        make_sale(0, 3, on_promotion=True),
        make_sale(0, 4),
        make_sale(1, None, category=None, on_promotion=None),
    ]
    assert values(
        make_daily_demand(spark, rows), "category", "total_units", "had_promotion"
    ) == [(None, None, None), ("Drinks", 7, 1)]


def test_weeks_start_on_monday_across_year_boundary(spark):
    weekly_df = demand.weekly_demand(make_df(spark, [make_sale(-1), make_sale(0)]))
    assert values(weekly_df, "week_start") == [date(2025, 12, 29), MONDAY]


def test_window_features_use_row_offsets_not_dates(spark):
    features_df = feature_table(
        spark, [make_sale(3 * units, units) for units in range(1, 16)]
    )
    complete_df = features.complete_feature_rows(features_df)
    assert values(
        complete_df, "units_sold", "lag_7", "lag_14", "roll_7_mean", "roll_14_mean"
    ) == [(15, 8, 1, 11, 7.5)]


def test_target_does_not_leak_into_current_or_earlier_features(spark):
    baseline, perturbed = ([*range(20), target, *range(5)] for target in (1, 500))
    feature_rows = [
        values(
            feature_table(spark, series(units)).filter(col("sale_date") <= day(20)),
            "sale_date",
            *features.FEATURES
        )
        for units in (baseline, perturbed)
    ]
    assert feature_rows[0] == feature_rows[1]


def test_holdout_split_requires_at_least_74_rows_of_history(spark):
    split_df = features.holdout_split(
        feature_table(spark, series([1] * 73, product="short") + series([1] * 74))
    )
    summary_df = split_df.groupBy("product_id", "split").agg(
        count("*").alias("rows"), F.max("sale_date").alias("end")
    )
    assert values(summary_df, "product_id", "split", "rows", "end") == [
        ("P1", "train", 46, day(59)),
        ("P1", "validation", 14, day(73)),
    ]


def test_series_calendar_accepts_custom_date_range(spark):
    sales = make_df(spark, [make_sale(-9, 1), make_sale(1, 5), make_sale(2, None)])
    calendar_df = demand.series_calendar(
        sales, make_df(spark, [], PRODUCT_MASTER_SCHEMA), start=day(0), end=day(3)
    )
    assert values(calendar_df, "sale_date", "total_units", "is_observed") == [
        (day(0), 0, False),
        (day(1), 5, True),
        (day(2), None, True),
        (day(3), 0, False),
    ]


def test_festive_season_boundaries_are_inclusive(spark):
    boundaries = [
        date(2026, *month_day)
        for month_day in [(10, 14), (10, 15), (11, 15), (11, 16), (12, 24), (12, 25)]
    ]
    factors_df = seasonality.add_seasonal_factors(
        days(spark, [make_sale(sale_date=boundary) for boundary in boundaries]),
        lit(MONDAY),
    )
    assert [factor for _, factor in values(factors_df, "sale_date", "festive")] == [
        1,
        1.6,
        1.6,
        1,
        1,
        1.4,
    ]


def test_constant_series_has_constant_forecast_and_no_trend_or_seasonality(spark):
    constant_df = days(spark, [make_sale(offset, 0.1) for offset in range(0, 200, 3)])
    assert values(seasonality.compute_demand_trend(constant_df), "slope_per_day") == [
        0.0
    ]
    assert values(
        seasonality.compute_seasonal_indices(constant_df), "seasonal_index"
    ) == pytest.approx([1] * 14)
    for forecast in smoothing.recursive_baseline_forecast, smoothing.smoothing_forecast:
        assert values(forecast(constant_df), "forecast_units") == pytest.approx(
            [0.1] * 14
        )
    assert values(
        smoothing.intermittent_forecast(constant_df), "daily_rate"
    ) == pytest.approx([0.1 / 3])


def test_elasticity_is_invariant_to_store_size_and_price_level(spark):
    rows = [
        make_sale(
            offset, store_size * 400 / price**2, store, price=price * price_multiplier
        )
        for store, store_size, price_multiplier in [("small", 1, 1), ("large", 30, 7)]
        for offset, price in enumerate([1, 2, 4, 5])
    ]
    rows += [
        make_sale(0, 3, product="steady", price=1),
        make_sale(1, 3, product="steady", price=2),
        *series([1, 2], product="one price"),
    ]
    result = dict(
        values(
            pricing.price_elasticity(make_df(spark, rows)), "product_id", "elasticity"
        )
    )
    assert result == {"P1": pytest.approx(-2), "steady": 0.0, "one price": None}


def test_reorder_quantities(spark):
    cases = {
        "flat": ([10] * 14, 80),
        "tie up": ([11] * 13 + [18], 90),
        "tie down": ([10] * 13 + [31], 84),
        "holes": ([None, 4, None, None, None, 8], 22),
        "short": ([1, 2], 8),
    }
    rows = [
        row
        for name, (units, _) in cases.items()
        for row in 2 * make_plan(units, product=name)
    ]
    rows += make_plan([None], product="blank")
    recommendations = {
        row["product_id"]: row
        for row in to_dicts(
            replenishment.build_reorder_recommendations(
                make_df(spark, rows, ISSUED_FORECAST_SCHEMA)
            )
        )
    }
    assert {
        name: row["recommended_reorder_qty"] for name, row in recommendations.items()
    } == {name: qty for name, (_, qty) in cases.items()}
    assert recommendations["flat"]["peak_demand_date"] == day(1)
    assert (
        recommendations["flat"]["action"]
        == "Reorder ~80 units before 2026-01-10 to cover lead time + safety stock."
    )
    assert recommendations["short"]["action"] is None


def test_lead_and_safety_days_are_configurable(spark):
    recommendations = replenishment.build_reorder_recommendations(
        make_df(spark, make_plan([1, 2, 3]), ISSUED_FORECAST_SCHEMA),
        ReorderPolicy(2, 1),
    )
    assert values(recommendations, "recommended_reorder_qty", "reorder_before") == [
        (5, day(2))
    ]


@pytest.mark.parametrize(
    ("kind", "setting"),
    [
        (ReorderPolicy, {"lead_days": 0}),
        (AnomalyRule, {"rows": 0}),
        (BoostingSettings, {"depth": 0}),
        (ForecastSettings, {"holdout_rows": 60}),
    ],
)
def test_invalid_settings_raise_value_error(kind, setting):
    with pytest.raises(ValueError):
        kind(**setting)
