"""Tests for model invariants that a single query result cannot verify: recursion, leakage, persistence and retraining."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from shelfcast.models import (
    combined,
    diagnostics,
    discounts,
    embeddings,
    forecaster,
    neighbours,
    pooled_forecasts,
    shortages,
)
from shelfcast.models.recursion import forecast_recursively
from shelfcast.operators.demand import daily_demand, last_sale_date, series_days
from shelfcast.operators.features import (
    FEATURES,
    series_days_to_history,
    daily_demand_to_history,
    next_step_features,
)
from shelfcast.plans import retrain, saved_models
from shelfcast.schemas import (
    CORRECTIONS_SCHEMA,
    DOUBLE,
    ISSUED_FORECAST_SCHEMA,
    PRODUCT_MASTER_SCHEMA,
    SERIES_DAY_KEY,
    SERIES_KEY_SCHEMA,
    TEXT,
    schema,
)
from tests.support import (
    assert_same_rows,
    day,
    to_dicts,
    make_df,
    number,
    make_plan,
    make_sale,
    series,
    values,
)


class LagPlusConstantModel:
    """Stub model that predicts ``lag_7`` plus a constant."""

    def __init__(self, constant):
        self.constant = constant

    def predict(self, features, _):
        return features[:, FEATURES.index("lag_7")] + self.constant


def run_walk_forward(units, constant=0.0):
    batch = pd.DataFrame(
        {
            "series": 0,
            "sale_date": map(day, range(len(units))),
            "units_sold": np.array(units, float),
        }
    )
    return forecast_recursively(LagPlusConstantModel(constant), batch, 14)


def generate_weekly_seasonal_sales(num_days, products=("P1", "P2", "P3"), start=0):
    rng = np.random.default_rng(2)
    means = [30 if offset % 7 > 4 else 10 for offset in range(start, start + num_days)]
    return [
        row
        for product in products
        for row in series(rng.poisson(means), start, product=product)
    ]


def perturb_sales_after(rows, cutoff):
    return [
        (
            {**row, "units_sold": number(500), "stockout_flag": True}
            if row["sale_date"] > cutoff
            else row
        )
        for row in rows
    ]


def test_predictions_are_fed_back_clipped_at_zero_and_unrounded():
    assert list(run_walk_forward(range(1, 75)).units) == 2 * list(range(68, 75))
    assert list(run_walk_forward([10] * 74, 0.04).units) == pytest.approx(
        [10.04] * 7 + [10.08] * 7
    )
    assert (
        list(run_walk_forward([3] * 74, -5).features[7:, FEATURES.index("lag_7")])
        == [0] * 7
    )
    assert list(run_walk_forward([3] * 74).dates) == [
        day(offset) for offset in range(74, 88)
    ]


@pytest.mark.parametrize("ending", [[1, 2], [None, 4, 5, 6, 7, 8, None], [None] * 15])
def test_recursive_forecast_starts_from_mean_imputed_next_step_features(spark, ending):
    units = [*range(60), *ending]
    (expected,) = values(
        next_step_features(
            daily_demand_to_history(daily_demand(make_df(spark, series(units))))
        ),
        *FEATURES,
    )
    overall_mean = np.nanmean(np.array(units, float))
    assert list(run_walk_forward(units).features[0]) == pytest.approx(
        [overall_mean if value is None else value for value in expected]
    )


def test_forecasts_do_not_depend_on_row_order_or_partitioning(spark, session_settings):
    rows = generate_weekly_seasonal_sales(100)
    expected = to_dicts(
        forecaster.demand_forecast(
            daily_demand_to_history(daily_demand(make_df(spark, rows)))
        )
    )
    session_settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
    assert_same_rows(
        forecaster.demand_forecast(
            daily_demand_to_history(daily_demand(make_df(spark, rows[::-1])))
        ),
        expected,
    )


def test_forecast_results_returns_three_outputs_for_eligible_series(spark):
    sales = make_df(spark, series([10] * 74) + series([10] * 73, product="young"))
    results = forecaster.forecast_results(daily_demand_to_history(daily_demand(sales)))
    assert [values(result, "product_id") for result in results] == [
        ["P1"] * 14,
        ["P1"],
        ["P1"],
    ]


def test_holdout_predictions_have_no_target_leakage(spark):
    rows = generate_weekly_seasonal_sales(100)
    baseline, perturbed = (
        forecaster.holdout_predictions(
            daily_demand_to_history(daily_demand(make_df(spark, sales)))
        ).drop("units_sold")
        for sales in (rows, perturb_sales_after(rows, day(98)))
    )
    assert_same_rows(baseline, perturbed)


def backtest(sales):
    return diagnostics.recursive_backtest(series_days(sales), last_sale_date(sales))


@pytest.mark.parametrize(
    "forecast",
    [
        backtest,
        pooled_forecasts.global_model_forecast,
        pooled_forecasts.forecast_intervals,
        pooled_forecasts.cold_start_forecast,
    ],
)
def test_data_after_origin_does_not_leak_into_forecast(spark, forecast):
    rows = generate_weekly_seasonal_sales(140) + generate_weekly_seasonal_sales(
        20, ["young"], start=120
    )
    origin = day(125)
    baseline, perturbed = (
        to_dicts(
            forecast(make_df(spark, sales))
            .where(col("origin") == origin)
            .drop("actual_units")
        )
        for sales in (rows, perturb_sales_after(rows, origin))
    )
    assert baseline
    assert_same_rows(baseline, perturbed)


@pytest.mark.parametrize("freak_day", [0, 120])
def test_global_forecast_is_robust_to_single_outlier(spark, freak_day):
    rows = generate_weekly_seasonal_sales(140)
    baseline, perturbed = (
        sum(
            values(
                pooled_forecasts.global_model_forecast(make_df(spark, sales)),
                "forecast_units",
            )
        )
        for sales in (rows, [*rows, make_sale(freak_day, 1_000_000)])
    )
    assert perturbed == pytest.approx(baseline, rel=0.15)


def test_stockout_risk_has_no_target_leakage(spark):
    rows = [
        {**row, "stockout_flag": index % 11 < 3}
        for index, row in enumerate(generate_weekly_seasonal_sales(100))
    ]
    baseline, perturbed = (
        shortages.stockout_risk(make_df(spark, sales)).drop("had_stockout")
        for sales in (rows, perturb_sales_after(rows, day(98)))
    )
    assert_same_rows(baseline, perturbed)


def test_anomaly_detection_flags_outlier_but_not_weekends(spark):
    rows = generate_weekly_seasonal_sales(300, ["P1"]) + [make_sale(150, 60)]
    anomalies = diagnostics.model_anomalies(series_days(make_df(spark, rows))).where(
        "is_anomaly"
    )
    assert day(150) in values(anomalies, "sale_date") and anomalies.count() <= 3


def test_anomaly_detection_ignores_promotion_and_festive_peaks(spark):
    def is_festive(date):
        return (10, 15) <= (date.month, date.day) <= (11, 15) or (
            date.month,
            date.day,
        ) >= (12, 25)

    noise = np.random.default_rng(4).integers(-4, 5, 730)
    units = [
        20 * (2 if n % 9 == 0 else 1) * (1.6 if is_festive(day(n)) else 1) + noise[n]
        for n in range(730)
    ]
    rows = [
        make_sale(n, units_sold, on_promotion=n % 9 == 0)
        for n, units_sold in enumerate(units)
    ] + [make_sale(151, 44)]
    anomalies = diagnostics.model_anomalies(series_days(make_df(spark, rows))).where(
        "is_anomaly"
    )
    assert values(anomalies, "sale_date") == [day(151)]


@pytest.mark.parametrize("last_day", [99, 102])
def test_issued_forecasts_with_actuals_are_scored_regardless_of_last_sale_date(
    spark, last_day
):
    sales = [
        row for row in series([10] * (last_day + 1)) if row["sale_date"] != day(80)
    ]
    ineligible_plan = make_plan([99], 72)
    gap_day_plan = make_plan([12, 12], 80)
    long_horizon_plan = make_plan([None] * 19 + [4], 73)
    issued = (
        ineligible_plan
        + gap_day_plan
        + long_horizon_plan
        + make_plan([8], 97)
        + make_plan([50], last_day)
    )
    result = combined.forecast_value_added(
        make_df(spark, sales), make_df(spark, issued, ISSUED_FORECAST_SCHEMA)
    )
    assert values(result, "days", "model_mae", "planner_mae", "error_saved") == [
        (4, 0, 3, 1)
    ]


def test_reorder_for_series_last_sold_ten_days_ago_uses_latest_date_as_origin(spark):
    sales = (
        series([10] * 100)
        + series([5] * 90, product="silent")
        + series([5] * 86, product="gone")
    )
    orders = combined.whole_range_orders(make_df(spark, sales))
    result = values(orders, "product_id", "recommended_reorder_qty", "reorder_before")
    assert result == [("P1", 80, day(104)), ("silent", 40, day(104))]


def test_promotion_plan_uses_per_product_peak_day_and_elasticity(spark):
    def generate_sales(product, peak_weekday, elasticity):
        for offset in range(280):
            promoted = offset // 7 % 2 == 1
            price = [10, 9, 8, 11, 12][offset // 14 % 5]
            units = (
                (30 if offset % 7 == peak_weekday else 10)
                * (1.5 if promoted else 1)
                * (price / 10) ** elasticity
            )
            yield make_sale(
                offset,
                round(units, 2),
                product=product,
                price=price,
                on_promotion=promoted,
            )

    sales = make_df(
        spark, [*generate_sales("keen", 1, -4), *generate_sales("mild", 5, -0.2)]
    )
    products = make_df(
        spark,
        [{"product_id": name, "category": name} for name in ("keen", "mild")],
        PRODUCT_MASTER_SCHEMA,
    )
    result = values(
        discounts.promotion_plan(sales, products),
        "product_id",
        "promotion_date",
        "discount_pct",
    )
    assert result == [("keen", day(281), 30), ("mild", day(285), 5)]


def test_stored_forecast_refreshes_when_series_becomes_eligible_or_has_new_sales(
    spark, tmp_path
):
    table = retrain.get_forecast_table(spark, str(tmp_path))
    unchanged_sales = series([3] * 80, product="other")
    for num_days, refreshed_count, first_dates in (
        (70, 2, []),
        (120, 1, [day(120)]),
        (121, 1, [day(121)]),
        (121, 0, [day(121)]),
    ):
        assert (
            retrain.forecast_new_sales(
                table, make_df(spark, series([10] * num_days) + unchanged_sales)
            )
            == refreshed_count
        )
        assert (
            values(table.read().where("product_id = 'P1'"), "forecast_date")[:1]
            == first_dates
        )


def test_stockouts_do_not_bias_unconstrained_forecast(spark):
    daily_df = series_days(
        make_df(
            spark, series([10] * 90) + series([1] * 12, start=90, stockout_flag=True)
        )
    )
    assert (
        values(combined.unconstrained_forecast(daily_df), "forecast_units") == [10] * 14
    )
    assert (
        max(
            values(
                forecaster.demand_forecast(series_days_to_history(daily_df)),
                "forecast_units",
            )
        )
        < 5
    )


def test_loaded_models_match_predictions_of_freshly_trained_models(spark, tmp_path):
    sales = make_df(spark, generate_weekly_seasonal_sales(100))
    saved_models.train_and_save(sales, lit(day(85)), str(tmp_path))
    expected = forecaster.holdout_predictions(
        series_days_to_history(series_days(sales))
    )
    result = saved_models.score_with_saved_models(sales, str(tmp_path))
    assert values(result, *SERIES_DAY_KEY, "prediction") == values(
        expected, *SERIES_DAY_KEY, "prediction"
    )
    models_df = saved_models.get_model_table(spark, str(tmp_path)).read()
    metadata = values(
        models_df, "cutoff", "training_rows", "trees", "depth", "learning_rate"
    )
    assert metadata == [(day(85), 72, 200, 3, 0.05)] * 3


def test_embeddings_estimate_unseen_store_product_pairs(spark):
    def true_level(store, product):
        return 2 + store / 10 + product / 5 + (-1) ** (store + product)

    pairs = [
        {"store_id": str(s), "product_id": str(p), "level": true_level(s, p)}
        for s in range(30)
        for p in range(30)
    ]
    levels = make_df(spark, pairs, schema(SERIES_KEY_SCHEMA, level=DOUBLE))
    model = embeddings.learn_embeddings(levels.where("store_id <> product_id"))
    for expected, predicted in values(
        model.estimate(levels.where("store_id = product_id")),
        "level",
        "predicted_level",
    ):
        assert predicted == pytest.approx(expected, abs=0.4)


def test_neighbour_search_maintains_recall_with_many_products_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 52)) + rng.normal(
        size=(1500, 52)
    )
    vectors[:500] = vectors[0]
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        {"product_id": str(index), "pattern": list(vector)}
        for index, vector in enumerate(vectors)
    ]
    result = neighbours.similar_products(
        make_df(spark, rows, schema(product_id=TEXT, pattern=ArrayType(DOUBLE))),
        block_size=100,
    )

    result = pd.DataFrame(to_dicts(result)).astype(
        {"product_id": int, "neighbour_id": int}
    )
    correlations = vectors @ vectors.T - 9 * np.eye(1500)
    assert (
        len(result.drop_duplicates(["product_id", "neighbour_id"]))
        == len(result)
        == 5 * 1500
    )
    np.testing.assert_allclose(
        result["correlation"],
        correlations[result["product_id"], result["neighbour_id"]],
    )
    assert (
        result["correlation"] >= np.sort(correlations)[result["product_id"], -5] - 1e-9
    ).mean() >= 0.95


def test_neighbour_search_prunes_distant_clusters_without_losing_recall(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(4, 52)).repeat(100, axis=0) + 0.1 * rng.normal(
        size=(400, 52)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        {"product_id": str(index), "pattern": list(vector)}
        for index, vector in enumerate(vectors)
    ]
    rows = make_df(spark, rows, schema(product_id=TEXT, pattern=ArrayType(DOUBLE)))
    clusters = neighbours._build_index(rows, 400, 5, 100).groups
    probe_counts = [len(clusters.route(vector, 0, depth=400)) for vector in vectors]
    assert np.mean(probe_counts) < 0.3 * clusters.block_counts.sum()
    exact_top_k = np.sort(vectors @ vectors.T - 9 * np.eye(400))[:, -5:]
    assert values(
        neighbours.similar_products(rows, recall=1), "correlation"
    ) == pytest.approx(sorted(exact_top_k.ravel()))
