"""Compare the compiled booster with the NumPy implementation, and test the queries that rely on its speed."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import ArrayType

from shelfcast.models import boosting
from shelfcast.models.series_batches import repeat_series
from shelfcast.models.series_models import (
    BATCH_SERIES,
    ModelSpec,
    map_models,
    pack_series,
)
from shelfcast.operators.features import FEATURES
from shelfcast.queries import by_name
from shelfcast.schemas import DOUBLE, SERIES_KEY_SCHEMA, schema
from shelfcast.settings import BoostingSettings
from tests.support import make_correction, day, make_plan, make_sale, write_tables


def generate_feature_rows(series_index, num_rows):
    """Generate one series with constant labels, many ties or all-distinct values, cycling by series index."""
    rng = np.random.default_rng(series_index)
    data = rng.normal(size=(num_rows, 1 + len(FEATURES))).round(
        [1, 0, 9][series_index % 3]
    )
    pdf = pd.DataFrame(data, columns=["units_sold", *FEATURES]).assign(month=3)
    if series_index % 3 == 0:
        pdf["units_sold"] = 0.1
    return pdf.assign(
        store_id="S1",
        product_id=f"P{series_index:04}",
        sale_date=[day(n) for n in range(num_rows)],
    )


@pytest.mark.parametrize(
    ("settings", "sizes"),
    [
        (BoostingSettings(), [50, 400, 400, 1, 1, 2, 9, 90, 9]),
        (BoostingSettings(8, 1, 1), [60, 61, 62]),
        (BoostingSettings(8, 5, 0.3, min_leaf_rows=6), [70, 300, 300, 5, 11, 12]),
        (BoostingSettings(3, 2), [20] * (BATCH_SERIES + 5)),
    ],
)
def test_compiled_models_match_numpy_exactly(spark, settings, sizes):
    pdf = pd.concat(
        [generate_feature_rows(i, num_rows) for i, num_rows in enumerate(sizes)],
        ignore_index=True,
    )
    series_ids = np.arange(len(sizes)).repeat(sizes)
    expected = boosting.fit(
        pdf[list(FEATURES)].to_numpy(float),
        pdf["units_sold"].to_numpy(),
        series_ids,
        settings,
    )

    def flatten_fit(model, error_reduction):
        arrays = (
            model.base,
            model.split_features,
            model.thresholds,
            model.leaf_values,
            error_reduction,
        )
        return np.hstack([array.reshape(len(model.base), -1) for array in arrays])

    def build_model_rows(batch, fitted):
        return repeat_series(batch, 1).assign(numbers=list(flatten_fit(*fitted)))

    packed_df = pack_series(
        spark.createDataFrame(pdf.sample(frac=1, random_state=0)).repartition(1)
    )
    spec = ModelSpec(lambda row: row["units_sold"].isNotNull(), settings)
    actual = sorted(
        map_models(
            packed_df,
            [spec],
            build_model_rows,
            schema(SERIES_KEY_SCHEMA, numbers=ArrayType(DOUBLE)),
        ).collect()
    )
    assert np.array_equal([row.numbers for row in actual], flatten_fit(*expected))


@pytest.fixture
def steady_query(spark, tmp_path, monkeypatch):
    """Return a query runner that fails if a tree is fitted in Python.

    Both series sell 10 units a day, but the second has too little history to train on.
    """

    def fail_on_python_fit(*_):
        raise AssertionError("a tree was grown in Python")

    monkeypatch.setattr(boosting, "_grow_tree", fail_on_python_fit)
    established_sales = [
        make_sale(offset, 10, on_promotion=offset % 9 == 0) for offset in range(120)
    ]
    data_dir = write_tables(
        tmp_path,
        retail_sales=established_sales
        + [make_sale(offset, 10, product="P2") for offset in range(100, 120)],
        sales_corrections=[make_correction(1, 0, make_sale(120, 10))],
        planner_forecasts=make_plan([12] * 14, issue=50)
        + make_plan([12] * 14, issue=80)
        + make_plan([13] * 14, issue=112),
    )
    return lambda name: by_name()[name](spark, data_dir)


def count_plan_operators(df, operator_name):
    return (
        df._jdf.queryExecution().executedPlan().toString().count(f"- {operator_name} ")
    )


def test_forecast_value_added_does_not_sort_history_per_issue_date(steady_query):
    df = steady_query("forecast_value_added")
    assert count_plan_operators(df, "Window") == count_plan_operators(
        steady_query("holdout_predictions"), "Window"
    )
    assert [(row.days, row.model_mae, row.planner_mae) for row in df.collect()] == [
        (21, 0, 49 / 21)
    ]


def test_nightly_refresh_uses_compiled_booster(steady_query):
    df = steady_query("nightly_refresh").select(
        "sales_rows", "status", "recommended_reorder_qty", "reorder_before"
    )
    assert sorted(df.collect()) == [
        (20, "ineligible", None, None),
        (121, "continued", 80, day(125)),
    ]


def test_best_model_forecast_uses_compiled_booster(steady_query):
    df = steady_query("best_model_forecast").select(
        "scored_days", "boosted_mae", "method", "forecast_units"
    )
    assert df.collect() == [(28, 0, "baseline", 10)] * 14


def test_end_to_end_run_uses_compiled_booster(steady_query):
    df = steady_query("end_to_end_run").select(
        "sales_rows", "forecast_rows", "avg_mae_pct", "reorder_qty"
    )
    assert df.collect() == [(140, 14, 0, 80)]


def test_model_tuning_uses_compiled_booster(steady_query):
    df = steady_query("model_tuning").select("depth", "trees", "mae", "is_best")
    param_grid = [(depth, trees) for depth in (2, 3) for trees in (50, 100, 200)]
    assert sorted(df.collect()) == [
        (*params, 0, params == (2, 50)) for params in param_grid
    ]


def test_backtest_sorts_history_once_for_all_origins(steady_query):
    df = steady_query("recursive_backtest")
    assert count_plan_operators(df, "Sort") == 1
    assert sorted(df.select("sale_date", "forecast_units").collect()) == [
        (day(n), 10) for n in range(92, 120)
    ]


def test_accuracy_ranking_uses_compiled_booster(steady_query):
    assert steady_query("accuracy_ranking").select(
        "product_id", "mae_pct"
    ).collect() == [("P1", 0)]


def test_whole_range_orders_uses_compiled_booster(steady_query):
    established, cold_start = sorted(steady_query("whole_range_orders").collect())
    assert (
        established.method,
        established.recommended_reorder_qty,
        cold_start.method,
    ) == ("boosted", 80, "cold_start")


def test_unconstrained_forecast_uses_compiled_booster(steady_query):
    df = steady_query("unconstrained_forecast").select(
        "forecast_date", "forecast_units"
    )
    assert sorted(df.collect()) == [(day(n), 10) for n in range(120, 134)]


def test_promotion_timing_uses_compiled_booster(steady_query):
    df = steady_query("promotion_timing").select(
        "forecast_date", "base_units", "promoted_units", "is_best"
    )
    assert sorted(df.collect()) == [(day(n), 10, 10, n == 120) for n in range(120, 134)]
