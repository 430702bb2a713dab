"""Performance regression tests: forecasts must avoid unnecessary work over each series' full history."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from shelfcast.models import pooled, selection, series_models, smoothing
from shelfcast.models.forecaster import select_boundary_rows
from shelfcast.models.pooled_forecasts import cold_start_forecast
from shelfcast.operators.demand import last_sale_date, series_days
from shelfcast.operators.stockouts import with_lost_units
from shelfcast.queries import by_name
from shelfcast.schemas import SALES_COLUMNS
from shelfcast.sources import tables
from tests.support import make_correction, day, make_sale, series, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_sales(spark, tmp_path):
    return lambda rows: tables.sales(spark, write_tables(tmp_path, retail_sales=rows))


@pytest.fixture
def lean_query(spark, tmp_path, monkeypatch):
    """Run a query on one series of 10 units per day, failing if too many rows per model are sent to Python."""
    original_unpack = series_models._unpack
    late_correction = make_correction(1, 0, make_sale(200, 10))
    data_dir = write_tables(
        tmp_path, retail_sales=series([10] * 200), sales_corrections=[late_correction]
    )

    def run_query(name, max_rows):
        def unpack_with_row_limit(packed):
            if max(packed["rows"].value_lengths().to_pylist()) > max_rows:
                raise AssertionError(
                    "rows that no prediction reads were sent to Python"
                )
            return original_unpack(packed)

        monkeypatch.setattr(series_models, "_unpack", unpack_with_row_limit)
        return by_name()[name](spark, data_dir)

    return run_query


def test_nightly_refresh_sends_only_boundary_rows_to_python(lean_query):
    df = lean_query("nightly_refresh", 1 + 14).select(
        "sales_rows", "mae_pct", "recommended_reorder_qty"
    )
    assert df.collect() == [(201, 0, 80)]


@pytest.mark.parametrize(
    ("count", "gap", "latest", "kept"),
    [
        (30, 15, 3, [0, *range(16, 30)]),
        (30, 16, 3, range(30)),
        (30, None, 20, [0, *range(10, 30)]),
        (14, None, 0, range(14)),
        (2, None, 0, range(2)),
    ],
)
def test_keeps_all_rows_when_history_is_short_or_has_recent_gaps(
    spark, count, gap, latest, kept
):
    rows = [(index, None if index == gap else "train") for index in range(count)]
    packed_df = spark.createDataFrame(
        [(rows,)], "rows array<struct<number: int, split: string>>"
    )
    assert packed_df.select(
        select_boundary_rows(col("rows"), latest)["number"]
    ).first()[0] == list(kept)


def test_challenger_backtest_avoids_extra_collect_list_and_window(
    lean_query, monkeypatch
):
    original_backtest_errors = selection._backtest_errors
    plans = []

    def capture_plan(*args):
        plans.append(get_executed_plan(errors_df := original_backtest_errors(*args)))
        return errors_df

    monkeypatch.setattr(selection, "_backtest_errors", capture_plan)
    df = lean_query("best_model_forecast", 200).select(
        "baseline_mae", "smoothing_mae", "forecast_units"
    )
    assert df.collect() == [(0, 0, 10)] * 14
    assert "collect_list" not in plans[0] and "Window" not in plans[0]


@pytest.mark.parametrize("forecast", selection.CHALLENGER_METHODS.values())
def test_truncated_histories_give_same_forecast_as_filtered_input(
    stored_sales, forecast
):
    rng = np.random.default_rng(0)
    start_offsets = {"P1": 0, "P2": 20, "P3": 27, "P4": 38, "P5": 41}
    rows = [
        row
        for product, start in start_offsets.items()
        for row in series(rng.poisson(9, 50), start, product=product)
    ]
    daily_df = series_days(stored_sales(rows))
    actual = forecast(
        smoothing.truncate_histories(
            smoothing.collect_histories(daily_df), lit(day(40))
        )
    ).collect()
    assert actual and sorted(actual) == sorted(
        forecast(daily_df.filter(col("sale_date") <= day(40))).collect()
    )


def test_backtest_sends_only_rows_near_origin_to_python(lean_query):
    df = lean_query("recursive_backtest", 1 + 14 + 14).select(
        "sale_date", "forecast_units"
    )
    assert sorted(df.collect()) == [(day(n), 10) for n in range(172, 200)]


def test_validation_uses_one_feature_window_and_sends_only_holdout_to_python(
    lean_query,
):
    # The other Window operator computes the train/holdout split.
    assert (
        get_executed_plan(lean_query("holdout_predictions", 14)).count("- Window ") == 2
    )
    assert lean_query("accuracy_ranking", 14).select(
        "product_id", "mae_pct"
    ).collect() == [("P1", 0)]


def test_orders_fit_pooled_model_only_at_latest_origin(lean_query, monkeypatch):
    original_levels, origins = pooled._levels, set()

    def capture_origins(cells_df):
        origins.update(row.origin for row in cells_df.collect())
        return original_levels(cells_df)

    monkeypatch.setattr(pooled, "_levels", capture_origins)
    assert lean_query("whole_range_orders", 1 + 14).select(
        "recommended_reorder_qty"
    ).collect() == [(80,)]
    assert origins == {day(199)}


def test_live_only_cold_start_forecast_matches_full_run(stored_sales):
    rng = np.random.default_rng(1)
    sales_df = stored_sales(
        series(rng.poisson(20, 100))
        + series([*rng.poisson(5, 18), 90, 4], 80, product="P2")
    )
    actual = sorted(cold_start_forecast(sales_df, live_only=True).collect())
    expected = sorted(
        cold_start_forecast(sales_df)
        .filter(col("origin") == last_sale_date(sales_df))
        .collect()
    )
    assert len(actual) == 14 and [row[:-1] for row in actual] == [
        row[:-1] for row in expected
    ]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-12
    )


def test_lost_units_window_sums_use_integer_hundredths(stored_sales):
    df = with_lost_units(
        series_days(
            stored_sales(
                [
                    make_sale(0, 0.1),
                    make_sale(1, 0.2),
                    make_sale(2, 0.05, stockout_flag=True),
                ]
            )
        )
    )
    # Spark query plans mark LongType attributes with an L suffix.
    assert set(re.findall(r"sum\(\w+#\d+(L?)\) windowspec", get_executed_plan(df))) == {
        "L"
    }
    assert df.filter("stockout").select("expected_units", "lost_units").collect() == [
        (0.15, 0.1)
    ]
