"""Tests for queries without an exact reference result: expected rows, invariants and holdout accuracy.

Accuracy is only checked on the medium dataset, because sales in the edge-case dataset (``awkward_dir``) are pure noise.
"""

import math
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators.features import FEATURES
from shelfcast.queries import by_name
from shelfcast.queries.sql import render_sql
from tests.support import assert_same_rows, query_results, run_sql

SERIES_KEY = ["store_id", "product_id"]
DAY = pd.Timedelta(days=1)


class QueryHarness:
    """Expose query results and reference SQL results for one data directory as pandas DataFrames."""

    def __init__(self, get_result, data_dir, is_realistic):
        self.result_of = get_result
        self.data_dir = data_dir
        self.is_realistic = is_realistic
        self.query, self.sql = cache(self.query), cache(self.sql)
        daily_df = (
            self.stated("series_days")
            .astype({"units": float})
            .sort_values([*SERIES_KEY, "sale_date"])
        )
        units = daily_df.groupby(SERIES_KEY)["units"]
        self.days = daily_df.assign(
            number=units.cumcount() + 1,
            total_days=units.transform("size"),
            lag_7=units.shift(7),
            mean_14=units.transform(lambda values: values.shift().rolling(14).mean()),
        )
        self.last_date = pd.Timestamp(self.stated("last_date").iloc[0, 0])

    def query(self, name):
        return _with_timestamps(self.result_of(name).to_pandas())

    def sql(self, sql_text):
        return _with_timestamps(pd.DataFrame(run_sql(self.data_dir, sql_text)))

    def stated(self, name):
        return self.sql(render_sql(name))

    def horizons(self, min_history_days, max_history_days=np.inf):
        """Return the expected live and backtest forecast rows, with each series' state at the forecast origin."""
        frames = []
        for origin in self.last_date, self.last_date - 14 * DAY:
            latest = (
                self.days[self.days["sale_date"] <= origin].groupby(SERIES_KEY).tail(1)
            )
            active = latest[
                latest["number"].between(min_history_days, max_history_days)
                & (latest["sale_date"] > origin - 14 * DAY)
            ]
            frames.append(
                expand_forecast_horizon(active.assign(origin=origin), "origin")
            )
        actuals = self.days[[*SERIES_KEY, "sale_date", "units"]].set_axis(
            [*SERIES_KEY, "forecast_date", "actual_units"], axis=1
        )
        return pd.concat(frames).merge(actuals, how="left")


def _with_timestamps(df):
    date_columns = [
        name for name in df if name.endswith(("_date", "_start", "origin", "_before"))
    ]
    return df.assign(**{name: pd.to_datetime(df[name]) for name in date_columns})


def expand_forecast_horizon(df, origin_column="sale_date"):
    return pd.concat(
        df.assign(forecast_date=df[origin_column] + step * DAY) for step in range(1, 15)
    )


def assert_frames_equal(actual, expected, *columns):
    def to_records(df):
        return (
            df[list(columns)]
            .astype(object)
            .where(df[list(columns)].notna(), None)
            .to_dict("records")
        )

    assert_same_rows(to_records(actual), to_records(expected))


def assert_finite_non_negative(values):
    assert np.isfinite(values).all(axis=None) and (values >= 0).all(axis=None)


def total_absolute_error(df, prediction_column, actual_column="actual_units"):
    return (df[prediction_column] - df[actual_column]).abs().sum()


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def chain(spark, request):
    data_dir = request.getfixturevalue(request.param)
    selected = [
        test.originalname.removeprefix("test_")
        for test in request.session.items
        if test.path == request.path
    ]
    with query_results(
        spark, data_dir, [name for name in selected if name in by_name()]
    ) as get_result:
        yield QueryHarness(
            get_result, data_dir, is_realistic=request.param == "medium_dir"
        )


def test_holdout_predictions(chain):
    result = chain.query("holdout_predictions")
    holdout = chain.stated("eligible_series").query("split == 'validation'")
    assert_frames_equal(result, holdout, *result.columns.drop("prediction"))
    assert np.isfinite(result["prediction"]).all()
    if chain.is_realistic:
        assert total_absolute_error(
            result, "prediction", "units_sold"
        ) < total_absolute_error(holdout, "lag_7", "units_sold")


def test_demand_forecast(chain):
    result = chain.query("demand_forecast")
    eligible = chain.stated("eligible_series")
    sorted_df = eligible.sort_values(
        ["sale_date", "product_name", "category"], na_position="first"
    )
    origin_rows = sorted_df.assign(
        sale_date=sorted_df.groupby(SERIES_KEY)["sale_date"].transform("max")
    ).drop_duplicates(SERIES_KEY)
    assert_frames_equal(
        result,
        expand_forecast_horizon(origin_rows),
        *result.columns.drop("forecast_units"),
    )
    assert_finite_non_negative(result["forecast_units"])
    assert result["forecast_units"].equals(result["forecast_units"].round(1))
    if chain.is_realistic:
        assert result["forecast_units"].sum() == pytest.approx(
            eligible.query("split == 'validation'")["units_sold"].sum(), rel=0.25
        )


def test_forecast_run_matches_component_queries(chain):
    result = chain.query("forecast_run").set_index(SERIES_KEY).sort_index()
    holdout = (
        chain.query("holdout_predictions")
        .eval("miss = abs(prediction - units_sold)")
        .groupby(SERIES_KEY)
    )
    mae = holdout["miss"].mean()
    mean_units = holdout["units_sold"].mean()
    assert result.index.equals(mae.index)
    np.testing.assert_allclose(result["mae"], mae, atol=0.00501)
    np.testing.assert_allclose(result["avg_daily_units"], mean_units, atol=0.00501)
    np.testing.assert_allclose(
        result["mae_pct"],
        100 * mae / mean_units.clip(lower=1e-6),
        atol=0.0501,
        rtol=1e-9,
    )

    forecast = chain.query("demand_forecast").sort_values(
        "forecast_date", ignore_index=True
    )
    units = forecast.groupby(SERIES_KEY)["forecast_units"]
    reorder_qty = units.apply(lambda values: values.iloc[:5].sum() + 3 * values.mean())
    np.testing.assert_allclose(
        result["recommended_reorder_qty"], reorder_qty, atol=0.50001
    )
    assert list(result["peak_demand_units"]) == list(units.max())
    assert list(result["peak_demand_date"]) == list(
        forecast["forecast_date"][units.idxmax()]
    )
    assert list(result["reorder_before"]) == list(
        forecast.groupby(SERIES_KEY)["forecast_date"].min() + 4 * DAY
    )


def test_accuracy_ranking(chain):
    result = chain.query("accuracy_ranking")
    expected = chain.query("forecast_run").sort_values(["mae_pct", *SERIES_KEY])
    assert_frames_equal(
        result, expected.assign(position=range(1, len(expected) + 1)), *result.columns
    )


def test_end_to_end_run(chain):
    result = chain.query("end_to_end_run")
    store_totals = chain.sql(
        """SELECT store_id, count(*) AS sales_rows, sum(units_sold) AS total_units, sum(revenue_inr) AS total_revenue,
                  count(*) FILTER (stockout_flag) AS stockout_days
           FROM retail_sales GROUP BY 1"""
    )
    assert_frames_equal(result, store_totals, *store_totals.columns)
    csv_round_trip_sql = """(SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category)
                    FROM retail_sales)"""
    eligibility = chain.sql(
        render_sql("series_eligibility").replace("retail_sales", csv_round_trip_sql)
    )
    eligible_counts = eligibility.groupby("store_id", as_index=False).agg(
        forecast_series=("is_eligible", "sum")
    )
    assert_frames_equal(result, eligible_counts, "store_id", "forecast_series")
    assert (result["forecast_rows"] == 14 * result["forecast_series"]).all()
    for name in "avg_mae_pct", "reorder_qty":
        assert (result[name] >= 0).equals(result["forecast_series"] > 0)


def test_nightly_refresh(chain):
    result = chain.query("nightly_refresh")
    merged_sql = f"({render_sql('sales_file_merge')})"
    upserted_sql = f"({render_sql('sales_upsert').replace('retail_sales', merged_sql)})"
    expected = chain.sql(
        f"""WITH final AS MATERIALIZED {upserted_sql}
            SELECT store_id, product_id, coalesce(sales_rows, 0) AS sales_rows, total_units, sold.last_date,
                   ['ineligible', 'removed', 'added', 'continued'][
                       1 + (old.is_eligible IS TRUE)::INT + 2 * (new.is_eligible IS TRUE)::INT] AS status,
                   CASE WHEN new.is_eligible THEN sold.last_date + 5 END AS reorder_before
            FROM (SELECT store_id, product_id, count(*) AS sales_rows, sum(units_sold) AS total_units,
                         max(sale_date) AS last_date FROM final GROUP BY ALL) sold
            JOIN ({render_sql("series_eligibility").replace("retail_sales", "final")}) new USING (store_id, product_id)
            FULL JOIN ({render_sql("series_eligibility")}) old USING (store_id, product_id)"""
    )
    assert_frames_equal(result, expected, *expected.columns)
    assert_finite_non_negative(
        result.dropna(subset="reorder_before")[["mae_pct", "recommended_reorder_qty"]]
    )


def test_model_forecast_chart(chain):
    result = chain.query("model_forecast_chart")
    assert_frames_equal(
        result.query("type == 'Actual'"),
        chain.stated("recent_actuals"),
        *SERIES_KEY,
        "day",
        "units",
    )
    forecast = result.query("type == 'Forecast'")
    forecast = forecast.assign(
        forecast_date=pd.to_datetime(forecast["day"]),
        forecast_units=forecast["units"].astype(float),
    )
    assert_frames_equal(
        forecast,
        chain.query("demand_forecast"),
        *SERIES_KEY,
        "forecast_date",
        "forecast_units",
    )


def test_best_model_forecast(chain):
    result = chain.query("best_model_forecast")
    scored = chain.query("recursive_backtest")
    assert_frames_equal(
        result,
        expand_forecast_horizon(chain.days.query("74 <= number == total_days")),
        *SERIES_KEY,
        "forecast_date",
    )
    assert_finite_non_negative(result["forecast_units"])
    scored = scored.rename(columns={"sale_date": "forecast_date"})
    backtests = {"boosted": scored}
    for method, name in ("baseline", "recursive_baseline_forecast"), (
        "smoothing",
        "smoothing_forecast",
    ):
        selected = result[result["method"] == method]
        assert_frames_equal(
            selected,
            chain.stated(name).merge(selected[SERIES_KEY].drop_duplicates()),
            *SERIES_KEY,
            "forecast_units",
        )
        backtest_sql = render_sql(name).replace(
            "retail_sales", "(FROM retail_sales WHERE sale_date <= DATE 'ORIGIN')"
        )
        origins = [chain.last_date - 14 * DAY, chain.last_date - 28 * DAY]
        forecasts = pd.concat(
            chain.sql(backtest_sql.replace("ORIGIN", f"{day:%F}")).assign(origin=day)
            for day in origins
        )
        backtests[method] = scored.drop(columns="forecast_units").merge(forecasts)
    series = result.drop_duplicates(SERIES_KEY)
    for method, rows in backtests.items():
        errors_by_series = rows.eval(
            "miss = abs(forecast_units - actual_units)"
        ).groupby(SERIES_KEY, as_index=False)
        expected = errors_by_series.agg(
            scored_days=("miss", "size"), **{f"{method}_mae": ("miss", "mean")}
        )
        assert_frames_equal(
            series.query("scored_days > 0"), expected, *expected.columns
        )
    mae_by_method = series[["baseline_mae", "smoothing_mae", "boosted_mae"]].fillna(
        {"boosted_mae": 0}
    )
    assert (mae_by_method.idxmin(axis=1) == series["method"] + "_mae").all()


def test_reconciled_forecast(chain):
    result = chain.query("reconciled_forecast").astype(
        {"base_units": float, "weight": float}
    )
    result = result.eval("shift = (reconciled_units - base_units) / weight")
    expected = chain.sql(
        """SELECT DISTINCT forecast_date, store_id, product_id, forecast_units::DOUBLE AS base_units,
                  greatest(base_units, 1) AS weight,
                  (SELECT coalesce(sum(units_sold), 0) / 4 FROM retail_sales s
                   WHERE s.store_id = f.store_id AND s.product_id = f.product_id
                     AND isodow(sale_date) = isodow(forecast_date) AND issue_date - sale_date BETWEEN 0 AND 27) AS usual
           FROM planner_forecasts f
           WHERE forecast_units IS NOT NULL AND issue_date = (SELECT max(issue_date) FROM planner_forecasts)"""
    )
    series = result.query("level == 'series'")
    assert_frames_equal(series, expected, *expected.columns.drop("usual"))
    assert_finite_non_negative(series["reconciled_units"])
    series = series.merge(expected[["forecast_date", *SERIES_KEY, "usual"]]).eval(
        "base_units = usual"
    )
    gradient = series["shift"]
    for level, id_columns in (
        ("store", ["store_id"]),
        ("product", ["product_id"]),
        ("chain", []),
    ):
        nodes = result[result["level"] == level]
        group_key = ["forecast_date", *id_columns]
        sums = series.groupby(group_key, as_index=False)[
            ["base_units", "weight", "reconciled_units"]
        ].sum()
        assert_frames_equal(nodes, sums, *sums.columns)
        gradient = gradient + series[group_key].merge(nodes, how="left")["shift"]
    assert (gradient >= -1e-4).all() and (
        gradient[series["reconciled_units"] > 0] <= 1e-4
    ).all()


def test_inventory_replay(chain):
    expected = []
    for series_key, rows in chain.stated("series_days").groupby(SERIES_KEY):
        units = (
            rows.set_index("sale_date")["units"].sort_index().asfreq("D", fill_value=0)
        )
        demand = [Fraction(max(units_sold, 0)) for units_sold in units]
        targets = [
            round(8 * sum(demand[end - 14 : end]) / 14)
            for end in range(14, len(demand) + 1)
        ]
        stock_levels = targets[:1]
        orders = [0] * 5
        lost_sales = []
        for daily_demand, target in zip(demand[14:], targets[1:]):
            lost_sales.append(max(daily_demand - stock_levels[-1], 0))
            stock_levels.append(max(stock_levels[-1] - daily_demand, 0) + orders[-5])
            orders.append(
                max(math.ceil(target - stock_levels[-1] - sum(orders[-4:])), 0)
            )
        if lost_sales:
            totals = (
                len(lost_sales),
                sum(demand[14:]),
                sum(lost_sales),
                sum(orders),
                np.count_nonzero(lost_sales),
            )
            expected.append(
                [
                    *series_key,
                    *map(
                        float,
                        [
                            *totals,
                            sum(stock_levels[1:]) / len(lost_sales),
                            stock_levels[-1],
                            sum(orders[-5:]),
                        ],
                    ),
                ]
            )
    result = (
        chain.query("inventory_replay")
        .set_index(SERIES_KEY)
        .astype(float)
        .reset_index()
    )
    assert_frames_equal(
        result, pd.DataFrame(expected, columns=result.columns), *result.columns
    )


def test_recursive_backtest(chain):
    result = chain.query("recursive_backtest")
    daily_df = chain.days
    frames = []
    for origin in chain.last_date - 14 * DAY, chain.last_date - 28 * DAY:
        eligible = daily_df[
            (daily_df["sale_date"] == origin) & (daily_df["number"] >= 74)
        ][[*SERIES_KEY, "number"]]
        in_horizon = daily_df["sale_date"].between(origin + DAY, origin + 14 * DAY)
        actuals = daily_df.loc[in_horizon, [*SERIES_KEY, "sale_date", "units"]].merge(
            eligible
        )
        seasonal_naive_row = (
            actuals["number"] - 6 + ((actuals["sale_date"] - origin).dt.days - 1) % 7
        )
        frames.append(
            actuals.assign(origin=origin, number=seasonal_naive_row).rename(
                columns={"units": "actual_units"}
            )
        )
    expected = pd.concat(frames).merge(daily_df[[*SERIES_KEY, "number", "units"]])
    assert_frames_equal(result, expected, *result.columns.drop("forecast_units"))
    assert_finite_non_negative(result["forecast_units"])
    if chain.is_realistic:
        assert total_absolute_error(result, "forecast_units") < total_absolute_error(
            expected, "units"
        )


def test_saved_model_scoring(chain):
    result = chain.query("saved_model_scoring")
    is_after_cutoff = chain.days["sale_date"] > chain.last_date - 14 * DAY
    trained_series = (
        chain.days[~is_after_cutoff]
        .groupby(SERIES_KEY, as_index=False)
        .size()
        .query("size >= 74")
        .eval("training_rows = size - 14")
    )
    expected = (
        chain.days[is_after_cutoff]
        .merge(trained_series)
        .rename(columns={"units": "actual_units"})
    )
    assert_frames_equal(result, expected, *result.columns.drop("prediction"))
    assert np.isfinite(result["prediction"]).all()
    if chain.is_realistic:
        assert total_absolute_error(result, "prediction") < total_absolute_error(
            expected, "lag_7"
        )


def test_changed_series_retrain(chain):
    result = chain.query("changed_series_retrain")
    eligible = chain.sql(
        f"""SELECT store_id, product_id, max(sale_date) AS sale_date,
                   (store_id, product_id) IN (SELECT (store_id, product_id) FROM sales_corrections) AS retrained
            FROM ({render_sql("sales_upsert")})
            WHERE units_sold IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT sale_date) >= 74"""
    )
    assert_frames_equal(
        result,
        expand_forecast_horizon(eligible),
        *result.columns.drop("forecast_units"),
    )
    assert_finite_non_negative(result["forecast_units"])


def test_model_tuning(chain):
    result = chain.query("model_tuning")
    holdout = chain.days.query("total_days >= 74 and number > total_days - 14")
    means = holdout.groupby(SERIES_KEY, as_index=False).agg(
        avg_daily_units=("units", "mean")
    )
    grid = pd.concat(
        means.assign(depth=depth, trees=trees)
        for depth in (2, 3)
        for trees in (50, 100, 200)
    )
    assert_frames_equal(result, grid, *grid.columns)
    best = result.sort_values(["mae", "trees", "depth"]).drop_duplicates(SERIES_KEY)
    assert_frames_equal(result.query("is_best"), best, *result.columns)
    assert_finite_non_negative(result["mae"])
    if chain.is_realistic:
        assert 14 * best["mae"].sum() < total_absolute_error(holdout, "lag_7", "units")


def test_feature_importance(chain):
    result = chain.query("feature_importance")
    train_df = chain.days.query("total_days >= 74 and number > 14")
    expected = train_df.groupby(SERIES_KEY, as_index=False).agg(
        training_rows=("units", "size"),
        labels=("units", "nunique"),
        flags=("promoted", "nunique"),
    )
    assert_frames_equal(
        result,
        pd.concat(expected.assign(feature=name) for name in FEATURES),
        *result.columns.drop("importance"),
    )
    assert_finite_non_negative(result["importance"])
    np.testing.assert_allclose(
        result.groupby(SERIES_KEY)["importance"].sum(),
        (expected["labels"] > 1).astype(float),
    )
    assert (
        not result.merge(expected.query("flags == 1"))
        .query("feature == 'on_promotion'")["importance"]
        .any()
    )


def test_promotion_timing(chain):
    result = chain.query("promotion_timing")
    daily_df = chain.days
    daily_df = daily_df[
        (daily_df["total_days"] >= 74)
        & (daily_df.groupby(SERIES_KEY)["promoted"].transform("sum") >= 5)
    ]
    assert_frames_equal(
        result,
        expand_forecast_horizon(daily_df.groupby(SERIES_KEY).tail(1)),
        *SERIES_KEY,
        "forecast_date",
    )
    assert_finite_non_negative(result[["base_units", "promoted_units"]])
    losses = result.eval("loss = base_units - promoted_units")
    best = losses.sort_values(["loss", "forecast_date"]).drop_duplicates(SERIES_KEY)
    assert_frames_equal(result.query("is_best"), best, *result.columns)
    if chain.is_realistic:
        means = daily_df.groupby(["promoted", *SERIES_KEY])["units"].mean()
        lift = means.loc[True].sum() / means.loc[False].sum()
        assert result["promoted_units"].sum() / result[
            "base_units"
        ].sum() == pytest.approx(lift, rel=0.25)


def test_model_anomalies(chain):
    result = chain.query("model_anomalies")
    expected = chain.days.query("total_days >= 74 and number > 14")
    assert_frames_equal(result, expected, *SERIES_KEY, "sale_date", "units")
    assert_finite_non_negative(result["expected_units"])
    residuals = result["units"] - result["expected_units"]
    rmse = np.sqrt(
        (residuals**2).groupby([result[name] for name in SERIES_KEY]).transform("mean")
    )
    np.testing.assert_allclose(
        result["score"], (residuals / rmse).where(rmse >= 1e-6, 0)
    )
    assert (result["is_anomaly"] == (result["score"].abs() > 3)).all()
    if chain.is_realistic:
        assert (
            0
            < residuals.abs().sum()
            < total_absolute_error(expected, "mean_14", "units")
        )


def test_global_model_forecast(chain):
    result = chain.query("global_model_forecast")
    expected = chain.horizons(14)
    assert_frames_equal(result, expected, *result.columns.drop("forecast_units"))
    assert_finite_non_negative(result["forecast_units"])
    if chain.is_realistic:
        history = chain.days[chain.days["sale_date"] <= chain.last_date - 14 * DAY]
        weekday = history["sale_date"].dt.dayofweek.rename("weekday")
        latest = history.groupby([*SERIES_KEY, weekday])["units"].last().rename("naive")
        naive = expected.assign(weekday=expected["forecast_date"].dt.dayofweek).join(
            latest, on=[*SERIES_KEY, "weekday"]
        )
        assert total_absolute_error(result, "forecast_units") < total_absolute_error(
            naive.fillna({"naive": 0}), "naive"
        )


def test_forecast_intervals(chain):
    result = chain.query("forecast_intervals")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    assert_frames_equal(
        result, chain.horizons(74), *result.columns.drop(list(quantiles))
    )
    assert_finite_non_negative(result[list(quantiles)])
    assert result.eval("p10 <= p50 <= p90").all()

    def pinball_loss(df):
        residuals = {q: df["actual_units"] - df[name] for name, q in quantiles.items()}
        return sum(
            np.maximum(q * residual, (q - 1) * residual).sum()
            for q, residual in residuals.items()
        )

    if chain.is_realistic:
        backtest = result.dropna()
        history = chain.days[
            chain.days["sale_date"] <= chain.last_date - 14 * DAY
        ].groupby(SERIES_KEY)["units"]
        baseline = pd.DataFrame(
            {name: history.quantile(q) for name, q in quantiles.items()}
        )
        assert 0.7 <= backtest.eval("p10 <= actual_units <= p90").mean() <= 0.9
        assert pinball_loss(backtest) < pinball_loss(
            backtest.drop(columns=list(quantiles)).join(baseline, on=SERIES_KEY)
        )


def test_cold_start_forecast(chain):
    result = chain.query("cold_start_forecast")
    expected = chain.horizons(1, 73).rename(columns={"number": "history_days"})
    assert_frames_equal(result, expected, *result.columns.drop("forecast_units"))
    assert_finite_non_negative(result["forecast_units"])
    if chain.is_realistic:
        assert total_absolute_error(result, "forecast_units") < total_absolute_error(
            expected, "units"
        )


def test_forecast_value_added(chain):
    result = chain.query("forecast_value_added")
    planner_forecasts = chain.sql(
        """SELECT DISTINCT store_id, product_id, issue_date, forecast_date AS sale_date,
                  forecast_units::DOUBLE AS planned
           FROM planner_forecasts WHERE forecast_units IS NOT NULL AND forecast_date > issue_date"""
    )
    eligible_from = (
        chain.days.query("number == 74")
        .set_index(SERIES_KEY)["sale_date"]
        .rename("matured")
    )
    scored = (
        planner_forecasts.merge(chain.days)
        .join(eligible_from, on=SERIES_KEY)
        .query("matured <= issue_date")
    )
    errors_by_series = scored.eval("miss = abs(planned - units)").groupby(
        SERIES_KEY, as_index=False
    )
    expected = errors_by_series.agg(days=("miss", "size"), planner_mae=("miss", "mean"))
    assert_frames_equal(result, expected, *expected.columns)
    assert_finite_non_negative(result["model_mae"])
    if chain.is_realistic:
        assert scored["issue_date"].nunique() >= 7


def test_unconstrained_forecast(chain):
    result = chain.query("unconstrained_forecast")
    assert_frames_equal(
        result,
        expand_forecast_horizon(chain.days.query("74 <= number == total_days")),
        *SERIES_KEY,
        "forecast_date",
    )
    assert_finite_non_negative(result["forecast_units"])


def test_whole_range_orders(chain):
    result = chain.query("whole_range_orders")
    active = chain.horizons(1).drop_duplicates(["origin", *SERIES_KEY])
    active = active[active["origin"] == chain.last_date]
    expected = active.assign(
        method=np.where(active["number"] >= 74, "boosted", "cold_start")
    )
    assert_frames_equal(result, expected, *SERIES_KEY, "method")
    assert_finite_non_negative(result["recommended_reorder_qty"])
    assert (result["reorder_before"] == chain.last_date + 5 * DAY).all()


def test_stockout_risk(chain):
    result = chain.query("stockout_risk")
    samples = chain.sql(
        """SELECT sale_date, store_id, product_id, coalesce(bool_or(stockout_flag), false) AS had_stockout
           FROM retail_sales GROUP BY 1, 2, 3
           QUALIFY sale_date > min(sale_date) OVER (PARTITION BY store_id, product_id)"""
    )
    is_scored = samples["sale_date"] > chain.last_date - 28 * DAY
    assert_frames_equal(result, samples[is_scored], *samples.columns)
    assert result["risk"].between(0, 1).all()
    if chain.is_realistic:
        labels = result["had_stockout"]
        base_rate = samples["had_stockout"][~is_scored].mean()
        roc_auc = (result["risk"].rank()[labels].mean() - (labels.sum() + 1) / 2) / (
            ~labels
        ).sum()
        assert roc_auc >= 0.7
        assert ((result["risk"] - labels) ** 2).sum() < (
            (base_rate - labels) ** 2
        ).sum()


def test_demand_factors(chain):
    result = (
        chain.query("demand_factors").set_index(["dimension", "member"]).sort_index()
    )
    daily_df = chain.days.query("units > 0")
    members = {
        "store": daily_df["store_id"],
        "product": daily_df["product_id"],
        "date": daily_df["sale_date"].dt.strftime("%F"),
    }
    fitted = np.prod(
        [
            member.map(result.loc[dimension, "factor"])
            for dimension, member in members.items()
        ],
        axis=0,
    )
    for dimension, member in members.items():
        totals = (
            daily_df.assign(fitted=fitted)
            .groupby(member)
            .agg(
                days=("units", "size"), units=("units", "sum"), fitted=("fitted", "sum")
            )
        )
        assert result.loc[dimension, "days"].to_dict() == totals["days"].to_dict()
        np.testing.assert_allclose(
            result.loc[dimension, "actual_units"].astype(float), totals["units"]
        )
        np.testing.assert_allclose(totals["fitted"], totals["units"], rtol=0.001)
    assert (result["factor"] > 0).all()
    assert [
        result.loc[dimension, "factor"].mean() for dimension in ("store", "date")
    ] == pytest.approx([1, 1], abs=1e-9)


def test_series_clusters(chain):
    result = chain.query("series_clusters").set_index(SERIES_KEY).sort_index()
    units_by_weekday = chain.days.groupby(
        [*SERIES_KEY, chain.days["sale_date"].dt.dayofweek]
    )["units"]
    means = units_by_weekday.mean().unstack()
    means = means[
        (units_by_weekday.size().unstack() >= 4).all(axis=1) & (means.sum(axis=1) > 0)
    ]
    profiles = np.stack(result["profile"])
    assert result.index.equals(means.index)
    np.testing.assert_allclose(
        profiles, means.div(means.mean(axis=1), axis=0), atol=1e-12
    )
    assert set(result["cluster"]) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[result["cluster"] == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result["distance"],
        distances[np.arange(len(result)), result["cluster"]],
        atol=1e-12,
    )
    assert (result["distance"] <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    if chain.is_realistic:
        assert (result["distance"] ** 2).sum() <= (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum() / 2


def test_similar_products(chain):
    result = chain.query("similar_products").sort_values(["product_id", "position"])
    last_sunday = chain.last_date - (chain.last_date.dayofweek + 1) % 7 * DAY
    weeks_ago = (last_sunday - chain.days["sale_date"]).dt.days // 7
    weekly_units = (
        chain.days.groupby([weeks_ago, "product_id"])["units"]
        .sum()
        .unstack()
        .reindex(range(52))
        .fillna(0)
    )
    correlations = weekly_units.loc[:, weekly_units.nunique() > 1].corr()
    assert set(result["product_id"]) == set(correlations)
    hits = []
    for product, rows in result.groupby("product_id"):
        candidates = correlations[product].drop(product)
        assert (
            list(rows["position"]) == [1, 2, 3, 4, 5] and rows["neighbour_id"].is_unique
        )
        assert rows["correlation"].is_monotonic_decreasing
        np.testing.assert_allclose(
            rows["correlation"], candidates[rows["neighbour_id"]], atol=1e-9
        )
        hits += list(rows["correlation"] >= candidates.nlargest(5).min() - 1e-6)
    assert np.mean(hits) >= 0.9


def test_store_product_embeddings(chain):
    result = chain.query("store_product_embeddings")
    expected = (
        np.log1p(chain.days.groupby(SERIES_KEY)["units"].mean().clip(lower=0))
        .rename("level")
        .reset_index()
    )
    expected["is_test"] = expected.groupby("store_id").cumcount() % 5 == 4
    assert_frames_equal(result, expected, *expected.columns)
    assert np.isfinite(result["predicted_level"]).all()
    train_mean = result.query("not is_test")["level"].mean()
    for is_test, rows in result.groupby("is_test"):
        if chain.is_realistic or not is_test:
            assert ((rows["predicted_level"] - rows["level"]) ** 2).sum() < (
                (train_mean - rows["level"]) ** 2
            ).sum()


def test_promotion_plan(chain):
    result = chain.query("promotion_plan")
    assert not result.duplicated(SERIES_KEY).any()
    assert (
        result["promotion_date"]
        .between(chain.last_date + DAY, chain.last_date + 14 * DAY)
        .all()
    )
    assert (result["promotion_price_inr"] < result["regular_price_inr"]).all()
    assert result.eval(
        "promoted_units > base_units and extra_revenue_inr > 0 and extra_margin_inr >= 0"
    ).all()
    for _, promotions in result.sort_values("priority").groupby("store_id"):
        assert (
            list(promotions["priority"]) == [1, 2, 3][: len(promotions)]
            and promotions["extra_revenue_inr"].is_monotonic_decreasing
        )
    if chain.is_realistic:
        assert result["discount_pct"].corr(-result["elasticity"]) > 0.3


def test_approx_demand_profile(chain):
    exact_counts = chain.sql(
        """SELECT ['category_month', 'category', 'month', 'all'][grouping(category, month_start) + 1] AS level,
                  category, month_start, count(*) AS sales_rows, count(DISTINCT store_id) AS stores,
                  count(DISTINCT product_id) AS products, count(DISTINCT (store_id, product_id)) AS series
           FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM retail_sales WHERE units_sold > 0)
           GROUP BY CUBE (category, month_start)"""
    )
    result = chain.query("approx_demand_profile")
    assert_frames_equal(
        result, exact_counts, "level", "category", "month_start", "sales_rows"
    )
    joined = result.merge(exact_counts)
    for approx_column, exact_column in (
        ("store_count", "stores"),
        ("product_count", "products"),
        ("series_count", "series"),
    ):
        assert (
            (joined[approx_column] - joined[exact_column]).abs()
            <= np.maximum(2, 0.05 * joined[exact_column])
        ).all()
        assert (joined[approx_column] >= 1).all()


def test_approx_demand_quantiles(chain):
    result = chain.query("approx_demand_quantiles").set_index("product_id")
    units_by_product = chain.days.groupby("product_id")["units"]
    assert len(result) == units_by_product.ngroups
    for product, units in units_by_product:
        row = result.loc[product]
        assert (row["days"], row["max_units"]) == (len(units), units.max())
        for name, q in ("p50", 0.5), ("p90", 0.9), ("p99", 0.99):
            assert (units == row[name]).any()
            assert (units < row[name]).mean() <= q + 0.005 and (
                units <= row[name]
            ).mean() >= q - 0.005
