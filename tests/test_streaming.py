"""Test streaming jobs with out-of-order data, restarts and mid-batch crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.queries.sql import render_sql
from shelfcast.sources import tables
from shelfcast.sources.files import Journal
from shelfcast.streaming import alerts, demand, forecasts, store_figures
from shelfcast.streaming.runner import Feed
from tests import awkward_chain
from tests.support import (
    TABLE_SCHEMAS,
    Stopped,
    make_arrow_table,
    assert_same_rows,
    day,
    make_plan,
    record,
    run_sql,
    make_sale,
    series,
    values,
)

# Query name -> (source tables, streaming job, output table getter).
JOBS = {
    "stream_daily_demand": (
        ["retail_sales"],
        demand.keep_daily_demand,
        demand.daily_table,
    ),
    "stream_weekly_demand": (
        ["retail_sales"],
        demand.keep_weekly_demand,
        demand.weekly_table,
    ),
    "stream_product_velocity": (
        ["retail_sales"],
        demand.keep_product_velocity,
        demand.ranking_table,
    ),
    "stream_anomaly_alerts": (
        ["retail_sales"],
        alerts.keep_anomaly_alerts,
        alerts.standing_alerts,
    ),
    "stream_corrected_kpis": (
        ["sales_corrections"],
        store_figures.keep_store_figures,
        store_figures.store_figures,
    ),
    "stream_forecast_monitor": (
        ["retail_sales", "planner_forecasts"],
        forecasts.keep_forecast_monitor,
        forecasts.monitor_table,
    ),
    "stream_reorder_advice": (
        ["planner_forecasts"],
        forecasts.keep_reorder_advice,
        forecasts.advice_table,
    ),
}


def write_source_file(base_dir, table, rows):
    (base_dir / table).mkdir(exist_ok=True)
    file_index = len(list((base_dir / table).iterdir()))
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), base_dir / "arriving")
    (base_dir / "arriving").rename(base_dir / table / f"{file_index}.parquet")


@pytest.fixture
def stop_after_each_write(monkeypatch):
    """Crash the job after each table commit in its second micro-batch, before Spark checkpoints its progress."""
    original_append = Journal.append
    crash_entries = []

    def append_and_crash(commit_log, entry):
        original_append(commit_log, entry)
        if entry["batch_id"] == 1:
            crash_entries.append(entry)
            raise Stopped

    monkeypatch.setattr(Journal, "append", append_and_crash)
    return crash_entries


def run_with_restarts(start_query):
    """Run a streaming query, restarting it after each simulated crash. Re-raise any other failure."""
    while True:
        try:
            return start_query().awaitTermination()
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise


@pytest.mark.parametrize("name", JOBS)
def test_restarted_streaming_job_matches_batch_result(
    spark, tmp_path, awkward_dir, stop_after_each_write, name
):
    source_tables, job, get_output_table = JOBS[name]
    inputs = [Feed(spark, str(tmp_path / table)) for table in source_tables]
    if job is store_figures.keep_store_figures:
        inputs.insert(0, tables.sales(spark, awkward_dir))
    shuffled = {
        table: random.Random(5).sample(rows, len(rows))
        for table, rows in awkward_chain.generate_tables().items()
    }
    for batch_index in range(3):
        for table in source_tables:
            write_source_file(tmp_path, table, shuffled[table][batch_index::3])
        run_with_restarts(lambda: job(*inputs, str(tmp_path / "out")))
    assert stop_after_each_write
    assert_same_rows(
        get_output_table(spark, str(tmp_path / "out")).read(),
        run_sql(awkward_dir, render_sql(name)),
    )


def test_job_with_trigger_interval_processes_new_files(spark, tmp_path):
    write_source_file(tmp_path, "retail_sales", [make_sale(0, 1)])
    query = demand.keep_daily_demand(
        Feed(spark, str(tmp_path / "retail_sales")), str(tmp_path), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_source_file(tmp_path, "retail_sales", [make_sale(0, 2), make_sale(1, 5)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(demand.daily_table(spark, str(tmp_path)).read(), "total_units") == [
        3,
        5,
    ]


def test_late_rows_raise_and_withdraw_alerts_exactly_once(
    spark, tmp_path, stop_after_each_write
):
    batches = [
        series([10, 10, 3]) + series([10, 30], product="P2"),
        [make_sale(2, 7), make_sale(1, 5, product="P2"), make_sale(200, 99)],
        [make_sale(1, -34, product="P2")],
    ]
    for rows in batches:
        write_source_file(tmp_path, "retail_sales", rows)
        run_with_restarts(
            lambda: alerts.keep_anomaly_alerts(
                Feed(spark, str(tmp_path / "retail_sales")), str(tmp_path)
            )
        )
    assert values(
        alerts.read_outbox(spark, str(tmp_path)),
        "batch",
        "product_id",
        "sale_date",
        "kind",
        "event",
    ) == [
        (0, "P1", day(2), "drop", "raised"),
        (0, "P2", day(1), "spike", "raised"),
        (1, "P1", day(2), "drop", "withdrawn"),
        (1, "P1", day(200), "spike", "raised"),
        (2, "P2", day(1), "drop", "raised"),
        (2, "P2", day(1), "spike", "withdrawn"),
    ]


def test_reorder_advice_keeps_one_state_row_per_series_and_ignores_stale_plans(
    spark, tmp_path
):
    weekly_plans = [
        row for issue in range(0, 70, 7) for row in make_plan([1] * 5, issue)
    ]
    for rows in weekly_plans + make_plan([None, 4], 70)[:1], make_plan([9] * 6, 63)[
        5:
    ] + make_plan([None, 4], 70)[1:] + make_plan([7], 1):
        write_source_file(tmp_path, "planner_forecasts", rows)
        query = forecasts.keep_reorder_advice(
            Feed(spark, str(tmp_path / "planner_forecasts")), str(tmp_path)
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 1
    advice_df = forecasts.advice_table(spark, str(tmp_path)).read()
    assert values(advice_df, "issue_date", "plan_rows", "recommended_reorder_qty") == [
        (day(70), 2, 16)
    ]
