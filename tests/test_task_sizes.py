"""Check that larger inputs increase partition count rather than partition size, without unnecessary shuffles."""

import re

import pyarrow.parquet as pq
import pytest

from shelfcast.models import factors
from shelfcast.operators import balance, quality
from shelfcast.plans import retrain
from shelfcast.queries import by_name
from shelfcast.schemas import SALES_SCHEMA, SERIES_KEY
from shelfcast.sources import tables
from tests.support import Stopped, make_arrow_table, series, stop, write_tables


@pytest.fixture
def large_dir(tmp_path, monkeypatch, session_settings):
    """Write three 80-day series and lower the target task size to get 32 tasks instead of the session's 8."""
    data_dir = tmp_path / "all sales"
    data_dir.mkdir()
    write_tables(
        data_dir,
        retail_sales=[
            row for n in range(3) for row in series(range(80), n, store=f"S{n}")
        ],
    )
    monkeypatch.setattr(
        balance,
        "TASK_FILE_BYTES",
        (data_dir / "retail_sales.parquet").stat().st_size // 20,
    )
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return str(data_dir)


def get_shuffle_partition_counts(df):
    """Return the partition count of each hash shuffle, in reverse execution order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    ]


def test_model_fitting_partitions_scale_with_input_size(spark, large_dir):
    predictions_df = by_name()["holdout_predictions"](spark, large_dir)
    assert get_shuffle_partition_counts(predictions_df) == [32, 8]
    assert predictions_df.count() == 3 * 14


def test_partition_count_depends_on_total_file_size(spark, tmp_path, monkeypatch):
    for file_index in range(100):
        pq.write_table(
            make_arrow_table(series([1]), SALES_SCHEMA),
            tmp_path / f"{file_index}.parquet",
        )
    monkeypatch.setattr(
        balance, "TASK_FILE_BYTES", 2 * (tmp_path / "0.parquet").stat().st_size
    )
    assert get_shuffle_partition_counts(
        balance.spread(tables.read(spark, str(tmp_path), SALES_SCHEMA), SERIES_KEY)
    ) == [64]
    assert get_shuffle_partition_counts(balance.spread(spark.range(10), ["id"])) == [8]


def test_each_retraining_wave_is_sized_by_its_own_input_files(
    spark, tmp_path, large_dir, monkeypatch
):
    original_forecast = retrain.demand_forecast
    input_files = []

    def capture_input_files(history_df, settings):
        input_files.extend(history_df.inputFiles())
        return original_forecast(history_df, settings)

    monkeypatch.setattr(retrain, "demand_forecast", capture_input_files)
    table = retrain.get_forecast_table(spark, str(tmp_path / "forecasts"))
    retrain.forecast_new_sales(table, tables.sales(spark, large_dir), wave_size=1)
    assert input_files and len(input_files) == len(set(input_files))
    assert table.read().count() == 3 * 14


def test_scoring_feature_partitions_scale_with_input_size(spark, large_dir):
    assert 32 in get_shuffle_partition_counts(
        by_name()["saved_model_scoring"](spark, large_dir)
    )


def test_holdout_split_aggregation_and_sort_partitions_scale_with_input_size(
    spark, large_dir
):
    df = by_name()["holdout_split"](spark, large_dir)
    assert get_shuffle_partition_counts(df) == [32, 32]
    assert dict(df.groupBy("split").count().collect()) == {
        "train": 3 * 52,
        "validation": 3 * 14,
    }


def test_sales_consolidation_shuffles_once(spark, large_dir):
    assert get_shuffle_partition_counts(
        quality.sales_consolidate(tables.sales(spark, large_dir))
    ) == [32]


def test_gap_detection_partitions_scale_with_input_size(spark, large_dir):
    gaps_df = by_name()["reporting_gaps"](spark, large_dir)
    assert get_shuffle_partition_counts(gaps_df) == [32, 32]
    assert dict(gaps_df.select("store_id", "gap_days").collect()) == {"S0": 2, "S1": 1}


def test_demand_factor_iteration_aggregates_daily_arrays_once_for_stores_and_products(
    spark, large_dir, monkeypatch
):
    original_stash, plans = factors.stash, []

    def capture_plan(df, within):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_stash(df, within)

    monkeypatch.setattr(factors, "stash", capture_plan)
    monkeypatch.setattr(factors, "_rest_by_day", stop)
    with pytest.raises(Stopped):
        by_name()["demand_factors"](spark, large_dir)
    assert sum("aggregate(sold" in plan for plan in plans) == 1


def test_rolling_means_use_integer_sums(spark, large_dir):
    df = by_name()["rolling_features"](spark, large_dir)
    type_suffixes = re.findall(
        r"sum\(\w+#\d+(L?)\) windowspec",
        df._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert set(type_suffixes) == {"L"}
    assert {
        (row.roll_7_mean, row.roll_14_mean)
        for row in df.filter("units_sold = 14").collect()
    } == {(10.0, 6.5)}
