"""Check physical plans for performance problems that would not show up on small datasets."""

import re
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from shelfcast.models import factors
from shelfcast.operators.balance import join_lookup
from shelfcast.operators.demand import daily_demand, recent_sales
from shelfcast.plans import retrain
from shelfcast.plans.exports import export_sales
from shelfcast.queries import by_name
from shelfcast.schemas import SALES_SCHEMA
from shelfcast.sources import tables
from tests.support import Stopped, make_arrow_table, make_sale, values


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, small_dir, session_settings):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: get_executed_plan(by_name()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "demand_anomalies",
        "feature_table",
        "holdout_predictions",
        "recursive_backtest",
        "baseline_backtest",
        "stockout_lost_sales",
        "calendar_day_features",
    ],
)
def test_series_queries_shuffle_once_for_daily_totals_and_once_by_series(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in physical_plan.rpartition("Exchange hashpartitioning")[2]


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(store_id," in plan("series_slice") and "Exchange" not in plan(
        "series_slice"
    )
    assert "ReadSchema: struct<category:string,revenue_inr:decimal(14,2)>" in plan(
        "category_revenue"
    )
    for name in "recent_sales", "product_velocity", "reorder_coverage":
        assert re.search(
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(sale_date", plan(name)
        )


@pytest.fixture
def rows_read(spark):
    """Return a function that counts the rows an action reads from files or checkpoints, using Spark's stage metrics."""
    sc = spark.sparkContext

    def count_input_records(action):
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "measured")
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            status_store.lastStageAttempt(stage).inputRecords() for stage in stages
        )

    return count_input_records


@pytest.fixture
def dated_sales(spark, tmp_path):
    """Return 30,000 sales for one series (100 per day), sorted by date with ten days per Parquet row group."""
    rows = [make_sale(offset) for offset in range(300) for _ in range(100)]
    pq.write_table(
        make_arrow_table(rows, SALES_SCHEMA),
        tmp_path / "sales.parquet",
        row_group_size=1000,
    )
    return tables.read(spark, str(tmp_path / "sales.parquet"), SALES_SCHEMA)


def test_retraining_does_not_rescan_sales_for_each_wave(
    spark, tmp_path, dated_sales, rows_read
):
    sales_df = dated_sales.withColumn("product_id", explode(lit(["P1", "P2", "P3"])))
    table = retrain.get_forecast_table(spark, str(tmp_path / "out"))
    assert (
        rows_read(lambda: retrain.forecast_new_sales(table, sales_df, wave_size=1))
        < 62_000
    )


def test_export_counts_lines_without_extra_scan(
    tmp_path, dated_sales, rows_read, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Expect four passes: sampling, sorting, computing partition sizes and writing.
    assert (
        rows_read(lambda: export_sales(dated_sales, str(tmp_path / "out")))
        < 4.5 * 30_000
    )


def test_calendar_is_not_shuffled_after_explode(plan):
    assert "Exchange" not in plan("series_calendar").partition("Generate explode")[0]


def test_demand_factor_iteration_does_not_shuffle_daily_arrays(plan, monkeypatch):
    original_rest_by_day = factors._rest_by_day
    plans = []

    def capture_plan_and_crash(*args):
        df = original_rest_by_day(*args)
        plans.append(
            df._sc._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        raise Stopped

    monkeypatch.setattr(factors, "_rest_by_day", capture_plan_and_crash)
    with pytest.raises(Stopped):
        plan("demand_factors")
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: .*ENSURE_REQUIREMENTS", plans[0]
    )
    assert shuffle_inputs and not any("sold" in columns for columns in shuffle_inputs)


def test_top_products_per_store_are_limited_before_shuffle(plan):
    assert "row_number(), 3, Partial" in plan("store_movers")


def test_each_csv_line_is_parsed_once(plan):
    assert plan("sales_violations").count("from_csv") == 1


def test_lookup_join_splits_skewed_key_across_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    store_col = when(col("id") % 4 > 0, -1).otherwise(col("id"))
    skewed_df = spark.range(40_000, numPartitions=16).withColumn("store", store_col)
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("store").count(), "store")
    assignments = values(
        joined_df.withColumn("task", spark_partition_id()), "store", "task"
    )
    hot_key_counts = Counter(
        partition_id for store, partition_id in assignments if store == -1
    ).values()
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 5_000
