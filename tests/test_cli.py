"""End-to-end CLI tests that invoke commands as a scheduler would."""

import pytest

from shelfcast.cli import main
from shelfcast.workspace import new_table_name
from tests.support import (
    make_correction,
    day,
    make_delivery,
    make_plan,
    record,
    make_sale,
    series,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing the input tables."""
    write_tables(
        tmp_path,
        retail_sales=series([10] * 90),
        sales_csv_lines=make_delivery(1, [record(90, units_sold="7")]),
        sales_corrections=[make_correction(1, 0, make_sale(0), void=True)],
        planner_forecasts=make_plan([5, 6], issue=89),
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def result(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_pipeline_from_csv_to_dashboard(run, result):
    table = new_table_name()
    run("export @csv --sales-parquet @retail_sales.parquet")
    run(f"load @csv {table} --folder @sales")
    run("correct @sales_corrections.parquet @sales --weekly @weekly")
    run(f"publish @sales {table}")
    run(
        f"forecast @results --view {table.replace('.sales', '.vw_daily_demand')} --lead-days 2 --safety-days 1"
    )
    run(f"dashboard @results @dashboard --sales-table {table}")
    assert values(result("dashboard/headline"), "units_label") == ["890"]
    assert values(result("dashboard/recommendations"), "recommended_reorder_qty") == [
        30
    ]

    run("show-series @ S1 P1 --results @results --output @slice")
    assert values(result("slice").filter("source = 'forecast'"), "day") == [
        day(90 + step) for step in range(14)
    ]

    run("merge-files @sales_csv_lines.parquet @sales")
    run("show-table @sales --output @merged")
    assert sum(values(result("merged"), "units_sold")) == 897


def test_nightly_pipeline_from_reordered_csv_columns_to_chart(run, result, tmp_path):
    (tmp_path / "files").mkdir()
    lines = [
        row["line"].split(",")
        for row in make_delivery(
            1, [record(offset, units_sold="7") for offset in range(90)]
        )
    ]
    (tmp_path / "files" / "reversed.csv").write_text(
        "\n".join(",".join(fields[::-1]) for fields in lines)
    )
    (tmp_path / "files" / "unknown.csv").write_text(f"day,shop\n{record()}")
    run(f"load-by-header @files {new_table_name()} --folder @sales --output @loaded")
    file_stats = values(result("loaded"), "header_status", "records", "total_units")
    assert file_stats == [("refused", 1, None), ("reordered", 90, 630)]

    table = new_table_name()
    run(f"nightly-start @state --sales-folder @sales --table {table}")
    (first_run_dir,) = (tmp_path / "state" / "runs").iterdir()
    run(
        f"nightly @sales_csv_lines.parquet @sales_corrections.parquet @state --table {table}"
    )
    (second_run_dir,) = set((tmp_path / "state" / "runs").iterdir()) - {first_run_dir}
    run(f"chart {second_run_dir} S1 P1 --sales-table {table} --output @chart")
    assert values(result("chart"), "day", "units") == [
        (day(offset), 7) for offset in range(31, 105)
    ]


def test_train_score_and_refit_commands(run, result):
    run(f"train @models --cutoff {day(87)} --sales-parquet @retail_sales.parquet")
    run("score @models --sales-parquet @retail_sales.parquet --output @scores")
    assert values(result("scores"), "sale_date", "prediction") == [
        (day(88), 10),
        (day(89), 10),
    ]
    run(
        "refit @sales_corrections.parquet @forecasts --sales-parquet @retail_sales.parquet"
    )
    run("show-table @forecasts --output @refitted")
    assert values(result("refitted"), "forecast_units") == [10] * 14


def test_query_show_series_and_stream_commands(run, result):
    run("query category_revenue @ --output @revenue")
    assert values(result("revenue"), "revenue_inr") == [9000]
    run("show-series @ S1 P1 --output @slice")
    assert result("slice").count() == 92
    run("query recent_sales @ --output @landing")
    run("stream product-velocity @landing @velocity")
    run("show-table @velocity/ranking --output @ranking")
    assert values(result("ranking"), "units_last_30d") == [310]
