"""Test batch job outputs and behaviour under reruns, out-of-order input and interruptions.

The corrupted records in these tests are synthetic.
"""

import csv
import logging
from itertools import permutations

import pytest
from shelfcast.plans import current_forecasts, exports, quarantine
from shelfcast.schemas import (
    CORRECTIONS_SCHEMA,
    CSV_LINES_SCHEMA,
    INT,
    ISSUED_FORECAST_SCHEMA,
    TEXT,
    schema,
)
from tests.support import (
    assert_same_rows,
    day,
    make_delivery,
    make_df,
    make_plan,
    record,
    series,
    stop,
    values,
)


def read_csv_files(directory):
    return [
        list(csv.reader(path.open(newline="", encoding="utf-8")))
        for path in sorted(directory.glob("part-*"))
    ]


def test_reloading_file_creates_no_duplicates(spark, tmp_path):
    first_delivery = make_delivery(1, [record(), record(), "trailer", ""])
    quarantine.load_with_quarantine(
        make_df(spark, first_delivery, CSV_LINES_SCHEMA), str(tmp_path)
    )
    reload_df = make_df(
        spark,
        first_delivery + make_delivery(2, [record(1)]) + make_delivery(3, []),
        CSV_LINES_SCHEMA,
    )
    counts_df = quarantine.load_with_quarantine(reload_df, str(tmp_path))
    assert values(counts_df, "file_id", "records", "loaded", "quarantined") == [
        (1, 3, 2, 1),
        (2, 1, 1, 0),
        (3, 0, 0, 0),
    ]
    quarantined_df = quarantine.get_quarantine_table(spark, str(tmp_path)).read()
    assert values(quarantined_df, "file_id", "line_no", "line", "reason") == [
        (1, 4, "trailer", "record: shape")
    ]

    corrected_counts_df = quarantine.load_with_quarantine(
        make_df(spark, make_delivery(1, [record()]), CSV_LINES_SCHEMA), str(tmp_path)
    )
    assert values(
        corrected_counts_df, "file_id", "records", "loaded", "quarantined"
    ) == [(1, 1, 1, 0)]


def test_merging_issued_forecasts_is_order_independent(spark, tmp_path):
    issued_forecasts = [
        make_plan([None, None, 1], issue=0),
        make_plan([None, 2], issue=1),
        make_plan([3], issue=2),
    ]
    arrival_orders = list(permutations(issued_forecasts))
    table = current_forecasts.get_issue_table(spark, str(tmp_path))
    for batch_index in 0, 1, 2, 0:
        batch = [
            {**row, "store_id": f"order {index}"}
            for index, order in enumerate(arrival_orders)
            for row in order[batch_index]
        ]
        current_forecasts.merge_issues(
            table, make_df(spark, batch, ISSUED_FORECAST_SCHEMA)
        )
    merged_df = current_forecasts.current_forecasts(table)
    actual = values(
        merged_df, "issue_date", "forecast_units", "previous_units", "issues"
    )
    assert actual == [(day(2), 3, 2, 3)] * len(arrival_orders)


def test_export_partitions_by_region_and_removes_stale_partitions(spark, tmp_path):
    for regions in ["closed since"], [None, "", "North", "NORTH", "../Î" * 12]:
        order_lines_df = make_df(
            spark,
            [{"region": region, "quantity": 1} for region in regions],
            schema(region=TEXT, quantity=INT),
        )
        assert_same_rows(
            exports.export_purchase_orders(order_lines_df, str(tmp_path)),
            order_lines_df,
        )
        assert len(list(tmp_path.glob("order=*"))) == len(regions)
