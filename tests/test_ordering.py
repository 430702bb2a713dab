"""Compare distributed row numbers and running totals with a local sort, with the rows split across many partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfcast.operators.ordering import with_row_number, with_running_total
from shelfcast.schemas import LONG, TEXT, schema
from tests.support import make_df, values


@pytest.fixture
def rows(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    stores = ["hot"] * 1000 + [f"S{rng.randrange(40)}" for _ in range(1000)]
    records = [
        {"store": store, "item": item, "amount": rng.choice([0, rng.randrange(99)])}
        for item, store in enumerate(stores)
    ]
    return make_df(
        spark, records, schema(store=TEXT, item=LONG, amount=LONG)
    ).repartition(8, "item")


def test_row_numbers_follow_sort_order(rows):
    sorted_rows = sorted(
        values(rows, "amount", "item"), key=lambda row: (-row[0], row[1])
    )
    result_df = with_row_number(rows, [desc("amount"), "item"])
    assert values(result_df, "position", "item") == [
        (position, item) for position, (_, item) in enumerate(sorted_rows, 1)
    ]


def test_tied_rows_get_consecutive_row_numbers_across_partitions(rows):
    result_df = with_row_number(rows.select("amount"), ["amount"])
    assert values(result_df, "position", "amount") == list(
        enumerate(values(rows, "amount"), 1)
    )
    assert max(values(result_df.groupBy(spark_partition_id()).count(), "count")) < 500


def test_running_totals_accumulate_across_partitions(rows):
    expected = []
    for _, group in groupby(
        values(rows, "store", "item", "amount"), key=lambda row: row[0]
    ):
        _, items, amounts = zip(*group)
        expected += zip(items, accumulate(amounts))
    assert values(
        with_running_total(rows, "store", ["item"], col("amount"), "total"),
        "item",
        "total",
    ) == sorted(expected)
