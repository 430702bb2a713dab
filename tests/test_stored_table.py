"""Test keyed upserts and atomic commits in StoredTable."""

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.schemas import FLAG, INT, TEXT, schema
from shelfcast.sources.files import Journal
from shelfcast.sources.stored_table import StoredTable
from tests.support import make_df, values

TABLE_SCHEMA = schema(key=TEXT, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "a table"), TABLE_SCHEMA, ["key"], merge_width=2
    )


def rows(spark, *pairs):
    """Build a DataFrame from (key, value) pairs. A null value marks the key as deleted."""
    records = [
        {"key": key, "value": value, "is_deleted": value is None}
        for key, value in pairs
    ]
    return make_df(spark, records, schema(TABLE_SCHEMA, is_deleted=FLAG))


def content(table):
    return values(StoredTable.open(table.spark, table.folder).read(), "key", "value")


def test_table_is_empty_before_first_write(table):
    assert table.read().collect() == [] and not table.exists()
    with pytest.raises(FileNotFoundError):
        StoredTable.open(table.spark, table.folder)


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, table):
    table.replace(
        rows(spark, ("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4), ("c", 4))
    )
    table.upsert(rows(spark, ("a", 5), (None, 6), ("b", None), ("d", 7), ("d", 7)))
    table.upsert(rows(spark, ("d", 8), ("never there", None)))
    assert content(table) == [(None, 6), ("a", 5), ("c", 4), ("c", 4), ("d", 8)]

    table.upsert(rows(spark, ("b", 9), (None, None)))
    expected = [("a", 5), ("b", 9), ("c", 4), ("c", 4), ("d", 8)]
    assert content(table) == expected and len(table.folders_in_use()) == 3
    assert (
        values(spark.read.parquet(*table.compact().values()), "key", "value")
        == expected
    )
    assert values(table.read(deleted=True).filter("is_deleted"), "key") == [
        None,
        "never there",
    ]


def test_repeated_upserts_are_compacted_automatically(spark, table):
    for batch in range(8):
        inserts_df = rows(spark, (f"own {batch}", batch)).withColumn(
            "is_new", lit(True)
        )
        table.upsert(
            inserts_df.unionByName(
                rows(spark, ("shared", batch)), allowMissingColumns=True
            )
        )
    assert content(table) == [
        *((f"own {batch}", batch) for batch in range(8)),
        ("shared", 7),
    ]
    assert len(table.folders_in_use()) == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, ("a", 1)))
    failing_df = spark.range(8, numPartitions=4).select(
        lit("a").alias("key"), (1 / (col("id") - 7)).alias("value")
    )
    for write in table.replace, table.upsert:
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
    assert content(table) == [("a", 1)]


def test_replayed_micro_batch_is_ignored(spark, table):
    table.upsert(rows(spark, ("a", 1)), batch_id=0)
    table.upsert(rows(spark, ("a", 2)), batch_id=0)
    assert (
        content(table) == [("a", 1)] and table.has_batch(0) and not table.has_batch(1)
    )


def test_commit_log_returns_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    concurrent_writer = Journal(spark, str(tmp_path))
    for number in range(20):
        writer.append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}
    concurrent_writer.latest()
    writer.append({"number": 20})
    with pytest.raises(FileExistsError):
        concurrent_writer.append({"number": -1})
