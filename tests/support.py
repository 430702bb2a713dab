"""Helpers for building small test inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast import schemas
from shelfcast.queries import by_name

TABLE_SCHEMAS = {
    "retail_sales": schemas.SALES_SCHEMA,
    "sales_csv_lines": schemas.CSV_LINES_SCHEMA,
    "sales_corrections": schemas.CORRECTIONS_SCHEMA,
    "planner_forecasts": schemas.ISSUED_FORECAST_SCHEMA,
    "store_master": schemas.STORE_MASTER_SCHEMA,
    "product_master": schemas.PRODUCT_MASTER_SCHEMA,
}
MONDAY = date(2026, 1, 5)


def day(offset):
    return MONDAY + timedelta(offset)


def make_timestamp(hours):
    return datetime(2026, 6, 1, tzinfo=UTC) + timedelta(hours=hours)


def number(value):
    return None if value is None else Decimal(str(value))


def make_sale(offset=0, units=1, store="S1", product="P1", price=10, **overrides):
    units, price = number(units), number(price)
    return {
        "sale_date": day(offset),
        "store_id": store,
        "store_name": "Corner",
        "region": "North",
        "product_id": product,
        "product_name": "Tea",
        "category": "Drinks",
        "units_sold": units,
        "on_promotion": False,
        "stockout_flag": False,
        "unit_price_inr": price,
        "revenue_inr": None if None in (units, price) else round(units * price, 2),
        **overrides,
    }


def series(units, start=0, **overrides):
    """Build one sales row per day with the given units."""
    return [
        make_sale(start + offset, value, **overrides)
        for offset, value in enumerate(units)
    ]


def make_correction(correction_id, hour, row, void=False):
    return {
        "correction_id": correction_id,
        "corrected_at": make_timestamp(hour),
        "is_void": void,
        **row,
    }


def make_plan(units, issue=0, store="S1", product="P1", **overrides):
    """Build one forecast row per day, starting the day after the issue date."""
    common_fields = {
        "issue_date": day(issue),
        "store_id": store,
        "product_id": product,
        "product_name": "Tea",
        "category": "Drinks",
    }
    return [
        {
            **common_fields,
            "forecast_date": day(issue + step),
            "forecast_units": number(value),
            **overrides,
        }
        for step, value in enumerate(units, 1)
    ]


def make_delivery(file_id, records, hour=0):
    """Build one row per line of a delivered CSV file, including the header."""
    lines = ["date," + ",".join(schemas.SALES_COLUMNS[1:]), *records]
    return [
        {
            "file_id": file_id,
            "line_no": n,
            "received_at": make_timestamp(hour),
            "line": line,
        }
        for n, line in enumerate(lines, 1)
    ]


def record(offset=0, **overrides):
    """Build a CSV record from valid defaults, overriding the given fields with raw text."""
    defaults = [
        day(offset).isoformat(),
        "S1",
        "Corner",
        "North",
        "P1",
        "Tea",
        "Drinks",
        "1",
        "0",
        "0",
        "10.00",
        "10.00",
    ]
    return ",".join(
        {**dict(zip(schemas.SALES_COLUMNS, defaults)), **overrides}.values()
    )


def make_arrow_table(rows, columns):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(columns))


def make_df(spark, rows, columns=schemas.SALES_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, columns), columns)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


@contextmanager
def query_results(spark, data_dir, prefetch_names, queries=by_name):
    """Yield a function that takes a query name and returns its result as an Arrow table.

    Planning dominates runtime on small tables, so the queries in ``prefetch_names`` start eagerly and run concurrently.
    """
    with ThreadPoolExecutor(5) as pool:
        submit_query = cache(
            lambda name: pool.submit(lambda: queries()[name](spark, data_dir).toArrow())
        )
        for name in prefetch_names:
            submit_query(name)
        yield lambda name: submit_query(name).result()
        pool.shutdown(cancel_futures=True)


def to_dicts(rows):
    return rows if isinstance(rows, list) else rows.toArrow().to_pylist()


def values(rows, *columns):
    """Collect the given columns as a sorted list: scalars for one column, tuples for several."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in to_dicts(rows)), key=_sort_key
    )
    return [row[0] for row in selected] if len(columns) == 1 else selected


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sort_columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def sort_rows(rows):
        return sorted(
            ([row[name] for name in sort_columns] for row in rows), key=_sort_key
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{sort_columns}:\n{actual_row} instead of\n{expected_row}"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stopped
