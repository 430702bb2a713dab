"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row identity words position shingle digest fingerprint root rank first found score size target origin key0 "
    "weight hash label window part place own a.b"
).split()

_SYLLABLES = "ka lo mi ra te su ven dor é ñu bis han".split()


def generate_text(seed, num_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_df(spark, rows, **columns):
    """Create a two-partition DataFrame from rows without using a Python worker."""
    schema = pa.schema(columns)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else "web", len(row[1] or ""))
        for row in rows
    ]
    return make_df(
        spark, full_rows, **dict(zip(DOCUMENTS_SCHEMA.names, DOCUMENTS_SCHEMA.types))
    )


def with_conflicting_columns(rows):
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return rows with nulls, blanks, duplicates, a reused id, min and max ids, non-Latin scripts and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "one"),
        (5, "Two Words"),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 30)),
        (7, generate_text(8, 30)),
        (None, generate_text(9, 25)),
        (-(2**63), "Ünï çödé İß 中文 😀\x00 a\x0bb c"),
        (2**63 - 1, generate_text(10, 60_000)),
    ]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def has_same_rows(actual, expected):
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
