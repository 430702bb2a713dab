"""Catalog registration of the sales table and the four demand views for SQL access."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import view_sql
from shelfcast.schemas import SALES_SCHEMA
from shelfcast.sources.stored_table import MONTH_COLUMN

WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def parse_namespace(table_name: str) -> str:
    """Return the namespace of e.g. "retail.sales". Names are interpolated into SQL, so must be plain identifiers."""
    if not re.fullmatch(r"\w+(\.\w+){1,2}", table_name, re.ASCII):
        raise ValueError(
            f"a table name must look like namespace.table, not {table_name!r}"
        )
    return table_name.rpartition(".")[0]


def get_default_table_folder(spark: SparkSession, table_name: str) -> str:
    """Return a table's default location in the warehouse, which must be on shared storage on a cluster."""
    sc = spark.sparkContext
    if not sc.master.startswith("local") and spark.conf.get(
        WAREHOUSE_SETTING
    ).startswith("file:"):
        raise RuntimeError(
            f"name a folder for {table_name}, or set {WAREHOUSE_SETTING} to a shared file system"
        )
    return f"{spark.conf.get(WAREHOUSE_SETTING)}/{table_name}.files"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_sales_table(
    spark: SparkSession,
    table_name: str,
    month_paths: dict[str, str],
    namespace_path: str | None = None,
) -> None:
    """Publish the fully written folders in ``month_paths`` as ``table_name``, creating the namespace if needed.

    The folders become the partitions of a new typed table, and ``table_name`` is a view over it. Replacing the
    view is one atomic catalog update, so readers see either the old or the new data, however many months changed.
    ``namespace_path`` is the location of a newly created namespace, by default in the warehouse.
    """
    namespace = parse_namespace(table_name)
    versioned_table = f"{table_name}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} {f'LOCATION {_quote_sql_literal(namespace_path)}' if namespace_path else ''}"
    )
    # An explicit location makes the table external, so dropping a superseded version deletes no files.
    location = _quote_sql_literal(
        f"{spark.catalog.getDatabase(namespace).locationUri}/{versioned_table}"
    )
    columns_ddl = f"({SALES_SCHEMA.toDDL()}, {MONTH_COLUMN} DATE)"
    spark.sql(
        f"CREATE TABLE {versioned_table} {columns_ddl} USING parquet PARTITIONED BY ({MONTH_COLUMN}) LOCATION {location}"
    )
    if month_paths:
        partition_specs = (
            f"PARTITION ({MONTH_COLUMN} = '{month}') LOCATION {_quote_sql_literal(path)}"
            for month, path in month_paths.items()
        )
        spark.sql(f"ALTER TABLE {versioned_table} ADD {' '.join(partition_specs)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {table_name} AS SELECT {', '.join(SALES_SCHEMA.fieldNames())} FROM {versioned_table}"
    )


def publish_demand_views(spark: SparkSession, table_name: str) -> list[str]:
    """Create the daily, weekly, velocity and anomaly views in the sales table's namespace, and return their names."""
    namespace = parse_namespace(table_name)
    views = {
        f"{namespace}.{view_sql.DAILY_VIEW}": view_sql.daily_demand(table_name),
        f"{namespace}.{view_sql.WEEKLY_VIEW}": view_sql.weekly_demand(table_name),
        f"{namespace}.{view_sql.VELOCITY_VIEW}": view_sql.product_velocity(table_name),
        f"{namespace}.{view_sql.ANOMALY_VIEW}": view_sql.demand_anomalies(
            f"{namespace}.{view_sql.DAILY_VIEW}"
        ),
    }
    for view_name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return list(views)


def publish_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view, and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
