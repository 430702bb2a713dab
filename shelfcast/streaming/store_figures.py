"""Per-store summary metrics, updated incrementally as corrections and voids arrive in any order.

Each correction is applied to the metrics as a delta. A second table holds the latest applied correction
for each series and date; the first correction to a key is compared with the baseline sales instead.
Each batch reads both tables only for the dates it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.exact import coalesce_zero
from shelfcast.operators.balance import join_lookup
from shelfcast.operators.corrections import winning_corrections
from shelfcast.schemas import (
    CORRECTIONS_SCHEMA,
    LONG,
    REVENUE_TOTAL_TYPE,
    SERIES_DAY_KEY,
    TEXT,
    UNITS_TOTAL_TYPE,
    schema,
)
from shelfcast.sources.stored_table import NEW, StoredTable
from shelfcast.streaming.runner import Feed, build_batch_date_filter, start
from shelfcast.workspace import materialize

STORE_METRICS_SCHEMA = schema(
    sales_rows=LONG,
    total_units=UNITS_TOTAL_TYPE,
    total_revenue=REVENUE_TOTAL_TYPE,
    stockout_days=LONG,
)
_VERSION_COLUMNS = ("corrected_at", "correction_id")
_VALUE_COLUMNS = ("is_void", "units_sold", "revenue_inr", "stockout_flag")
_APPLIED_CORRECTIONS_SCHEMA = schema(
    [
        CORRECTIONS_SCHEMA[name]
        for name in (*SERIES_DAY_KEY, *_VERSION_COLUMNS, *_VALUE_COLUMNS)
    ]
)


def store_figures(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{folder}/stores",
        schema(schema(store_id=TEXT), STORE_METRICS_SCHEMA),
        ["store_id"],
    )


def keep_store_figures(
    sales: DataFrame, source: Feed, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update store metrics from a stream of corrections. The baseline ``sales`` must be the same on every restart."""
    metrics_table = store_figures(source.spark, folder)
    applied_table = StoredTable(
        source.spark,
        f"{folder}/corrections",
        _APPLIED_CORRECTIONS_SCHEMA,
        SERIES_DAY_KEY,
    )
    if not metrics_table.exists():
        metrics_table.replace(_sum_by_store(_compute_metric_deltas(sales, 1)))

    def process_batch(corrections_df: DataFrame, batch_id: int) -> None:
        if applied_table.has_batch(batch_id):
            return
        date_filter = build_batch_date_filter(corrections_df)
        accepted_df = materialize(
            _filter_newer_corrections(applied_table.read(date_filter), corrections_df)
        )
        original_sales_df = join_lookup(
            sales.filter(date_filter),
            accepted_df.filter(NEW),
            SERIES_DAY_KEY,
            "left_semi",
        )
        superseded_df = accepted_df.select("store_id", "replaced.*")
        updated_metrics_df = _sum_by_store(
            metrics_table.read()
            .unionByName(_compute_metric_deltas(original_sales_df, -1))
            .unionByName(
                _compute_metric_deltas(superseded_df.filter(~col("is_void")), -1)
            )
            .unionByName(_compute_metric_deltas(accepted_df.filter(~col("is_void")), 1))
        )
        # Commit the metrics first: if the job stops between the two writes, the replay skips that commit.
        metrics_table.replace(
            updated_metrics_df.filter(col("sales_rows") > 0), batch_id
        )
        applied_table.upsert(accepted_df, batch_id)

    return start(
        source.rows(CORRECTIONS_SCHEMA).select(
            *_APPLIED_CORRECTIONS_SCHEMA.fieldNames()
        ),
        process_batch,
        folder,
        interval,
    )


def _filter_newer_corrections(
    applied_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the latest correction per key if newer than any applied one, with the old values in ``replaced``."""
    version = struct(*_VERSION_COLUMNS)
    is_first_correction = col("stamp").isNull()
    existing_df = applied_df.select(
        *SERIES_DAY_KEY,
        version.alias("stamp"),
        struct(*_VALUE_COLUMNS).alias("replaced"),
    )
    joined_df = winning_corrections(corrections_df).join(
        existing_df, list(SERIES_DAY_KEY), "left"
    )
    return joined_df.filter(is_first_correction | (version > col("stamp"))).withColumn(
        NEW, is_first_correction
    )


def _compute_metric_deltas(df: DataFrame, sign: int) -> DataFrame:
    """Compute each sales row's contribution to its store's metrics. A ``sign`` of -1 retracts it."""
    return df.select(
        "store_id",
        lit(sign).alias("sales_rows"),
        (sign * col("units_sold")).alias("total_units"),
        (sign * col("revenue_inr")).alias("total_revenue"),
        (sign * col("stockout_flag").cast("int")).alias("stockout_days"),
    )


def _sum_by_store(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("store_id").agg(
        *(
            coalesce_zero(F.sum(name)).alias(name)
            for name in STORE_METRICS_SCHEMA.fieldNames()
        )
    )
