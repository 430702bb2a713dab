"""Incrementally update stored forecasts, refitting only the series affected by new sales or corrections."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, pmod, xxhash64

from shelfcast.models.forecaster import demand_forecast
from shelfcast.operators.balance import join_facts
from shelfcast.operators.corrections import corrected_days
from shelfcast.operators.demand import series_days
from shelfcast.operators.features import series_days_to_history
from shelfcast.schemas import DATE, DOUBLE, LONG, SERIES_KEY, SERIES_KEY_SCHEMA, schema
from shelfcast.settings import ForecastSettings
from shelfcast.sources import tables
from shelfcast.sources.files import Folder
from shelfcast.sources.stored_table import DELETED, StoredTable
from shelfcast.workspace import scratch_folder, stash

# ``revision`` is a hash of the set of corrections applied to a series' forecast, or null if there are none.
# ``sales_state`` is a digest of the series' sales before those corrections.
STORED_FORECASTS_SCHEMA = schema(
    SERIES_KEY_SCHEMA,
    forecast_date=DATE,
    forecast_units=DOUBLE,
    revision=LONG,
    sales_state=LONG,
)

# About one minute of training time per core.
BATCH_SERIES_PER_CORE = 2_000


def get_forecast_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, STORED_FORECASTS_SCHEMA, SERIES_KEY)


def forecast_new_sales(
    table: StoredTable,
    sales: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    wave_size: int | None = None,
) -> int:
    """Fit the series that are new or whose sales have changed since their last forecast, and return the count.

    Previously corrected series are handled by ``retrain_corrected_series``.
    """
    existing = table.read(deleted=True)
    changed = _compute_sales_digests(sales).join(
        existing, [*SERIES_KEY, "sales_state"], "left_anti"
    )
    pending = changed.join(
        existing.filter(col("revision").isNotNull()), list(SERIES_KEY), "left_anti"
    )
    pending = pending.withColumn("revision", lit(None).cast(LONG))
    return _refit_in_batches(table, pending, series_days(sales), settings, wave_size)


def retrain_corrected_series(
    table: StoredTable,
    sales: DataFrame,
    corrections: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    wave_size: int | None = None,
) -> int:
    """Refit the corrected series whose forecasts are stale, and return the count.

    ``corrections`` must contain the full correction history.
    """
    revisions = (
        corrections.select(*SERIES_KEY, "correction_id")
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(bit_xor(xxhash64("correction_id")).alias("revision"))
    )
    series_states = revisions.join(
        _compute_sales_digests(sales), list(SERIES_KEY), "left"
    ).fillna(0, "sales_state")
    stale_series = series_states.join(
        table.read(deleted=True), [*SERIES_KEY, "revision", "sales_state"], "left_anti"
    )
    return _refit_in_batches(
        table,
        stale_series,
        corrected_days(series_days(sales), corrections),
        settings,
        wave_size,
    )


def _compute_sales_digests(sales: DataFrame) -> DataFrame:
    """Hash each series' latest date, row count and model input columns for change detection."""
    content_hash = F.sum(F.hash("sale_date", "units_sold", "on_promotion"))
    return sales.groupBy(*SERIES_KEY).agg(
        xxhash64(F.max("sale_date"), count("*"), content_hash).alias("sales_state")
    )


def _refit_in_batches(
    table: StoredTable,
    pending: DataFrame,
    days: DataFrame,
    settings: ForecastSettings,
    wave_size: int | None,
) -> int:
    """Refit and upsert the ``pending`` series in batches, so that an interruption loses at most one batch."""
    with scratch_folder(table.spark) as scratch:
        pending = stash(pending, scratch)
        pending_count = pending.count()
        if not pending_count:
            return 0
        num_batches = math.ceil(
            pending_count
            / (
                wave_size
                or BATCH_SERIES_PER_CORE * table.spark.sparkContext.defaultParallelism
            )
        )
        batch_col = pmod(xxhash64(*SERIES_KEY), lit(num_batches))
        # Scan the sales only once. If few series are pending, Spark pushes this semi join below the daily aggregation.
        history = series_days_to_history(
            days.join(pending, list(SERIES_KEY), "left_semi")
        ).withColumn("wave", batch_col)
        history.write.partitionBy("wave").parquet(f"{scratch}/history")
        history_folder = Folder(table.spark, f"{scratch}/history")
        history_schema = history.drop("wave").schema
        for batch_index in range(num_batches):
            # Read each partition folder directly so that the task count is based on that batch's size.
            if history_folder.has(partition_name := f"wave={batch_index}"):
                batch_history = tables.read(
                    table.spark, f"{scratch}/history/{partition_name}", history_schema
                )
            else:
                batch_history = table.spark.createDataFrame([], history_schema)
            forecast = demand_forecast(batch_history, settings)
            # An ineligible series has no forecast, so a tombstone records that it was processed.
            refitted = join_facts(
                pending.filter(batch_col == batch_index), forecast, SERIES_KEY, "left"
            )
            table.upsert(refitted.withColumn(DELETED, col("forecast_date").isNull()))
    return pending_count
