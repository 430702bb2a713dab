"""Spike and drop alerts, raised as sales arrive and withdrawn when late data invalidates them.

A late row can change the result for any day in its series, so the state holds all of the series' daily
totals: a few kilobytes, bounded by the date range. A batch's cost scales with the series it affects, and it
never reads a stored table. The rule matches ``operators.anomalies``, using integer hundredths of a unit.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, BinaryType

from shelfcast.schemas import (
    DAILY_KEY,
    DATE,
    DOUBLE,
    INT,
    LABELLED_SERIES_SCHEMA,
    LABEL_COLUMNS,
    LONG,
    SALES_SCHEMA,
    SERIES_KEY,
    TEXT,
    UNITS_TOTAL_TYPE,
    schema,
)
from shelfcast.settings import AnomalyRule
from shelfcast.sources.stored_table import DELETED, StoredTable
from shelfcast.streaming.runner import (
    Feed,
    append_batch,
    pre_aggregate_in_partitions,
    start,
    make_upsert_handler,
)
from shelfcast.workspace import cached

RAISED = "raised"
WITHDRAWN = "withdrawn"
REVISED = "revised"
ALERTS_SCHEMA = schema(
    schema(sale_date=DATE),
    LABELLED_SERIES_SCHEMA,
    total_units=UNITS_TOTAL_TYPE,
    trailing_14d_avg=DOUBLE,
    kind=TEXT,
)

_EVENTS_SCHEMA = schema(
    LABELLED_SERIES_SCHEMA,
    day=INT,
    hundredths=LONG,
    trailing_14d_avg=DOUBLE,
    kind=TEXT,
    event=TEXT,
)
# Per-series state: the (name, category) label variants, and the sorted daily rows serialized as _ROW_DTYPE.
_STATE_SCHEMA = schema(spellings=ArrayType(ArrayType(TEXT)), rows=BinaryType())
_ROW_DTYPE = np.dtype(
    [("day", "<i4"), ("spelling", "<i4"), ("hundredths", "<i8"), ("is_known", "?")]
)

LabelVariant = tuple[str | None, str | None]


def standing_alerts(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/standing", ALERTS_SCHEMA, DAILY_KEY)


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read every alert whose ``event`` is "raised" or "withdrawn", with the ``batch`` that emitted it."""
    return spark.read.schema(schema(ALERTS_SCHEMA, event=TEXT)).parquet(
        f"{folder}/outbox"
    )


def keep_anomaly_alerts(
    source: Feed,
    folder: str,
    interval: str | None = None,
    rule: AnomalyRule = AnomalyRule(),
) -> StreamingQuery:
    """Maintain the active alerts table and the outbox. Metric-only revisions are not published to the outbox."""
    upsert_active_alerts = make_upsert_handler(standing_alerts(source.spark, folder))

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df):
            append_batch(
                events_df.where(col("event") != REVISED), f"{folder}/outbox", batch_id
            )
            upsert_active_alerts(
                events_df.withColumn(DELETED, col("event") == WITHDRAWN), batch_id
            )

    hundredths = (100 * col("units_sold")).cast("long").alias("hundredths")
    sales_df = source.rows(SALES_SCHEMA).select(
        *SERIES_KEY, *LABEL_COLUMNS, unix_date("sale_date").alias("day"), hundredths
    )
    events_df = (
        pre_aggregate_in_partitions(sales_df, summed=["hundredths"])
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            partial(_update_series_state, rule),
            _EVENTS_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("sale_date", date_from_unix_date("day"))
        .withColumn(
            "total_units",
            (col("hundredths").cast("decimal(20,0)") / 100).cast(UNITS_TOTAL_TYPE),
        )
        .select(*ALERTS_SCHEMA.fieldNames(), "event")
    )
    return start(events_df, process_batch, folder, interval)


def _update_series_state(
    rule: AnomalyRule,
    series: tuple[str, str],
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge incoming rows into the series state and emit an event for each alert that changed."""
    variants, serialized_rows = state.getOption or ([], b"")
    variant_to_id = {tuple(variant): index for index, variant in enumerate(variants)}
    stored = np.frombuffer(serialized_rows, _ROW_DTYPE)
    incoming = np.empty(0, _ROW_DTYPE)
    for pdf in pdf_iter:
        variant = [
            variant_to_id.setdefault(labels, len(variant_to_id))
            for labels in zip(*(pdf[name] for name in LABEL_COLUMNS))
        ]
        units = pdf["hundredths"].to_numpy(float)
        rows = np.rec.fromarrays(
            [pdf["day"], variant, np.nan_to_num(units), ~np.isnan(units)], _ROW_DTYPE
        )
        incoming = _aggregate_daily_rows(
            np.concatenate([incoming, rows]), list(variant_to_id)
        )

    # Re-aggregate only the incoming date range, and re-evaluate only it and rows whose trailing window overlaps it.
    variants, (low, high) = list(variant_to_id), stored["day"].searchsorted(
        [incoming["day"][0], incoming["day"][-1] + 1]
    )
    merged = _aggregate_daily_rows(
        np.concatenate([stored[low:high], incoming]), variants
    )
    rows = np.concatenate([stored[:low], merged, stored[high:]])
    old_alerts = _detect_anomalies(stored, low, high, rule)
    new_alerts = _detect_anomalies(rows, low, low + len(merged), rule)
    state.update((variants, rows.tobytes()))

    changes = [
        (alert, metrics, WITHDRAWN)
        for alert, metrics in old_alerts.items()
        if alert not in new_alerts
    ]
    changes += [
        (alert, metrics, REVISED if alert in old_alerts else RAISED)
        for alert, metrics in new_alerts.items() - old_alerts.items()
    ]
    if changes:
        yield pd.DataFrame(
            [
                (*series, *variants[variant], day, *metrics, kind, event)
                for (day, variant, kind), metrics, event in changes
            ],
            columns=_EVENTS_SCHEMA.fieldNames(),
        )


def _aggregate_daily_rows(rows: np.ndarray, variants: list[LabelVariant]) -> np.ndarray:
    """Sum units per day and label variant, sorted by date and then by labels with nulls first."""
    label_order = sorted(
        range(len(variants)),
        key=lambda i: [(label is not None, label) for label in variants[i]],
    )
    group_keys = (
        rows["day"].astype(np.int64) * len(variants)
        + np.argsort(label_order)[rows["spelling"]]
    )
    _, first_indices, group_indices = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    daily = rows[first_indices]
    daily["hundredths"] = 0
    np.add.at(daily["hundredths"], group_indices, rows["hundredths"])
    daily["is_known"][group_indices[rows["is_known"]]] = True
    return daily


def _detect_anomalies(
    rows: np.ndarray, low: int, high: int, rule: AnomalyRule
) -> dict[tuple[int, int, str], tuple[int, float]]:
    """Map (day, label variant, kind) to (units, trailing mean) for each anomaly affected by ``rows[low:high]``."""
    lookback = min(low, rule.rows)
    rows = rows[low - lookback : high + rule.rows]

    def trailing_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return (
            prefix_sums - prefix_sums[np.maximum(np.arange(len(values)) - rule.rows, 0)]
        )

    units = rows["hundredths"]
    total = trailing_sum(rows["hundredths"])
    count = trailing_sum(rows["is_known"])
    (high, high_denom), (low, low_denom) = (
        rule.high.as_integer_ratio(),
        rule.low.as_integer_ratio(),
    )
    is_spike = units * count * high_denom > high * total
    is_drop = units * count * low_denom < low * total
    is_anomaly = rows["is_known"] & (is_spike | is_drop)
    is_anomaly[:lookback] = False
    alert_keys = zip(
        rows["day"][is_anomaly].tolist(),
        rows["spelling"][is_anomaly].tolist(),
        np.where(is_spike[is_anomaly], "spike", "drop").tolist(),
    )
    return dict(
        zip(
            alert_keys,
            zip(
                units[is_anomaly].tolist(),
                (total[is_anomaly] / 100 / count[is_anomaly]).tolist(),
            ),
        )
    )
