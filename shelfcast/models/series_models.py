"""Per-series boosted model training in the executor JVMs.

Each series is packed into one row, and a Java UDF fits a model on its training rows. This produces the
same model as ``boosting.fit`` in a fraction of the time, leaving only inference to Python.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.java import register_java_udf
from shelfcast.models.boosting import BoostedTrees
from shelfcast.operators.features import FEATURES, history_order
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import BoostingSettings

BATCH_SERIES = 256


class ModelSpec(NamedTuple):
    """A per-series model's training row predicate (``learns_from``) and boosting hyperparameters."""

    learns_from: Callable[[Column], Column]
    boosting: BoostingSettings


class FittedModels(NamedTuple):
    """A batch's fitted models and their split gain (reduction in squared error) per series and feature."""

    model: BoostedTrees
    removed: np.ndarray


def pack_series(rows: DataFrame) -> DataFrame:
    """Collect each series into one ``rows`` array in history order. The date range bounds the array size."""
    order_cols = history_order(rows)
    row_struct = struct(
        *order_cols,
        *(name for name in rows.columns if name not in (*SERIES_KEY, *order_cols))
    )
    # Build the struct first: inside the aggregate, Spark would interpret it and copy it field by field.
    structs_df = rows.select(*SERIES_KEY, row_struct.alias("row"))
    return structs_df.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list("row")).alias("rows")
    )


def map_models(
    series: DataFrame,
    specs: Sequence[ModelSpec],
    batch_fn: Callable[..., pd.DataFrame],
    columns: StructType,
    required_rows: Column | None = None,
) -> DataFrame:
    """Call ``batch_fn`` with each batch of series and one ``FittedModels`` per spec. ``columns`` is the output schema.

    A batch holds the unpacked rows, the other input columns and a zero-based ``series`` index column. Each
    ``FittedModels`` omits series with no training rows and indexes only the remaining ones. If ``batch_fn`` reads
    few rows, pass them as the ``required_rows`` array (at least one per series) to avoid sending the rest to Python.
    """
    booster_udf = register_java_udf(
        series.sparkSession, "shelfcast.models.SeriesBooster"
    )
    model_settings = [spec.boosting for spec in specs]
    arrow_schema = to_arrow_schema(columns)
    training_data = struct(
        *(col("rows")[name].alias(name) for name in ("units_sold", *FEATURES))
    )

    def fit_model(
        is_training_row: Callable[[Column], Column], settings: BoostingSettings
    ) -> Column:
        hyperparams = (
            settings.trees,
            settings.depth,
            float(settings.learning_rate),
            settings.min_leaf_rows,
        )
        return call_function(
            booster_udf,
            training_data,
            transform("rows", is_training_row),
            *map(lit, hyperparams)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), BATCH_SERIES):
                packed_batch = input_batch.slice(start, BATCH_SERIES)
                fitted_models = map(
                    _read_models, packed_batch["_models"].flatten(), model_settings
                )
                result_pdf = batch_fn(
                    _unpack(packed_batch.drop_columns("_models")), *fitted_models
                )
                yield pa.RecordBatch.from_pandas(
                    result_pdf, arrow_schema, preserve_index=False, nthreads=1
                )

    models = struct(*(fit_model(*spec) for spec in specs))
    input_cols = (
        series.columns
        if required_rows is None
        else [*series.drop("rows").columns, required_rows.alias("rows")]
    )
    return series.select(*input_cols, models.alias("_models")).mapInArrow(
        process_partition, columns
    )


def _unpack(packed_batch: pa.RecordBatch) -> pd.DataFrame:
    series_index = np.arange(len(packed_batch)).repeat(
        packed_batch["rows"].value_lengths()
    )
    series_cols = {
        name: values.to_numpy()[series_index]
        for name, values in packed_batch.drop_columns("rows").to_pandas().items()
    }
    return (
        pa.RecordBatch.from_struct_array(packed_batch["rows"].flatten())
        .to_pandas()
        .assign(**series_cols, series=series_index)
    )


def _read_models(models: pa.Array, settings: BoostingSettings) -> FittedModels:
    split_shape = (settings.trees, 2**settings.depth - 1)
    leaf_shape = (settings.trees, 2**settings.depth)
    record_dtype = [
        ("base", "<f8"),
        ("removed", "<f8", len(FEATURES)),
        ("thresholds", "<f8", split_shape),
        ("leaf_values", "<f8", leaf_shape),
        ("split_features", "u1", split_shape),
    ]
    records = np.frombuffer(b"".join(models.drop_null().to_pylist()), record_dtype)
    fields = {name: records[name].copy() for name in records.dtype.names}
    feature_gains = fields.pop("removed")
    return FittedModels(BoostedTrees(**fields), feature_gains)
