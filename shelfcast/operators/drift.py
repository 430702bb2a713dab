"""Feature drift between each series' training data and its recent data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.functions.windows import so_far, whole
from shelfcast.operators.features import complete_feature_rows
from shelfcast.schemas import SERIES_KEY
from shelfcast.settings import ForecastSettings

# The label and all non-calendar features.
MONITORED_COLUMNS = (
    "units_sold",
    "on_promotion",
    "lag_7",
    "lag_14",
    "roll_7_mean",
    "roll_14_mean",
)


def feature_drift(
    features: DataFrame, cutoff: Column, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compare complete rows after ``cutoff`` with those on or before it, per series and feature.

    Values are rounded to six decimal places. ``distance`` is the two-sample Kolmogorov-Smirnov statistic, and
    ``outside_rows`` counts recent values outside the training range, where tree models cannot extrapolate.
    """
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            F.round(col(name).cast("double"), 6).alias("value"),
        )
        for name in MONITORED_COLUMNS
    )
    value_counts = (
        complete_feature_rows(features)
        .select(
            *SERIES_KEY,
            (col("sale_date") > cutoff).alias("is_recent"),
            inline(array(*feature_structs)),
        )
        .groupBy(*SERIES_KEY, "feature", "value")
        .agg(
            count_if(~col("is_recent")).alias("training"),
            count_if("is_recent").alias("recent"),
        )
    )
    value_window = Window.partitionBy(*SERIES_KEY, "feature").orderBy("value")
    frames = {"rows": whole(value_window), "so_far": so_far(value_window)}
    totals = {
        f"{sample}_{name}": F.sum(sample).over(frames[name])
        for sample in ("training", "recent")
        for name in frames
    }
    training_cdf, recent_cdf = (
        ratio(col(f"{s}_so_far"), col(f"{s}_rows")) for s in ("training", "recent")
    )
    is_out_of_range = (col("training") == 0) & training_cdf.isin(0, 1)
    return (
        value_counts.withColumns(totals)
        .filter(
            (col("training_rows") >= settings.min_complete_rows)
            & (col("recent_rows") > 0)
        )
        .groupBy(*SERIES_KEY, "feature", "training_rows", "recent_rows")
        .agg(
            F.max(F.abs(training_cdf - recent_cdf)).alias("distance"),
            coalesce_zero(F.sum(when(is_out_of_range, col("recent")))).alias(
                "outside_rows"
            ),
        )
    )
