"""Data quality checks on the loaded sales table: grain, revenue reconciliation, labels and reporting gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from shelfcast.functions.exact import coalesce_zero
from shelfcast.operators.balance import spread
from shelfcast.operators.demand import last_sale_date
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.schemas import LABEL_COLUMNS, SALES_COLUMNS, SERIES_DAY_KEY


def line_revenue(sales: DataFrame, output_column: str = "revenue_inr") -> DataFrame:
    """Set ``output_column`` to units times unit price, rounded half to even to two decimal places."""
    return sales.withColumn(
        output_column,
        bround(col("units_sold") * col("unit_price_inr"), 2).cast(DecimalType(20, 2)),
    )


def revenue_audit(sales: DataFrame) -> DataFrame:
    """Reconcile each sales row's reported revenue with the revenue computed from its units and price."""
    computed = col("computed_revenue")
    reported = col("revenue_inr")
    status = (
        when(computed.isNull(), "not_computable")
        .when(reported.isNull(), "missing")
        .when(computed == reported, "ok")
        .otherwise("differs")
    )
    return line_revenue(sales, "computed_revenue").select(
        *SERIES_DAY_KEY,
        "units_sold",
        "unit_price_inr",
        "revenue_inr",
        "computed_revenue",
        status.alias("status"),
    )


def sales_consolidate(sales: DataFrame) -> DataFrame:
    """Drop exact duplicates, then aggregate to one row per series and date."""
    labels = struct("store_name", "region", *LABEL_COLUMNS)
    # Series-day keys are nearly unique, so map-side aggregation saves nothing. Both aggregations share one shuffle.
    return (
        spread(sales, SERIES_DAY_KEY)
        .groupBy(*SALES_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue_inr").alias("revenue_inr"),
            bool_or("on_promotion").alias("on_promotion"),
            bool_or("stockout_flag").alias("stockout_flag"),
            F.sum("copies").alias("source_rows"),
            F.sum(col("copies") - 1).alias("repeats_dropped"),
            (F.min(labels) != F.max(labels)).alias("label_conflict"),
        )
    )


def master_mismatches(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Find stores and products that are missing from the master data, have no sales, or have mismatched labels."""
    return _find_master_data_mismatches(
        sales, stores, "store", ["store_name", "region"]
    ).unionByName(
        _find_master_data_mismatches(sales, products, "product", LABEL_COLUMNS)
    )


def _find_master_data_mismatches(
    sales: DataFrame, master: DataFrame, entity: str, labels: Sequence[str]
) -> DataFrame:
    join_key = f"{entity}_id"
    label_variants = sales.groupBy(join_key, *labels).agg(
        count("*").alias("rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    master_labels = master.select(join_key, struct(*labels).alias("listed_labels"))
    mismatch_type = (
        when(col("listed_labels").isNull(), "not_listed")
        .when(col("rows").isNull(), "never_sold")
        .when(col("listed_labels") != struct(*labels), "label_differs")
    )
    return (
        label_variants.join(master_labels, join_key, "full")
        .withColumn("problem", mismatch_type)
        .filter(col("problem").isNotNull())
        .groupBy(lit(entity).alias("entity"), col(join_key).alias("id"), "problem")
        .agg(
            coalesce_zero(F.sum("rows")).alias("sales_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def reporting_gaps(sales: DataFrame) -> DataFrame:
    """Find date ranges in which a store reported no rows. These must not be treated as zero demand."""
    next_report_date = lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    store_day_key = "store_id", "sale_date"
    reports = (
        spread(sales, store_day_key)
        .groupBy(*store_day_key)
        .agg(count_distinct("product_id").alias("products_before"))
    )
    return (
        spread(reports, ["store_id"])
        .withColumn("next_report", next_report_date)
        .withColumn(
            "gap_end", coalesce(date_sub("next_report", 1), last_sale_date(sales))
        )
        .filter(col("gap_end") > col("sale_date"))
        .select(
            "store_id",
            date_add("sale_date", 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", "sale_date").alias("gap_days"),
            col("next_report").isNull().alias("is_open"),
            "products_before",
        )
    )


def product_label_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product name and category from each day's most frequent labels."""
    label_counts = (
        sales.dropna(subset=list(LABEL_COLUMNS))
        .groupBy("product_id", "sale_date", *LABEL_COLUMNS)
        .count()
    )
    most_frequent = top_n_per_group(
        label_counts, ["product_id", "sale_date"], [desc("count"), *LABEL_COLUMNS], 1
    )
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    labels = struct(*LABEL_COLUMNS)
    return (
        most_frequent.withColumn(
            "is_new", ~labels.eqNullSafe(lag(labels).over(product_window))
        )
        .filter("is_new")
        .select(
            "product_id",
            row_number().over(product_window).alias("version"),
            *LABEL_COLUMNS,
            col("sale_date").alias("valid_from"),
            date_sub(lead("sale_date").over(product_window), 1).alias("valid_to"),
        )
    )
