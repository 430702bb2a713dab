"""Key columns and explicit schemas. The library never infers a schema from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SERIES_KEY = ("store_id", "product_id")
LABEL_COLUMNS = ("product_name", "category")
SERIES_DAY_KEY = ("sale_date", *SERIES_KEY)
DAILY_KEY = (*SERIES_DAY_KEY, *LABEL_COLUMNS)
WEEKLY_KEY = (*SERIES_KEY, *LABEL_COLUMNS, "week_start")
PLAN_KEY = ("issue_date", *SERIES_KEY)

# A product with different labels on the same day has multiple daily rows, so the labels break ties.
DAILY_SORT_COLUMNS = ("sale_date", *LABEL_COLUMNS)

TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
UNITS_TOTAL_TYPE = DecimalType(20, 2)
REVENUE_TOTAL_TYPE = DecimalType(24, 2)
FORECAST_UNITS_TYPE = DecimalType(10, 1)


def schema(*parts: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES_KEY_SCHEMA = schema(store_id=TEXT, product_id=TEXT)
LABELLED_SERIES_SCHEMA = schema(SERIES_KEY_SCHEMA, product_name=TEXT, category=TEXT)

SALES_SCHEMA = schema(
    sale_date=DATE,
    store_id=TEXT,
    store_name=TEXT,
    region=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    units_sold=DecimalType(10, 2),
    on_promotion=FLAG,
    stockout_flag=FLAG,
    unit_price_inr=DecimalType(10, 2),
    revenue_inr=DecimalType(14, 2),
)
SALES_COLUMNS = tuple(SALES_SCHEMA.fieldNames())
RAW_SALES_SCHEMA = schema(**dict.fromkeys(SALES_COLUMNS, TEXT))

# Maximum length, in code points, of each string column in the sales table.
SALES_TEXT_LIMITS = {
    "store_id": 10,
    "store_name": 100,
    "region": 50,
    "product_id": 10,
    "product_name": 100,
    "category": 50,
}

CSV_LINES_SCHEMA = schema(file_id=LONG, line_no=INT, received_at=INSTANT, line=TEXT)
CORRECTIONS_SCHEMA = schema(
    schema(correction_id=LONG, corrected_at=INSTANT, is_void=FLAG), SALES_SCHEMA
)
STORE_MASTER_SCHEMA = schema(store_id=TEXT, store_name=TEXT, region=TEXT)
PRODUCT_MASTER_SCHEMA = schema(
    product_id=TEXT, product_name=TEXT, category=TEXT, list_price_inr=DecimalType(10, 2)
)

FORECAST_SCHEMA = schema(
    LABELLED_SERIES_SCHEMA, forecast_date=DATE, forecast_units=FORECAST_UNITS_TYPE
)
ISSUED_FORECAST_SCHEMA = schema(schema(issue_date=DATE), FORECAST_SCHEMA)
# Models forecast daily totals, which can overflow the decimal type used for planner forecasts.
MODEL_FORECAST_SCHEMA = schema(
    LABELLED_SERIES_SCHEMA, forecast_date=DATE, forecast_units=DecimalType(19, 1)
)
METRICS_SCHEMA = schema(
    SERIES_KEY_SCHEMA, mae=DOUBLE, avg_daily_units=DOUBLE, mae_pct=DOUBLE
)
RECOMMENDATIONS_SCHEMA = schema(
    LABELLED_SERIES_SCHEMA,
    avg_forecast_daily_units=DOUBLE,
    recommended_reorder_qty=LONG,
    peak_demand_date=DATE,
    peak_demand_units=DOUBLE,
    action=TEXT,
)
