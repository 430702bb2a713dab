"""Read and write plain Parquet tables. Each of the six inputs is a ``NAME.parquet`` file or folder in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def save(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.parquet(folder, mode="overwrite")
    return read(df.sparkSession, folder, df.schema)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table. Its intended grain, one row per store, product and day, is not enforced."""
    return read(spark, table_path(data_dir, "retail_sales"), schemas.SALES_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores' raw CSV data, one row per line of text."""
    return read(
        spark, table_path(data_dir, "sales_csv_lines"), schemas.CSV_LINES_SCHEMA
    )


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late, restated and voided sales. Each is a full replacement record for a series and date."""
    return read(
        spark, table_path(data_dir, "sales_corrections"), schemas.CORRECTIONS_SCHEMA
    )


def planner_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planners' manual forecasts for all issue dates."""
    return read(
        spark, table_path(data_dir, "planner_forecasts"), schemas.ISSUED_FORECAST_SCHEMA
    )


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(
        spark, table_path(data_dir, "store_master"), schemas.STORE_MASTER_SCHEMA
    )


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(
        spark, table_path(data_dir, "product_master"), schemas.PRODUCT_MASTER_SCHEMA
    )
