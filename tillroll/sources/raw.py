"""Raw tables: unvalidated exports as delivered, with every value stored as a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity_sold",
    "price_per_unit",
    "transaction_date",
    "salesperson_id",
    "payment_method",
    "store_id",
]
PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_category",
    "supplier_id",
    "orig_price",
]
STORE_COLUMNS = ["store_id", "store_name", "region", "manager_id", "manager_name"]

SALES_SCHEMA = ", ".join(f"{name} string" for name in SALES_COLUMNS)
DELIVERY_SCHEMA = f"{SALES_SCHEMA}, batch_no int, received_on date"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def as_initial_delivery(history: DataFrame) -> DataFrame:
    """Add a null ``batch_no`` to historical rows so that they sort before every delivery."""
    return history.withColumn("batch_no", F.lit(None).cast("int"))


def union_with_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the historical rows with all subsequent deliveries."""
    return as_initial_delivery(history).unionByName(
        deliveries, allowMissingColumns=True
    )
