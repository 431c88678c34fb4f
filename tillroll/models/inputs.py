"""Read input tables from a data directory in raw or cleaned form."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.staging import clean_products, stage_sales, stage_stores
from tillroll.sources.raw import read_raw

# The trading season, used as the default date range for queries.
SEASON_START = date(2023, 10, 1)
SEASON_END = date(2024, 4, 30)


@dataclass(frozen=True)
class InputTables:
    """Reader for a directory containing one ``<table>.parquet`` per raw table."""

    spark: SparkSession
    data_dir: str

    def raw(self, table_name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table_name)

    def sales(self) -> DataFrame:
        return stage_sales(self.raw("raw_sales"))

    def deliveries(self) -> DataFrame:
        """Return sales received after the initial load, with batch number and arrival date."""
        return stage_sales(self.raw("sales_increments"), "batch_no", "received_on")

    def products(self) -> DataFrame:
        return clean_products(self.raw("raw_products"))

    def next_products(self) -> DataFrame:
        """Return the next full snapshot of the product catalogue."""
        return clean_products(self.raw("raw_products_next"))

    def product_exports(self) -> DataFrame:
        """Return all full catalogue snapshots, with an ``export_date`` on each row."""
        return clean_products(self.raw("product_exports"), "export_date")

    def stores(self) -> DataFrame:
        return stage_stores(self.raw("raw_stores"))
