"""Streaming jobs that maintain sales metrics, attributing late sales to their transaction date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import TOTAL_TYPE
from tillroll.models.daily import STORE_PRODUCT_DAY_KEYS, mean_price, totals
from tillroll.models.dimensions import with_region
from tillroll.models.staging import MEASURES, stage_sales
from tillroll.operators.upsert import accumulate
from tillroll.sources.tables import (
    DATE_COLUMN,
    DatePartitionedLog,
    Table,
    get_distinct_dates,
)
from tillroll.streaming.copies import deduplicate_batch
from tillroll.streaming.job import StreamJob


class DailyStoreProductMetrics(StreamJob):
    """Daily metrics per store and product, with exact distinct customer counts.

    A date-partitioned log tracks the customers already counted for each key. All other metrics
    merge incrementally with the stored values, so only affected partitions are read and rewritten.
    """

    name = "store_product_daily"

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse)
        self.table = Table(
            spark, self.location, by_day=True, cluster_by=["store_id", "product_id"]
        )
        self.visits = DatePartitionedLog(spark, f"{self.location}.visits")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_sales(stream_df).select(
            *STORE_PRODUCT_DAY_KEYS, "customer_id", *MEASURES
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if not self.table.needs(load_id):
            return
        sales = self.settle(batch_df)
        visits = sales.select(*STORE_PRODUCT_DAY_KEYS, "customer_id").dropna(
            subset="customer_id"
        )
        self.visits.append(deduplicate_batch(visits, self.visits, load_id), load_id)
        new_visits = self.visits.read_days(
            get_distinct_dates(visits), visits.schema, only=load_id
        )

        price = F.col("price_per_unit")
        sales_deltas = sales.select(
            *STORE_PRODUCT_DAY_KEYS,
            F.lit(1).alias("total_transactions"),
            F.lit(0).alias("unique_customers"),
            F.col("quantity_sold").alias("total_units"),
            F.col("total_amount").cast(TOTAL_TYPE).alias("total_revenue"),
            price.cast(TOTAL_TYPE).alias("price_sum"),
            price.isNotNull().cast("int").alias("price_count"),
            price.alias("max_selling_price"),
            price.alias("min_selling_price"),
        )
        customer_deltas = new_visits.select(
            *STORE_PRODUCT_DAY_KEYS, F.lit(1).alias("unique_customers")
        )
        # Each row contributes either a sale's measures or one new customer, never both.
        deltas = sales_deltas.unionByName(customer_deltas, allowMissingColumns=True)
        agg_overrides = {"max_selling_price": F.max, "min_selling_price": F.min}
        accumulate(self.table, deltas, STORE_PRODUCT_DAY_KEYS, load_id, agg_overrides)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *STORE_PRODUCT_DAY_KEYS,
            "total_transactions",
            "total_units",
            "total_revenue",
            "unique_customers",
            mean_price().alias("avg_selling_price"),
            "max_selling_price",
            "min_selling_price",
        )


class RollingRegionRevenue(StreamJob):
    """Sales totals per region over windows of calendar days that slide by one day.

    State holds totals per store and date. These few pre-aggregated rows are exploded into windows,
    so each sale is aggregated once rather than once per overlapping window.
    """

    name = "region_rolling_revenue"
    output_mode = "complete"
    _TOTALS = ("total_transactions", "total_units", "total_revenue")

    def __init__(
        self, spark: SparkSession, warehouse: str, stores: DataFrame, days: int = 7
    ):
        super().__init__(spark, warehouse)
        self.stores = stores
        self.days = days
        self.table = Table(spark, self.location, cluster_by=["region", "last_day"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stage_sales(stream_df)
            .groupBy("store_id", DATE_COLUMN)
            .agg(*totals(self._TOTALS))
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        window_end_dates = F.explode(
            F.sequence(DATE_COLUMN, F.date_add(DATE_COLUMN, self.days - 1))
        )
        window_totals = (
            with_region(self.settle(batch_df), self.stores)
            .withColumn("last_day", window_end_dates)
            .groupBy("region", "last_day")
            .agg(*[F.sum(name).alias(name) for name in self._TOTALS])
        )
        self.table.replace(window_totals, load_id)

    def read(self) -> DataFrame:
        return self.table.read()
