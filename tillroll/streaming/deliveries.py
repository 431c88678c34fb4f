"""Streaming jobs for deliveries, where a higher ``batch_no`` supersedes sales with the same key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.functions.parsing import parse_date
from tillroll.models.daily import mean_price
from tillroll.models.fact import SALE_KEY, build_sales_fact, fact_table
from tillroll.models.staging import RUN_TIME_COLUMN, stage_sales, with_run_time
from tillroll.operators.joins import lookup_join
from tillroll.operators.upsert import accumulate, upsert_latest
from tillroll.sources.raw import SALES_COLUMNS, as_initial_delivery
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.tables import (
    DATE_COLUMN,
    AppendLog,
    DatePartitionedLog,
    Table,
    get_distinct_dates,
)
from tillroll.streaming.job import StreamJob


class DeliveryJob(StreamJob):
    """A job bootstrapped from historical sales, which any delivery may correct."""

    def load_history(self, raw_sales: DataFrame) -> None:
        """Load the historical sales. Idempotent, so it is safe to call again after a restart."""
        with scratch_scope():
            self.store(self.prepare(as_initial_delivery(raw_sales)), "history")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SALES_COLUMNS, "batch_no")


class CurrentFact(DeliveryJob):
    """The sales fact table with the latest rows per key. Incomplete keys go to ``rejects``."""

    name = "fct_sales"

    def __init__(self, spark: SparkSession, warehouse: str, products: DataFrame):
        super().__init__(spark, warehouse)
        self.products = products
        self.fact = fact_table(spark, warehouse)
        self.rejects = AppendLog(spark, f"{warehouse}/sales_rejects")

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if not self.fact.needs(load_id):
            return
        has_key = (
            F.isnotnull("transaction_id") & parse_date(F.col(DATE_COLUMN)).isNotNull()
        )
        self.rejects.append(batch_df.filter(~has_key), load_id)
        sales = with_run_time(stage_sales(batch_df.filter(has_key), "batch_no"))
        fact_df = build_sales_fact(sales, self.products, "batch_no", RUN_TIME_COLUMN)
        upsert_latest(self.fact, fact_df, SALE_KEY, "batch_no", load_id)

    def read(self) -> DataFrame:
        return self.fact.read()


class ProductLifetimeTotals(DeliveryJob):
    """Lifetime totals per product, retracting sales that are superseded by corrections.

    An append-only, date-partitioned ledger records the contribution of every sale with a complete
    key; other sales can never be superseded. Each batch looks up its keys in the affected
    partitions and applies the resulting delta to the totals.
    """

    name = "product_lifetime_totals"

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse)
        self.totals = Table(spark, self.location, cluster_by=["product_id"])
        self.ledger = DatePartitionedLog(spark, f"{self.location}.ledger")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_sales(stream_df, "batch_no").select(
            *SALE_KEY,
            "batch_no",
            "product_id",
            "quantity_sold",
            "price_per_unit",
            "total_amount",
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        # Update the totals first, so the ledger never contains a batch whose delta is unapplied.
        if self.totals.needs(load_id):
            accumulate(
                self.totals,
                _aggregate_by_product(self._signed(batch_df)),
                ["product_id"],
                load_id,
            )
        self.ledger.append(
            batch_df.dropna(subset=SALE_KEY), load_id, ["transaction_id"]
        )

    def _signed(self, batch_df: DataFrame) -> DataFrame:
        """Return sales with a ``sign``: 1 if this batch adds them, -1 if it retracts them, else 0."""
        entries = batch_df.withColumn("is_new", F.lit(True))
        if self.ledger.exists():
            batch_keys = materialize(batch_df.select(*SALE_KEY).distinct())
            ledger_entries = self.ledger.read_days(
                get_distinct_dates(batch_keys), batch_df.schema
            )
            matched_entries = lookup_join(ledger_entries, batch_keys, SALE_KEY, "semi")
            entries = materialize(
                entries.union(matched_entries.withColumn("is_new", F.lit(False)))
            )

        batch_no = F.col("batch_no")
        is_new = F.col("is_new")
        latest_versions = (
            entries.filter(batch_no.isNotNull())
            .groupBy(*SALE_KEY)
            .agg(
                F.max(batch_no).alias("now"),
                F.max(F.when(~is_new, batch_no)).alias("before"),
            )
        )
        is_current = F.isnull("now") | batch_no.eqNullSafe(F.col("now"))
        was_current = ~is_new & batch_no.eqNullSafe(F.col("before"))
        sign = is_current.cast("int") - was_current.cast("int")
        return lookup_join(entries, materialize(latest_versions), SALE_KEY).withColumn(
            "sign", sign
        )

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .filter("total_transactions > 0")
            .withColumn("avg_selling_price", mean_price())
            .drop("price_sum", "price_count")
        )


def _aggregate_by_product(signed_sales: DataFrame) -> DataFrame:
    measures = {
        "total_transactions": F.lit(1),
        "total_units_sold": F.col("quantity_sold").cast("long"),
        "total_revenue": F.col("total_amount"),
        "price_sum": F.col("price_per_unit"),
        "price_count": F.isnotnull("price_per_unit").cast("int"),
    }
    sign = F.col("sign")
    return signed_sales.groupBy("product_id").agg(
        *[
            sum_or_zero(F.when(sign > 0, value).when(sign < 0, -value)).alias(name)
            for name, value in measures.items()
        ]
    )
