"""Query entry points that run the streaming jobs on a folder of raw tables.

Each replays a raw table through its job into a scratch warehouse, stopping and restarting the
stream partway through, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.inputs import InputTables
from tillroll.models.staging import RUN_TIME_COLUMN
from tillroll.profiling.anomalies import FEATURES
from tillroll.profiling.rules import AS_OF
from tillroll.sources.raw import DELIVERY_SCHEMA, SALES_SCHEMA, read_raw
from tillroll.sources.replay import replay_in_batches
from tillroll.sources.scratch import create_scratch_folder
from tillroll.streaming.arrivals import (
    AnomalyScores,
    DeduplicatedSales,
    RuleViolationCounts,
)
from tillroll.streaming.deliveries import CurrentFact, ProductLifetimeTotals
from tillroll.streaming.job import StreamJob
from tillroll.streaming.metrics import RollingRegionRevenue, DailyStoreProductMetrics

_SCHEMAS = {"raw_sales": SALES_SCHEMA, "sales_increments": DELIVERY_SCHEMA}


def _replay_and_read(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    for stream_df in replay_in_batches(
        read_raw(job.spark, data_dir, table_name), _SCHEMAS[table_name]
    ):
        job.run(stream_df)
    return job.read()


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales with redelivered duplicates removed."""
    job = DeduplicatedSales(spark, create_scratch_folder(spark, "warehouse"))
    return _replay_and_read(job, data_dir, "raw_sales")


def stream_quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and ids that violate each data quality rule."""
    job = RuleViolationCounts(spark, create_scratch_folder(spark, "warehouse"), AS_OF)
    return _replay_and_read(job, data_dir, "raw_sales")


def stream_store_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per store and product."""
    job = DailyStoreProductMetrics(spark, create_scratch_folder(spark, "warehouse"))
    return _replay_and_read(job, data_dir, "raw_sales")


def stream_region_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals per region over sliding seven-day windows."""
    stores = InputTables(spark, data_dir).stores()
    job = RollingRegionRevenue(spark, create_scratch_folder(spark, "warehouse"), stores)
    return _replay_and_read(job, data_dir, "raw_sales")


def stream_fct_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table after upserting all deliveries, excluding incomplete keys."""
    inputs = InputTables(spark, data_dir)
    job = CurrentFact(
        spark, create_scratch_folder(spark, "warehouse"), inputs.products()
    )
    job.load_history(inputs.raw("raw_sales"))
    return _replay_and_read(job, data_dir, "sales_increments").drop(RUN_TIME_COLUMN)


def stream_product_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals per product after applying all corrections."""
    job = ProductLifetimeTotals(spark, create_scratch_folder(spark, "warehouse"))
    job.load_history(read_raw(spark, data_dir, "raw_sales"))
    return _replay_and_read(job, data_dir, "sales_increments")


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered sale for anomalies with a forest model trained on historical sales."""
    job = AnomalyScores(spark, create_scratch_folder(spark, "warehouse"))
    job.train(read_raw(spark, data_dir, "raw_sales"))
    return _replay_and_read(job, data_dir, "sales_increments").select(
        "batch_no",
        "transaction_id",
        *FEATURES,
        "anomaly_score",
        "threshold",
        "anomaly_label"
    )
