"""Queries that run the entry points over a folder of raw tables, each in a scratch warehouse.

Ingestion is replayed from ``ingest_requests`` (the request log) and ``feed_lines`` (the CSV contents).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.audits.freshness import check_fact_freshness
from tillroll.concurrency import run_concurrently
from tillroll.functions.measures import TOTAL_TYPE
from tillroll.functions.parsing import parse_price, parse_quantity
from tillroll.models.staging import stage_sales
from tillroll.plans import profile
from tillroll.plans.ingest import (
    BATCH,
    REALTIME,
    IngestRequest,
    ingest,
    ingest_all,
    raise_job_failures,
)
from tillroll.profiling.rules import AS_OF
from tillroll.session import create_isolated_session
from tillroll.sources.filesystem import OwnedFolder, SharedPath
from tillroll.sources.landing import LandingTable
from tillroll.sources.raw import read_raw
from tillroll.sources.replay import (
    move_export_to_inbox,
    get_export_folder,
    unpack_exports,
)
from tillroll.sources.scratch import materialize, create_scratch_folder

_INGEST_RESULT_SCHEMA = "request_id bigint, target_table string, status string, rows_loaded bigint, table_rows bigint"
_GROWTH_SCHEMA = f"request_id bigint, rows_loaded bigint, table_rows bigint, table_revenue {TOTAL_TYPE}"


def _read_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "ingest_requests")


def _request_filter(dataset_name: str, mode: str | None = None) -> Column:
    matches_dataset = F.col("dataset_name") == dataset_name
    return (
        matches_dataset & (F.coalesce("ingestion_mode", F.lit(BATCH)) == mode)
        if mode
        else matches_dataset
    )


def _prepare_requests(
    requests_df: DataFrame, data_dir: str
) -> tuple[str, list[IngestRequest]]:
    """Restore the logged requests' CSV files; return their root folder and the request objects."""
    request_rows = sorted(
        requests_df.select("request_id", "dataset_name", "ingestion_mode").collect()
    )
    feed_lines_df = read_raw(requests_df.sparkSession, data_dir, "feed_lines")
    exports_dir = unpack_exports(
        feed_lines_df, [row.request_id for row in request_rows]
    )
    return exports_dir, [
        IngestRequest(
            request_id, dataset_name, get_export_folder(exports_dir, request_id), mode
        )
        for request_id, dataset_name, mode in request_rows
    ]


def _load_batch_dataset(
    spark: SparkSession, data_dir: str, dataset_name: str
) -> DataFrame:
    _, requests = _prepare_requests(
        _read_ingest_requests(spark, data_dir).filter(
            _request_filter(dataset_name, BATCH)
        ),
        data_dir,
    )
    warehouse = create_scratch_folder(spark, "warehouse")
    raise_job_failures(ingest_all(spark, warehouse, requests))
    return LandingTable(spark, warehouse, dataset_name).raw()


def ingest_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged ingestion request and return the result of each."""
    _, requests = _prepare_requests(_read_ingest_requests(spark, data_dir), data_dir)
    results = ingest_all(spark, create_scratch_folder(spark, "warehouse"), requests)
    return spark.createDataFrame(
        [result[:-1] for result in results], _INGEST_RESULT_SCHEMA
    )


def ingest_sales_batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all batch sales loads and return the landing table: the last well-formed export."""
    return _load_batch_dataset(spark, data_dir, "Sales_Data").withColumns(
        {
            "quantity_sold": parse_quantity(F.col("quantity_sold")),
            "price_per_unit": parse_price(F.col("price_per_unit")),
        }
    )


def ingest_products_batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all batch product loads and return the landing table: the last well-formed export."""
    products_df = _load_batch_dataset(spark, data_dir, "Product_Data")
    return products_df.withColumn("orig_price", parse_price(F.col("orig_price")))


def ingest_sales_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the realtime sales exports through one inbox in order and return the landing table.

    The stream stops after each export and resumes with the next. A final restart finds no new files.
    """
    requests_df = _read_ingest_requests(spark, data_dir).filter(
        _request_filter("Sales_Data", REALTIME)
    )
    _, requests = _prepare_requests(requests_df, data_dir)
    inbox = create_scratch_folder(spark, "inbox")
    warehouse = create_scratch_folder(spark, "warehouse")
    for request in requests:
        target_path = SharedPath(spark, f"{inbox}/export-{request.request_id}")
        SharedPath(spark, request.source).move_to(target_path)
        ingest(spark, warehouse, "Sales_Data", inbox, REALTIME)
    ingest(spark, warehouse, "Sales_Data", inbox, REALTIME)
    return LandingTable(spark, warehouse, "Sales_Data").raw()


def ingest_rewritten_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sales landing table growth as each realtime export overwrites the previous one's files.

    Ingestion runs twice per export; the second run is a no-op.
    """
    requests_df = _read_ingest_requests(spark, data_dir).filter(
        _request_filter("Sales_Data", REALTIME)
    )
    _, requests = _prepare_requests(requests_df, data_dir)
    inbox = OwnedFolder(spark, f"{create_scratch_folder(spark, 'inbox')}/sales")
    warehouse = create_scratch_folder(spark, "warehouse")
    growth_rows = []
    for request in requests:
        move_export_to_inbox(request.source, inbox, "sales")
        rows_loaded = sum(
            ingest(spark, warehouse, "Sales_Data", str(inbox), REALTIME)
            for _ in range(2)
        )
        sales_df = stage_sales(LandingTable(spark, warehouse, "Sales_Data").raw())
        totals = sales_df.agg(F.count("*"), F.sum("total_amount")).first()
        growth_rows.append((request.request_id, rows_loaded, *totals))
    return spark.createDataFrame(growth_rows, _GROWTH_SCHEMA)


def seed_stores_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the manually maintained store list from its first export, keeping blank and mistyped keys."""
    first_request_df = (
        _read_ingest_requests(spark, data_dir)
        .filter(_request_filter("Store_Data"))
        .orderBy("request_id")
        .limit(1)
    )
    exports_dir, _ = _prepare_requests(first_request_df, data_dir)
    stores_table = LandingTable(
        spark, create_scratch_folder(spark, "warehouse"), "Store_Data"
    )
    stores_table.seed(exports_dir)
    return stores_table.raw()


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the raw sales and return its key metrics."""
    raw_sales_df = read_raw(spark, data_dir, "raw_sales")
    report = profile.write_profile(
        raw_sales_df, create_scratch_folder(spark, "profile"), AS_OF
    )
    return profile.collect_key_metrics(report)


def profile_csv_sampled(
    spark: SparkSession, data_dir: str, fraction: float = 0.8
) -> DataFrame:
    """Write the profile of a sample of all sales exports and estimate the number of invalid rows."""
    exports_dir, _ = _prepare_requests(
        _read_ingest_requests(spark, data_dir).filter(_request_filter("Sales_Data")),
        data_dir,
    )
    sample_df = profile.sample_export(spark, exports_dir, fraction)
    profile.write_profile(sample_df, create_scratch_folder(spark, "profile"), AS_OF)
    return profile.estimate_bad_rows(sample_df, fraction, AS_OF)
