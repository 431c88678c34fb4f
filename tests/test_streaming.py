"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stop,
    assert_matches_sql,
    bag,
    list_data_files,
    raw_sales,
    make_sale,
)
from tillroll.definitions import load_sql_definition
from tillroll.models.inputs import InputTables
from tillroll.models.staging import RUN_TIME_COLUMN
from tillroll.profiling.rules import AS_OF
from tillroll.sources.raw import DELIVERY_SCHEMA, SALES_SCHEMA, union_with_deliveries
from tillroll.streaming.arrivals import (
    AnomalyScores,
    DeduplicatedSales,
    RuleViolationCounts,
)
from tillroll.streaming.deliveries import CurrentFact, ProductLifetimeTotals
from tillroll.streaming.job import StreamJob
from tillroll.streaming.metrics import RollingRegionRevenue, DailyStoreProductMetrics
from tillroll.streaming.runner import read_parquet_stream

JOBS: dict[str, Callable[[InputTables, str], StreamJob]] = {
    "stream_sales_dedup": lambda inputs, path: DeduplicatedSales(inputs.spark, path),
    "stream_quality_rule_counts": lambda inputs, path: RuleViolationCounts(
        inputs.spark, path, AS_OF
    ),
    "stream_store_product_daily": lambda inputs, path: DailyStoreProductMetrics(
        inputs.spark, path
    ),
    "stream_region_rolling_revenue": lambda inputs, path: RollingRegionRevenue(
        inputs.spark, path, inputs.stores()
    ),
    "stream_fct_sales_upsert": lambda inputs, path: CurrentFact(
        inputs.spark, path, inputs.products()
    ),
    "stream_product_lifetime_totals": lambda inputs, path: ProductLifetimeTotals(
        inputs.spark, path
    ),
}


def run_without_checkpoint_commit(job: StreamJob, stream_df) -> None:
    """Write one micro-batch and fail before the checkpoint commit, so the next run replays it."""
    original_store = job.store

    def store_and_fail(batch_df, load_id):
        original_store(batch_df, load_id)
        raise Stop

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.run(stream_df)


def test_out_of_order_deliveries_produce_same_fact_without_duplicate_rejects(
    spark, awkward_dir, tmp_path
):
    inputs = InputTables(spark, awkward_dir)
    job = CurrentFact(spark, str(tmp_path), inputs.products())
    job.load_history(inputs.raw("raw_sales"))
    for batch_no in (7, 2):
        delivery = inputs.raw("sales_increments").filter(f"batch_no = {batch_no}")
        delivery.write.parquet(f"{tmp_path}/inbox/{batch_no}")
        job.run(read_parquet_stream(spark, f"{tmp_path}/inbox", DELIVERY_SCHEMA))

    statement = load_sql_definition("stream_fct_sales_upsert")
    assert_matches_sql(job.read().drop(RUN_TIME_COLUMN), statement, awkward_dir)
    all_sales = union_with_deliveries(inputs.sales(), inputs.deliveries())
    null_key_sales = all_sales.filter(
        "transaction_id is null or transaction_date is null"
    )
    assert job.rejects.read().count() == null_key_sales.count() > 0


def test_correction_reads_only_affected_ledger_partitions(spark, tmp_path):
    job = ProductLifetimeTotals(spark, str(tmp_path))
    job.load_history(
        raw_sales(
            spark,
            make_sale(),
            make_sale("T2", transaction_date="1/6/24"),
            make_sale(None),
        )
    )
    (other_day_file,) = list_data_files(
        f"{job.location}.ledger/transaction_date=2024-01-06"
    )
    other_day_file.write_text("deliberately corrupted for this test")
    correction = raw_sales(spark, make_sale(price_per_unit="7")).selectExpr(
        "*", "1 AS batch_no"
    )
    correction.write.parquet(f"{tmp_path}/inbox")
    job.run(read_parquet_stream(spark, f"{tmp_path}/inbox", DELIVERY_SCHEMA))
    assert list(bag(job.read(), "total_transactions", "total_revenue")) == [(3, 27)]


def test_stateful_batch_writes_one_file_per_small_partition(
    spark, awkward_dir, tmp_path
):
    job = DailyStoreProductMetrics(spark, str(tmp_path))
    job.run(
        read_parquet_stream(spark, f"{awkward_dir}/raw_sales.parquet", SALES_SCHEMA)
    )
    partition_dirs = list(Path(job.location).glob("transaction_date=*"))
    assert len(list_data_files(job.location)) == len(partition_dirs) > 1


def test_running_stream_processes_new_files(spark, tmp_path):
    raw_sales(spark, make_sale("T1")).write.parquet(f"{tmp_path}/inbox/first")
    job = DeduplicatedSales(spark, str(tmp_path))
    query = job.run(
        read_parquet_stream(spark, f"{tmp_path}/inbox", SALES_SCHEMA), every="1 second"
    )
    try:
        query.processAllAvailable()
        raw_sales(spark, make_sale(" T1"), make_sale("T2")).write.parquet(
            f"{tmp_path}/inbox/second"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert bag(job.read(), "transaction_id") == {("T1",): 1, ("T2",): 1}


def test_restart_reuses_saved_model_without_duplicating_rows(
    spark, awkward_dir, tmp_path
):
    inputs = InputTables(spark, awkward_dir)
    stream_df = read_parquet_stream(
        spark, f"{awkward_dir}/sales_increments.parquet", DELIVERY_SCHEMA
    )
    initial_job, restarted_job = [AnomalyScores(spark, str(tmp_path)) for _ in range(2)]
    initial_job.train(inputs.raw("raw_sales"))
    model_files = list_data_files(initial_job.model.location)
    run_without_checkpoint_commit(initial_job, stream_df)

    restarted_job.train(raw_sales(spark, make_sale()))
    restarted_job.run(stream_df)
    assert list_data_files(restarted_job.model.location) == model_files
    assert restarted_job.read().count() == inputs.raw("sales_increments").count()


def test_empty_history_keeps_sales_with_null_scores(spark, awkward_dir, tmp_path):
    job = AnomalyScores(spark, str(tmp_path))
    job.train(raw_sales(spark))
    job.run(
        read_parquet_stream(
            spark, f"{awkward_dir}/sales_increments.parquet", DELIVERY_SCHEMA
        )
    )
    assert list(bag(job.read(), "anomaly_score", "threshold", "anomaly_label")) == [
        (None,) * 3
    ]


def deliver_and_run(job: StreamJob, input_dir: Path, *sales: dict) -> None:
    raw_sales(job.spark, *sales).write.parquet(str(input_dir), mode="append")
    job.run(read_parquet_stream(job.spark, str(input_dir), SALES_SCHEMA))


def test_late_customer_visits_are_deduplicated_within_their_date_partition(
    spark, tmp_path
):
    job = DailyStoreProductMetrics(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    deliver_and_run(job, input_dir, make_sale(customer_id=None))
    deliver_and_run(job, input_dir, make_sale(), make_sale(transaction_date="1/6/24"))
    assert not Path(f"{job.location}.checkpoint/state").exists()
    (other_day_file,) = list_data_files(
        f"{job.location}.visits/transaction_date=2024-01-06"
    )
    # Corrupt this partition so that any micro-batch that reads it fails.
    other_day_file.write_text("deliberately corrupted for this test")
    deliver_and_run(
        job,
        input_dir,
        make_sale(),
        make_sale(customer_id="C2"),
        make_sale(customer_id="C2"),
    )
    assert bag(job.read(), "total_transactions", "unique_customers") == {
        (5, 2): 1,
        (1, 1): 1,
    }


def test_late_sales_are_deduplicated_within_their_date_partition(spark, tmp_path):
    job = DeduplicatedSales(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    resent_sales = [
        make_sale(),
        make_sale("T2", transaction_date=None),
        make_sale(None),
        make_sale(""),
    ]
    deliver_and_run(
        job, input_dir, *resent_sales, make_sale("T3", transaction_date="1/6/24")
    )
    assert not Path(f"{job.location}.checkpoint/state").exists()
    (other_day_file,) = list_data_files(f"{job.location}/transaction_date=2024-01-06")
    original_bytes = other_day_file.read_bytes()
    # Corrupt this partition so that any micro-batch that reads it fails.
    other_day_file.write_text("deliberately corrupted for this test")
    deliver_and_run(job, input_dir, *resent_sales, make_sale(price_per_unit="7"))
    other_day_file.write_bytes(original_bytes)
    expected = {("T1",): 2, ("T2",): 1, ("T3",): 1, (None,): 2, ("",): 2}
    assert bag(job.read(), "transaction_id") == expected
