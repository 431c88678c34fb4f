"""Tests that jobs minimise data movement without changing their results."""

from collections.abc import Callable
from datetime import date
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    bag,
    list_data_files,
    get_physical_plan,
    product,
    raw_products,
    raw_sales,
    raw_stores,
    make_sale,
    store,
)
from tillroll.audits.duplicates import get_latest_records
from tillroll.audits.freshness import check_fact_freshness
from tillroll.models.daily import aggregate_product_daily
from tillroll.models.dimensions import build_customer_dimension
from tillroll.models.fact import build_sales_fact, fact_table
from tillroll.models.staging import clean_products, stage_sales, stage_stores
from tillroll.operators import joins
from tillroll.operators.grouping import aggregate_by_day
from tillroll.profiling.anomalies import score_sales_by_category
from tillroll.profiling.rules import AS_OF, quarantine, rule_counts, violations
from tillroll.reports.baskets import find_copurchase_pairs
from tillroll.reports.revenue import build_monthly_rollup
from tillroll.settings import BROADCAST_LIMIT, SMALL_FILE_BYTES, overridden
from tillroll.sources.raw import as_initial_delivery
from tillroll.sources.replay import unpack_exports
from tillroll.sources.tables import DATE_COLUMN, Table

MONDAY = date(2024, 1, 1)


def make_sequential_rows(
    spark: SparkSession, start: int, end: int, version: int | None = None
) -> DataFrame:
    """Create rows with consecutive IDs for a single date."""
    columns = {DATE_COLUMN: F.lit(MONDAY), "version": F.lit(version).cast("int")}
    return spark.range(start, end, numPartitions=1).withColumns(columns)


def test_config_is_restored_only_after_last_overlapping_override_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session = spark.newSession()
    first_override = overridden(session, config_key, "true")
    first_override.__enter__()
    with overridden(session, config_key, "true"):
        first_override.__exit__(None, None, None)
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key) == "false"


def capture_write_plans(job: Callable[[], object]) -> list[str]:
    """Run ``job`` and return the physical plan of each DataFrame it writes to Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def spy_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        job()
    return plans


def find_shuffles(*plans: str) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Exchange hashpart" in line
    ]


@pytest.fixture(scope="module")
def tight(spark: SparkSession) -> SparkSession:
    """Return a session whose broadcast limit fits about 20 rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT, "2k")
    return session


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of rows each lookup shuffles through a salted join."""
    original_join, row_counts = joins.salted_join, []

    def spy_join(df: DataFrame, *args: object) -> DataFrame:
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", spy_join)
    return row_counts


@pytest.fixture(scope="module")
def catalogue(tight) -> DataFrame:
    """Return a product catalogue too large to broadcast, with two rows for the hot key."""
    products = [product(f"P{i}") for i in range(100)]
    return clean_products(
        raw_products(tight, *products, product("P1", product_category="Garden"))
    )


@pytest.fixture(scope="module")
def uneven_sales(tight) -> DataFrame:
    product_ids = ["P1"] * 200 + ["P2", "P3", "unlisted", None]
    return raw_sales(
        tight, *[make_sale(product_id=product_id) for product_id in product_ids]
    )


def test_large_catalogue_join_does_not_shuffle_hot_keys(
    uneven_sales, catalogue, shuffled
):
    fact = build_sales_fact(stage_sales(uneven_sales), catalogue)
    assert bag(fact, "product_category") == {
        ("Kitchen",): 202,
        ("Garden",): 200,
        (None,): 2,
    }
    assert shuffled[0] <= 4


@pytest.fixture
def settled(tight, tmp_path) -> Table:
    """Return a table with 1,000 rows in one file above the small-file threshold."""
    tight.conf.set(SMALL_FILE_BYTES, "1k")
    return Table(tight, f"{tmp_path}/rows", by_day=True).replace(
        make_sequential_rows(tight, 0, 1000)
    )


@pytest.fixture(scope="module")
def partly_resent(tight) -> DataFrame:
    """Return 500 distinct sales, 40 of which appear twice."""
    return raw_sales(tight, *[make_sale(f"T{i % 500}") for i in range(540)])


def test_quarantine_does_not_shuffle_valid_sales(partly_resent, shuffled, tmp_path):
    accepted, quarantined = quarantine(partly_resent, str(tmp_path), AS_OF)
    assert accepted.count() == 460
    assert bag(quarantined, "broken_rules") == {("Duplicate Records",): 80}
    assert 80 <= shuffled[0] < 120


def test_pair_counts_are_partitioned_by_less_frequent_product(spark):
    rows = [
        make_sale(customer_id=f"C{n}", product_id=name)
        for n in range(6)
        for name in "abc"
    ]
    sales = stage_sales(raw_sales(spark, *rows))
    results = []
    plans = capture_write_plans(
        lambda: results.extend(find_copurchase_pairs(sales).collect())
    )
    assert sorted(row[:3] for row in results) == [
        (*pair, 6) for pair in combinations("abc", 2)
    ]
    (shuffle,) = find_shuffles(plans[-1])
    assert "commoner" not in shuffle


def test_violations_report_does_not_shuffle_valid_sales(partly_resent, shuffled):
    assert bag(violations(partly_resent, AS_OF), "rule_name") == {
        ("Duplicate Records",): 80
    }
    assert 80 <= shuffled[0] < 120


def test_unskewed_customer_dimension_shuffles_once_and_breaks_ties_by_lowest_store_id(
    spark,
):
    sales = raw_sales(
        spark, *[make_sale(store_id=name) for name in ("S2", "S1", "S3", None, None)]
    )
    customers = build_customer_dimension(stage_sales(sales))
    assert len(find_shuffles(get_physical_plan(customers))) == 1
    assert list(bag(customers, "total_transactions", "main_store_id")) == [(5, "S1")]


def test_anomaly_training_and_scoring_reuse_categorised_sales(spark):
    products = clean_products(raw_products(spark, product()))
    sales = raw_sales(spark, make_sale()).repartition(1)
    scored = score_sales_by_category(sales, products)
    assert "RLIKE" not in get_physical_plan(scored)
    assert list(bag(scored, "product_category", "anomaly_score")) == [("Kitchen", 0.5)]


def test_rollup_does_not_shuffle_customer_ids_per_subtotal(spark):
    sales = stage_sales(
        raw_sales(
            spark, make_sale(), make_sale(store_id="S2"), make_sale(customer_id=None)
        )
    )
    stores = stage_stores(raw_stores(spark, store(), store("S2", region="East")))
    rollup = build_monthly_rollup(
        sales, clean_products(raw_products(spark, product())), stores
    )
    assert not any(
        "customer_id" in shuffle for shuffle in find_shuffles(get_physical_plan(rollup))
    )
    assert bag(rollup, "region", "total_transactions", "unique_customers") == {
        ("West", 2, 1): 2,
        ("East", 1, 1): 2,
        (None, 3, 1): 2,
    }


def test_freshness_check_does_not_shuffle_hot_keys(
    tight, uneven_sales, catalogue, shuffled
):
    sales = stage_sales(uneven_sales)
    stores = stage_stores(raw_stores(tight, store()))
    fact = sales.withColumn("product_category", F.lit("Kitchen"))
    freshness = check_fact_freshness(sales, catalogue, stores, fact)
    assert set(bag(freshness, "live_transactions", "stored_transactions")) == {
        (202, 204),
        (200, 0),
        (2, 0),
    }
    assert shuffled[0] <= 4


def test_fact_is_written_as_single_zstd_file(uneven_sales, catalogue, tmp_path):
    fact = fact_table(uneven_sales.sparkSession, str(tmp_path))
    assert (
        fact.replace(build_sales_fact(stage_sales(uneven_sales), catalogue))
        .read()
        .count()
        == 404
    )
    (file,) = list_data_files(fact.location)
    assert file.name.endswith(".zstd.parquet")


def test_unskewed_ids_are_sorted_only_after_shuffle(spark):
    sales = raw_sales(
        spark, make_sale(), make_sale(transaction_date="1/6/24", store_id="S2")
    )
    latest = get_latest_records(as_initial_delivery(stage_sales(sales)))
    assert "Sort" not in get_physical_plan(latest).partition("Exchange")[2]
    assert list(bag(latest, "store_id", "superseded_rows")) == [("S2", 1)]


def test_unskewed_product_daily_distinct_counts_avoid_expand(spark):
    sales = raw_sales(
        spark, make_sale(), make_sale(store_id="S2"), make_sale(customer_id=None)
    )
    fact = build_sales_fact(
        stage_sales(sales), clean_products(raw_products(spark, product()))
    )
    results = []
    plans = capture_write_plans(
        lambda: results.extend(aggregate_product_daily(fact).collect())
    )
    assert not any("Expand" in plan for plan in plans)
    assert [
        (row.product_selling_stores, row.product_unique_customers) for row in results
    ] == [(2, 1)]


@pytest.mark.parametrize("report", [violations, rule_counts])
def test_unskewed_ids_are_aggregated_only_after_shuffle(spark, report):
    sales = raw_sales(
        spark,
        make_sale(),
        make_sale(),
        make_sale("T2"),
        make_sale(None),
        make_sale(None),
    )
    results = []
    plans = capture_write_plans(lambda: results.append(report(sales, AS_OF)))
    id_exchange = "Exchange hashpartitioning(transaction_id"
    (count_plan,) = [
        plan for plan in [*plans, get_physical_plan(results[0])] if id_exchange in plan
    ]
    assert "Aggregate" not in count_plan.partition(id_exchange)[2]
    assert set(bag(results[0], "rule_name")) == {("Duplicate Records",)}


def test_aggregate_by_day_splits_skewed_day_and_keeps_small_day_in_one_partition(
    strained,
):
    df = strained.range(1000).select(
        F.least("id", F.lit(900)).alias("id"),
        F.when(F.col("id") >= 5, MONDAY).alias(DATE_COLUMN),
    )
    totals = aggregate_by_day(df, [DATE_COLUMN, "id"], F.count("*").alias("copies"))
    rows = totals.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id, r.copies) for r in rows) == [
        *[(n, 1) for n in range(900)],
        (900, 100),
    ]
    assert len({row.task for row in rows if row[DATE_COLUMN] is None}) == 1
    assert all(250 < sum(row.task == task for row in rows) < 350 for task in range(3))


def test_unpack_exports_scales_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("tillroll.settings._ROWS_PER_SORT", 20)
    lines = spark.range(200).selectExpr(
        "id div 5 AS file_id",
        "id % 5 AS line_no",
        "1L AS request_id",
        "string(id) AS line_text",
    )
    with patch.object(DataFrameWriter, "text", autospec=True) as mock_write:
        unpack_exports(lines, [1])
    assert mock_write.call_args.args[0]._df.rdd.getNumPartitions() == 10


def test_fact_computes_derived_columns_after_sort(uneven_sales, catalogue, tmp_path):
    fact = fact_table(uneven_sales.sparkSession, str(tmp_path))
    df = build_sales_fact(stage_sales(uneven_sales), catalogue)
    (plan,) = capture_write_plans(lambda: fact.replace(df))
    sort_keys, _, child_plan = plan.partition("Sort [")[2].partition("\n")
    assert all(name in sort_keys for name in [DATE_COLUMN, *fact.cluster_by])
    assert not any(
        name in child_plan for name in ("total_amount", "price_difference", "_month")
    )
    assert fact.read().dtypes == df.dtypes
    assert bag(fact.read()) == bag(df)
