"""Tests that audits, profiles and reports detect anomalies and patterns injected into sales."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import (
    bag,
    product,
    raw_products,
    raw_sales,
    raw_stores,
    make_sale,
    store,
)
from tillroll.audits.deliveries import compute_arrival_lags
from tillroll.audits.queries import store_volume_check
from tillroll.audits.tills import check_store_volumes, find_missing_decimal_points
from tillroll.models.inputs import InputTables
from tillroll.models.staging import clean_products, stage_sales, stage_stores
from tillroll.profiling.columns import summarise_categories, profile_value_patterns
from tillroll.reports import baskets
from tillroll.reports.growth import compute_cohort_retention, build_revenue_bridge
from tillroll.reports.queries import monthly_revenue_rollup

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_volume_check_distinguishes_store_anomalies_from_chain_wide_anomalies(
    spark, tmp_path
):
    store_ids = [f"S{i}" for i in range(10)]
    chain_overrides = {6: 300, 15: 0, 23: 20}
    counts = {
        (store_id, day): chain_overrides.get(day, 100)
        for store_id in store_ids
        for day in range(1, 29)
    }
    counts |= {("S1", 2): 0, ("S2", 3): 200, ("unlisted", 4): 5}
    rows = [
        make_sale(store_id=store_id, transaction_date=f"1/{day}/25")
        for (store_id, day), count in counts.items()
        for _ in range(count)
    ]
    misdated_rows = [make_sale(transaction_date=day) for day in ("1/1/70", None)]
    raw_sales(spark, *rows, *misdated_rows).write.parquet(
        f"{tmp_path}/raw_sales.parquet"
    )
    raw_stores(spark, *map(store, [*store_ids, "shut"])).write.parquet(
        f"{tmp_path}/raw_stores.parquet"
    )

    volumes = store_volume_check(spark, str(tmp_path)).collect()
    assert sum(row.transactions for row in volumes) == len(rows) + len(misdated_rows)
    assert not any(row.status == "normal" for row in volumes if row.transactions == 0)
    anomalies = {
        (*row[:2], row.status)
        for row in volumes
        if row.status not in ("normal", "idle")
    }
    assert anomalies == {
        ("S1", date(2025, 1, 2), "missing"),
        ("S2", date(2025, 1, 3), "high"),
        ("unlisted", date(2025, 1, 4), "unlisted_store"),
        ("S1", date(1970, 1, 1), "stray_date"),
        ("S1", None, "stray_date"),
        *[
            (store_id, date(2025, 1, day), status)
            for store_id in [*store_ids, "shut"]
            for day, status in {
                6: "chain_high",
                15: "chain_missing",
                23: "chain_low",
            }.items()
        ],
    }


def test_volume_check_reports_missing_days_at_end_of_explicit_date_range(spark):
    sales = stage_sales(raw_sales(spark, make_sale()))
    stores = stage_stores(raw_stores(spark, store()))
    volumes = check_store_volumes(sales, stores, date(2024, 1, 5), date(2024, 1, 6))
    assert set(bag(volumes, "transactions", "status")) == {
        (1, "normal"),
        (0, "chain_missing"),
    }


def test_detects_missing_decimal_point_without_flagging_other_high_prices(spark):
    prices = ["12.49", "12.99", "12.99", "13.20", "39.00", "1299"]
    sales = raw_sales(
        spark, *[make_sale(price_per_unit=price, quantity_sold="2") for price in prices]
    )
    (row,) = find_missing_decimal_points(stage_sales(sales)).collect()
    assert (row.likely_price, row.overstated_revenue) == (
        Decimal("12.99"),
        Decimal("2572.02"),
    )


def test_arrival_lags_exclude_null_and_future_dates(spark):
    days = ["2/1/24", "1/31/24", "1/2/24", "2/2/24", None]
    sales = stage_sales(
        raw_sales(spark, *[make_sale(transaction_date=day) for day in days])
    )
    (lags,) = compute_arrival_lags(
        sales.withColumn("received_on", F.lit(FEBRUARY))
    ).collect()
    assert (lags.misdated_rows, lags.late_rows, lags.p50_days, lags.max_days) == (
        2,
        1,
        1,
        30,
    )


def test_new_date_format_is_profiled_as_unparseable_pattern(spark):
    days = ["1/5/24", "2/6/24", "2024-01-05"]
    patterns = profile_value_patterns(
        raw_sales(spark, *[make_sale(transaction_date=day) for day in days])
    )
    date_patterns = patterns.filter("column_name = 'transaction_date'").drop(
        "column_name"
    )
    assert set(bag(date_patterns)) == {("9/9/99", 2, 0), ("9999-99-99", 1, 1)}


def test_category_summary_trims_values_before_computing_mode(spark):
    methods = ["Cash", " Cash", "Card", " ", None]
    sales = raw_sales(spark, *[make_sale(payment_method=method) for method in methods])
    summary = (
        summarise_categories(sales).filter("column_name = 'payment_method'").first()
    )
    assert (summary.null_count, summary.empty_count, summary.unique_values) == (1, 1, 2)
    assert (summary.top_value, summary.top_share) == ("Cash", 0.4)


def test_revenue_bridge_separates_volume_price_and_assortment_effects(spark):
    sales = raw_sales(
        spark,
        make_sale(quantity_sold="2"),
        make_sale(quantity_sold="3", price_per_unit="12", transaction_date="2/5/24"),
        make_sale(product_id="gone", price_per_unit="5"),
        make_sale(product_id="new", price_per_unit="7", transaction_date="2/5/24"),
    )
    products = clean_products(raw_products(spark, *map(product, ["P1", "gone", "new"])))
    assert set(bag(build_revenue_bridge(stage_sales(sales), products))) == {
        ("Kitchen", JANUARY, 0, 0, 0, 25, 0, 0, 25),
        ("Kitchen", FEBRUARY, 25, 10, 6, 7, -5, 0, 43),
    }


def test_revenue_bridge_sums_exactly_and_reconciles_with_rollup(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    bridges = build_revenue_bridge(inputs.sales(), inputs.products()).collect()
    assert bridges and all(sum(row[2:-1]) == row.total_revenue for row in bridges)
    rollup = (
        monthly_revenue_rollup(spark, small_dir).filter("grain = 'category'").collect()
    )
    bridge_totals, rollup_totals = [
        {
            (row.product_category, row.transaction_month): row[-1]
            for row in rows
            if row[-1]
        }
        for rows in (bridges, rollup)
    ]
    assert bridge_totals == rollup_totals


def test_returning_customer_stays_in_first_purchase_cohort(spark):
    visits = [
        ("C1", "1/5/24"),
        ("C2", "1/9/24"),
        ("C1", "2/1/24"),
        ("C3", "2/1/24"),
        ("C4", None),
    ]
    sales = raw_sales(
        spark,
        *[
            make_sale(customer_id=customer, transaction_date=day)
            for customer, day in visits
        ],
    )
    assert set(
        bag(compute_cohort_retention(stage_sales(sales)).drop("total_revenue"))
    ) == {
        (JANUARY, 0, 2, 2, 100),
        (JANUARY, 1, 2, 1, 50),
        (FEBRUARY, 0, 1, 1, 100),
    }


def test_splitting_large_baskets_into_blocks_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_PRODUCTS_PER_BLOCK", 2)
    purchases = {
        f"C{i}": [f"P{n:02}" for n in range(12) if (n + i) % 5] for i in range(9)
    }
    rows = [
        make_sale(customer_id=customer, product_id=item)
        for customer in purchases
        for item in purchases[customer]
    ]
    pair_counts = Counter(
        pair for items in purchases.values() for pair in combinations(items, 2)
    )
    results = baskets.find_copurchase_pairs(
        stage_sales(raw_sales(spark, *rows)), 6
    ).collect()
    assert {row[:2]: row[2] for row in results} == {
        pair: n for pair, n in pair_counts.items() if n >= 6
    }
