"""Tests for the warehouse models using small inputs with hand-computed expected results."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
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
from tillroll.models import daily, history, staging
from tillroll.models.dimensions import build_product_dimension
from tillroll.models.fact import build_sales_fact, fact_table
from tillroll.models.inputs import InputTables
from tillroll.models.staging import (
    clean_products,
    stage_products,
    stage_sales,
    stage_stores,
)
from tillroll.reports.revenue import build_date_range_report


def test_payment_flags_use_untrimmed_values(spark):
    methods = ["Cash", " Cash", "Bank Transfer", None]
    staged = stage_sales(
        raw_sales(spark, *[make_sale(payment_method=method) for method in methods])
    )
    assert set(bag(staged, "payment_method", "is_cash", "is_bank_transfer")) == {
        ("Cash", True, False),
        ("Cash", False, False),
        ("Bank Transfer", False, True),
        (None, None, None),
    }


def test_padded_region_is_categorised_as_other_but_counted_by_trimmed_value(spark):
    regions = ["Midwest", " Midwest", "South", None]
    staged = stage_stores(
        raw_stores(spark, *[store(region=region) for region in regions])
    )
    assert set(
        bag(staged, "region", "region_category", "is_midwest", "stores_in_region")
    ) == {
        ("Midwest", "Central", True, 2),
        ("Midwest", "Other", False, 2),
        ("South", "Other", False, 1),
        (None, "Other", None, 1),
    }


def test_staging_view_includes_run_timestamp(spark):
    run_time = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
    staging.register_staging_view(
        stage_sales(raw_sales(spark, make_sale())), "stamped_sales", run_time
    )
    epoch_seconds = (
        spark.table("stamped_sales")
        .select(F.unix_seconds(staging.RUN_TIME_COLUMN))
        .first()[0]
    )
    assert epoch_seconds == run_time.timestamp()


def test_price_change_is_exactly_zero_for_unchanged_unsold_and_free_products(spark):
    list_prices = {"at list": "0.10", "dearer": "0.08", "free": "0", "unsold": "5"}
    products = raw_products(
        spark, *[product(n, orig_price=p) for n, p in list_prices.items()]
    )
    sales = [
        make_sale(product_id=name, price_per_unit="0.10")
        for name in list(list_prices)[:3]
    ] * 3
    dimension = build_product_dimension(
        stage_products(products), stage_sales(raw_sales(spark, *sales))
    )
    columns = [
        "product_id",
        "avg_selling_price",
        "is_price_increased",
        "price_change_percentage",
    ]
    assert set(bag(dimension, *columns)) == {
        ("at list", 0.1, False, 0),
        ("dearer", 0.1, True, 25),
        ("free", 0.1, True, 0),
        ("unsold", 5, False, 0),
    }


def test_large_offsetting_prices_do_not_cause_precision_loss(spark):
    prices = ["9999999999999999.99", "0.03", "-9999999999999999.99"]
    rows = [
        make_sale(price_per_unit=price, quantity_sold="2147483647") for price in prices
    ]
    result = daily.aggregate_sales_by_store_product_day(
        stage_sales(raw_sales(spark, *rows))
    ).first()
    assert (result.avg_selling_price, result.total_revenue) == (
        0.01,
        Decimal("64424509.41"),
    )


def test_history_expires_changed_and_deleted_products_and_reinserts_restored_ones(
    spark, tmp_path
):
    table = history.product_history_table(spark, str(tmp_path))
    snapshots = {
        1: [product("P1"), product("P2"), product("P3")],
        3: [product("P1"), product("P2", orig_price="12")],
        5: [product("P1"), product("P2"), product("P3")],
    }
    for version in (1, 3, 5, 3):
        history.merge_product_snapshot(
            table, clean_products(raw_products(spark, *snapshots[version])), version
        )
    assert set(
        bag(table.read(), "product_id", "original_price", "valid_from", "valid_to")
    ) == {
        ("P1", 10, 1, None),
        ("P2", 10, 1, 3),
        ("P2", 12, 3, 5),
        ("P2", 10, 5, None),
        ("P3", 10, 1, 3),
        ("P3", 10, 5, None),
    }
    with pytest.raises(ValueError, match="older"):
        history.merge_product_snapshot(table, clean_products(raw_products(spark)), 4)


def test_date_range_report_prunes_partitions(spark, awkward_dir, tmp_path):
    inputs = InputTables(spark, awkward_dir)
    fact = fact_table(spark, str(tmp_path)).replace(
        build_sales_fact(inputs.sales(), inputs.products())
    )
    report = build_date_range_report(fact.read(), date(2023, 12, 1), date(2023, 12, 31))
    expected = bag(report)
    for file in list_data_files(fact.location):
        if "2023-12" not in file.parent.name:
            file.write_text("made-up damage that would fail any read of this day")
    assert (
        bag(build_date_range_report(fact.read(), date(2023, 12, 1), date(2023, 12, 31)))
        == expected
    )


def test_daily_aggregate_prunes_columns_and_shuffles_once(spark, small_dir):
    plan = get_physical_plan(
        daily.aggregate_sales_by_store_product_day(
            InputTables(spark, small_dir).sales()
        )
    )
    assert not any(
        name in plan for name in ("transaction_id", "customer_id", "payment_method")
    )
    assert plan.count("Exchange") == 1
