"""Tests for the Python and CLI entry points that build the warehouse and profile sales."""

import math
from datetime import date

import pytest

from tests.support import (
    Stop,
    bag,
    product,
    raw_products,
    raw_sales,
    raw_stores,
    run_sql,
    make_sale,
    store,
    write_csv,
)
from tillroll.__main__ import main
from tillroll.definitions import load_sql_definition
from tillroll.plans.profile import Profile, estimate_bad_rows
from tillroll.plans.queries import profile_csv_sampled
from tillroll.profiling.rules import quarantine
from tillroll.sources.tables import Table


def stop(*_):
    raise Stop


@pytest.fixture
def raw(spark):
    sales = raw_sales(spark, make_sale("T1"), make_sale(None))
    return sales, raw_products(spark, product()), raw_stores(spark, store())


def test_ingest_command_exits_with_error_on_rejected_export(spark, tmp_path):
    source = write_csv(tmp_path / "in/a.csv", "store_id,region", "S1")
    with pytest.raises(SystemExit, match="nothing was loaded"):
        main(["ingest", f"{tmp_path}/warehouse", "Store_Data", source])


def test_profile_command_writes_all_report_tables(spark, tmp_path):
    lines = [f"T{n},{1 + n % 3},10,1/5/24" for n in range(300)] + ["T0,500,-1,1/5/30"]
    header = "Transaction ID,Quantity Sold,Price per Unit,Transaction Date"
    source = write_csv(tmp_path / "in/a.csv", header, *lines)
    main(
        [
            "profile",
            f"{tmp_path}/report",
            source,
            "--fraction",
            "1",
            "--as-of",
            "2024-06-01",
        ]
    )
    report = Profile(
        *[Table(spark, f"{tmp_path}/report/{n}").read() for n in Profile._fields]
    )
    assert report.dataset_summary.first().total_records == 301
    assert report.date_summary.first().end_date == "2030-01-05"
    assert (report.numeric_summary.count(), report.correlations.count()) == (3, 9)
    assert list(bag(report.anomalies, "quantity_sold")) == [(500,)]
    assert bag(report.rule_violations, "rule_name") == {
        ("Duplicate Records",): 2,
        ("Future Dates",): 1,
        ("Invalid Amounts",): 1,
    }


def test_profile_samples_80_percent_of_sales_export_rows(spark, small_dir):
    records = run_sql(load_sql_definition("csv_records"), small_dir)
    row_count = len(
        records.filter("dataset_name = 'Sales_Data' AND NOT is_empty").fetchall()
    )
    counts = {
        row.measure: row for row in profile_csv_sampled(spark, small_dir).collect()
    }
    assert abs(counts["rows"].sample_rows - 0.8 * row_count) <= 1 + 2.5 * math.sqrt(
        row_count
    )


def test_bad_row_counts_are_extrapolated_from_sample(spark):
    sample = raw_sales(
        spark,
        make_sale(transaction_date="2/30/24", quantity_sold="0", price_per_unit=None),
        make_sale(transaction_date="6/2/24", price_per_unit="free"),
        make_sale(transaction_date="6/1/24"),
    )
    assert set(bag(estimate_bad_rows(sample, 0.5, date(2024, 6, 1)))) == {
        ("rows", 3, 6),
        ("null_date", 1, 2),
        ("future_date", 1, 2),
        ("nonpositive", 1, 2),
        ("null_quantity", 0, 0),
        ("null_price", 2, 4),
    }


def test_quarantine_rerun_overwrites_both_tables(spark, tmp_path):
    as_of = date(2024, 6, 1)
    quarantine(
        raw_sales(spark, make_sale("T1"), make_sale("T2"), make_sale("T2")),
        str(tmp_path),
        as_of,
    )
    new_sales = raw_sales(
        spark,
        make_sale("T3"),
        make_sale(None, transaction_date=None, quantity_sold="0"),
    )
    accepted, quarantined = quarantine(new_sales, str(tmp_path), as_of)
    assert list(bag(accepted, "transaction_id")) == [("T3",)]
    assert list(bag(quarantined, "broken_rules")) == [
        ("Invalid Amounts;Invalid Dates",)
    ]
