"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.support import raw_sales, make_sale
from tillroll.models.inputs import InputTables
from tillroll.models.staging import MEASURES, stage_sales
from tillroll.operators.quantiles import QUARTILES
from tillroll.profiling import estimates, queries


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def inputs(spark, request) -> InputTables:
    return InputTables(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def sales(inputs) -> list[dict]:
    return inputs.sales().toArrow().to_pylist()


def test_distinct_values(inputs):
    table = inputs.raw("raw_sales").toArrow().to_pydict()
    summary = queries.approx_dataset_summary(inputs.spark, inputs.data_dir).collect()
    assert [row.column_name for row in summary] == list(table)
    for row in summary:
        values = table[row.column_name]
        assert (row.total_records, row.null_count) == (len(values), values.count(None))
        assert row.approx_unique_values == pytest.approx(len(set(values)), rel=0.05)


def test_frequent_keys(inputs, sales):
    results = queries.approx_frequent_keys(inputs.spark, inputs.data_dir).collect()
    for column in estimates.KEY_COLUMNS:
        exact = Counter(row[column] for row in sales if row[column] is not None)
        total = exact.total()
        estimated = {
            row.key_value: row.approx_rows
            for row in results
            if row.column_name == column
        }
        assert {key for key, count in exact.items() if count >= 0.01 * total} <= set(
            estimated
        )
        for key, count in estimated.items():
            assert exact[key] >= 0.009 * total
            assert abs(count - exact[key]) <= 0.001 * total


def test_quartiles(inputs, sales):
    groups = defaultdict(list)
    for row in sales:
        for column in (name for name in MEASURES if row[name] is not None):
            groups["store", row["store_id"], column].append(row[column])
            groups["all", None, column].append(row[column])
    estimated = queries.approx_numeric_quartiles(
        inputs.spark, inputs.data_dir
    ).collect()
    assert Counter(row[:3] for row in estimated) == Counter(groups.keys())
    for row in estimated:
        values = sorted(groups[row[:3]])
        assert row.value_count == len(values)
        for name, fraction in QUARTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (fraction + 0.001) * len(values) + 1
            assert upper_rank >= (fraction - 0.001) * len(values) - 1


def test_quartiles_preserve_decimals_beyond_double_precision(spark):
    rows = [make_sale(price_per_unit=f"9000000000000000.0{cent}") for cent in (1, 2, 3)]
    quartiles = estimates.estimate_quartiles_by_store(
        stage_sales(raw_sales(spark, *rows))
    )
    medians = [
        row.p50 for row in quartiles.filter("column_name = 'price_per_unit'").collect()
    ]
    assert medians == [Decimal("9000000000000000.02")] * 2


def test_customer_reach(inputs, sales):
    visits = defaultdict(list)
    for row in sales:
        if row["transaction_date"] and row["customer_id"]:
            month = row["transaction_date"].replace(day=1)
            visits[row["store_id"], month].append(row["customer_id"])
    reach = queries.approx_customer_reach(inputs.spark, inputs.data_dir).collect()
    assert Counter(row[:2] for row in reach) == Counter(visits.keys())

    cumulative_customers = defaultdict(set)
    for row in sorted(reach, key=lambda row: row.transaction_month):
        customers = visits[row[:2]]
        cumulative_customers[row.store_id].update(customers)
        assert row.total_transactions == len(customers)
        exact = (len(set(customers)), len(cumulative_customers[row.store_id]))
        assert row[3:] == pytest.approx(exact, rel=0.05, abs=3)
