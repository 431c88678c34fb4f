"""Tests product alias groups against an all-pairs comparison of catalogue rows."""

import random
from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Row

from tests.support import assert_same_rows
from tillroll.audits.queries import product_alias_groups
from tillroll.models.inputs import InputTables
from tillroll.operators.components import connected_components


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def is_alias_pair(left: Row, right: Row) -> bool:
    ids = {row.product_id.encode().upper().replace(b"O", b"0") for row in (left, right)}
    names = {
        (row.supplier_id, (row.product_name or "").encode().upper().rstrip(b"_"))
        for row in (left, right)
    }
    return len(ids) == 1 or (len(names) == 1 and all(names.pop()))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_alias_groups_and_sales_totals_match_brute_force(spark, request, tables):
    inputs = InputTables(spark, request.getfixturevalue(tables))
    products = inputs.products().filter("product_id <> ''").collect()
    pairs = [*zip(products, products), *combinations(products, 2)]
    sales = inputs.sales().collect()
    expected = []
    for group in find_connected_components(
        (a.product_id, b.product_id) for a, b in pairs if is_alias_pair(a, b)
    ):
        amounts = [row.total_amount or 0 for row in sales if row.product_id in group]
        totals = (min(group), len(group), len(amounts), sum(amounts, Decimal("0.00")))
        expected += [(product_id, *totals) for product_id in group]
    assert_same_rows(product_alias_groups(spark, inputs.data_dir).collect(), expected)


def test_long_chain_and_star_components_spanning_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(150)] + [
        ("a", "b"),
        ("b", "a"),
        ("c", "c"),
    ]
    random.Random(1).shuffle(edges)
    members = defaultdict(set)
    for row in connected_components(
        session.createDataFrame(edges, "a string, b string")
    ).collect():
        members[row.component].add(row.node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)
