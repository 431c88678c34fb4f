"""Range-partitioned ranks, running totals and quantiles match those computed over whole groups."""

from bisect import bisect_right
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import assert_same_rows, largest_partition_share, get_physical_plan
from tillroll.operators import ordering
from tillroll.operators.ordering import GroupOrder
from tillroll.operators.quantiles import exact_quantiles, interpolated_quantile
from tillroll.operators.ranges import Ranges
from tillroll.settings import ROWS_PER_TASK
from tillroll.sources.scratch import materialize

VALUE_EXPRESSIONS = {
    "distinct": "hash(id) / 100",
    "tied": "case when id % 7 = 0 then null when id % 3 = 0 then 5 else hash(id) % 9 end",
    "all null": "null",
    "beyond doubles": "10000000000000000000000 + (hash(id) % 5) * 0.01",
}


def make_skewed_df(
    spark: SparkSession, value_expr: str, num_rows: int = 900
) -> DataFrame:
    return materialize(
        spark.range(num_rows).selectExpr(
            "id",
            "case when id % 10 < 7 then null when id = 9 then 'lone' else 'g' || id % 10 end team",
            f"cast({value_expr} as decimal(38,2)) amount",
            "nullif(substr('aé😀ｚ', id % 5 + 1, 1), '') name",
        )
    )


@pytest.mark.parametrize("value", VALUE_EXPRESSIONS.values(), ids=VALUE_EXPRESSIONS)
def test_ranks_and_totals_match_window_functions(any_session, strained, value):
    df = make_skewed_df(any_session, value)
    order = GroupOrder(df, ["team"], "amount", ["name", "id"], descending=True)
    assert order.is_sliced == (any_session is strained)
    ranked = order.with_rank(df, "rank", "percentile")
    actual = order.with_running_totals(ranked, {"ids": F.col("id")})

    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(
        F.desc_nulls_last("amount"), F.asc_nulls_last("name"), "id"
    )
    expected = df.select(
        "*",
        F.row_number().over(ordered_window),
        F.percent_rank().over(team_window.orderBy(F.asc_nulls_last("amount"))),
        F.sum("id").over(ordered_window),
        F.sum("id").over(team_window),
    )
    assert_same_rows(actual.collect(), expected.collect(), actual.columns)


@pytest.mark.parametrize(
    "value", [VALUE_EXPRESSIONS["distinct"], "5"], ids=["distinct", "all equal"]
)
def test_skewed_group_is_split_across_partitions(spark, value):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "100")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(session, value, 20_000)
    order = GroupOrder(df, ["team"], "amount", ["id"], descending=True)
    assert largest_partition_share(order.with_rank(df, "rank", "percentile")) < 0.15


def test_long_keys_reduce_boundary_count_without_changing_ranks(strained, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_SAMPLE_BYTES", 300_000)
    ranges_spy = Mock(side_effect=Ranges)
    monkeypatch.setattr(ordering, "Ranges", ranges_spy)
    df = materialize(
        strained.range(2000).selectExpr("1 amount", "lpad(id, 5000, '0') name")
    )
    order = GroupOrder(df, [], "amount", ["name"], descending=True)
    assert 0 < sum(map(len, ranges_spy.call_args.args[1])) < 100_000
    assert (
        order.with_rank(df, "rank", "percentile")
        .filter("rank <> int(name) + 1")
        .isEmpty()
    )


@pytest.mark.parametrize("count", [1, 127, 128, 129, 128**2, 20_000])
def test_range_assignment_matches_bisect_for_any_boundary_count(spark, count):
    boundaries = [3 * (i // 2) for i in range(count)]
    ranges = Ranges(spark, list(map(str, boundaries)), LongType())
    actual = ranges.with_number(spark.range(-2, 2 * count + 2), F.col("id"), "number")
    assert dict(actual.collect()) == {
        key: bisect_right(boundaries, key) for key in range(-2, 2 * count + 2)
    }
    assert len(get_physical_plan(actual)) < 50_000


def test_quantiles_match_numpy_on_expanded_histogram(any_session):
    histogram = materialize(
        any_session.range(200).selectExpr(
            "if(id < 190, 'big', 'small') team",
            "nullif(cast(hash(id) as double), hash(0L)) amount",
            "if(id = 3, 500, id % 4 + 1) row_count",
        )
    )
    probabilities = {"low": 0.07, "middle": 0.5, "top": 1.0}
    exact = exact_quantiles(histogram, ["team"], "amount", probabilities)
    actual = exact.join(
        interpolated_quantile(histogram, ["team"], "amount", 0.99), "team"
    ).collect()

    assert len(actual) == 2
    entries = histogram.dropna().collect()
    for row in actual:
        values = [
            e.amount for e in entries if e.team == row.team for _ in range(e.row_count)
        ]
        for name, probability in probabilities.items():
            assert row[name] == np.quantile(values, probability, method="inverted_cdf")
        assert row.quantile == pytest.approx(np.quantile(values, 0.99))
