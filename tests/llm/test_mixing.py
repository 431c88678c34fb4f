"""Test that targets follow the weights up to each source's cap and sampling approximates them."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import colliding_columns_preserved, make_docs, make_edge_case_docs
from tests.support import bag, largest_partition_share, get_physical_plan
from tillroll.llm import mixing
from tillroll.llm.queries import systematic_mix


def make_weights(spark, *pairs: tuple):
    return spark.createDataFrame(list(pairs), "source string, weight double")


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = [("tiny", 10), ("small", 100), ("large", 790), (None, 100), ("blank", 0)]
    weights = make_weights(
        spark, ("tiny", 3.0), ("small", 2.0), ("large", 1.0), ("blank", 3.0)
    )
    sizes_df = spark.createDataFrame(sizes, "source string, source_size long")
    targets = mixing.compute_source_targets(sizes_df, weights, 1.0, 3).select(
        "source", "target"
    )
    assert dict(targets.collect()) == {
        "tiny": 30,
        "small": 300,
        "large": 670,
        None: 0,
        "blank": 0,
    }
    capped_targets = mixing.compute_source_targets(sizes_df, weights, 9.0, 3)
    assert capped_targets.agg(F.sum("target")).first()[0] == 2700


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = make_docs(
        spark, [(1, "a", None, source) for source in (None, "b", "😀", "B", "～", "b")]
    )
    weights = dict(mixing.assign_round_robin_weights(docs, [1, 2, 3]).collect())
    assert weights == {"B": 1, "b": 2, "～": 3, "😀": 1, None: 2}


def test_skewed_source_is_split_across_partitions_without_changing_sample(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 5000, "hot").otherwise("cold").alias("source"),
        F.lit("two words").alias("text"),
    )
    weights = make_weights(spark, ("hot", 7.0), ("cold", 5.0))
    plan = mixing.plan_mix(docs, weights)
    assert "Python" not in get_physical_plan(plan)
    counts = bag(plan, "source", "copies")
    assert counts == {
        ("hot", 0): 1500,
        ("hot", 1): 3500,
        ("cold", 2): 500,
        ("cold", 3): 500,
    }

    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    no_aqe_session.conf.set("spark.sql.shuffle.partitions", "12")
    repartitioned_plan = mixing.plan_mix(
        no_aqe_session.createDataFrame(docs.toArrow()).repartition(5),
        no_aqe_session.createDataFrame(weights.toArrow()),
    )
    assert bag(repartitioned_plan) == bag(plan)
    assert largest_partition_share(repartitioned_plan) < 0.3


def test_edge_case_rows(strained):
    docs = make_edge_case_docs(strained)
    weights = make_weights(
        strained, ("web", 1.0), ("books", 1.0), ("news", 1.0), (None, 1.0)
    )
    mixed_df = mixing.mix(docs, weights, share=3.0)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and colliding_columns_preserved(rows)
    assert Counter(row.doc_id for row in rows) == {4: 3, 5: 6, 6: 6, None: 6, 7: 3}


def test_empty_table(spark):
    empty_df = make_docs(spark, [])
    assert (
        mixing.mix(empty_df, mixing.assign_round_robin_weights(empty_df, [1])).collect()
        == []
    )


def test_sample_tables(spark, medium_dir):
    sources = defaultdict(list)
    for row in systematic_mix(spark, medium_dir).collect():
        sources[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in sources) == pytest.approx(
        sum(s for _, s, _ in sources)
    )
    for (_, size, target), rows in sources.items():
        assert sum(row["size"] for row in rows) == size
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row["size"] for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(target / size),
            math.ceil(target / size),
        }
