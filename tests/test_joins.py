"""Tests that lookup joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import bag, largest_partition_share, get_physical_plan
from tillroll.operators.joins import fits_broadcast, join_on_keys, lookup_join
from tillroll.settings import BROADCAST_LIMIT, ROWS_PER_TASK, broadcast_limit


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(any_session, how, nulls_match):
    key = F.expr("case id % 3 when 0 then 0 when 1 then null else id end").alias("key")
    df = any_session.range(300, numPartitions=5).select("id", key)
    lookup = any_session.sql(
        "VALUES (0, 'a'), (0, 'b'), (2, 'c'), (null, 'd') AS t(key, label)"
    )
    expected = join_on_keys(df, lookup, ["key"], how, nulls_match)
    assert bag(lookup_join(df, lookup, "key", how, nulls_match)) == bag(expected)


@pytest.mark.parametrize("layout", ["scattered copies", "gathered by key"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_partitions(spark, hot_key, layout):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    df = session.range(24_000, numPartitions=24).select(
        key, "id", F.create_map("id", "id")
    )
    df = df.select("key") if layout == "scattered copies" else df.repartition("key")
    joined = lookup_join(df, session.range(24_000).toDF("key"), "key")
    assert largest_partition_share(joined) < 0.12


def test_lookup_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT, "10k")
    df = session.range(10)
    narrow, wide = [
        df.withColumn("name", F.lit("x" * length)) for length in (10, 2_000)
    ]
    assert fits_broadcast(narrow) and not fits_broadcast(wide)
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(df, narrow, "id"))
    assert "Broadcast" not in get_physical_plan(lookup_join(df, wide, "id"))


def test_broadcast_limit_is_bounded_and_can_be_disabled(spark, strained):
    assert 0 < broadcast_limit(spark) <= 128 * 1024**2
    assert broadcast_limit(strained) == 0
