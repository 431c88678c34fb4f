"""Test that threshold-based filtering selects the same rows as a full sort."""

import pytest

from tests.support import bag
from tillroll.llm.bounds import count_cutoff, hash_sample
from tillroll.operators.sampling import uniform


@pytest.mark.parametrize("size", [0, 10, 20_000])
def test_hash_sample_matches_order_by_hash_with_limit(spark, size):
    df = spark.range(size, numPartitions=5)
    assert bag(hash_sample(df, 50, 7, "id")) == bag(
        df.orderBy(uniform(7, "id")).limit(50)
    )


def test_count_cutoff_excludes_ties_that_exceed_limit(spark):
    counts_df = spark.createDataFrame([(9,), (4,), (4,), (1,)], "times long")
    assert [count_cutoff(counts_df, "times", limit) for limit in range(5)] == [
        9,
        4,
        4,
        1,
        0,
    ]
