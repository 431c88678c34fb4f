"""Sampling is unbiased, deterministic, and returns a subset of the input rows."""

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import bag, get_physical_plan, raw_sales, make_sale
from tillroll.operators.sampling import sample_rows, sample_stored_rows
from tillroll.profiling.queries import sales_sample
from tillroll.sources.raw import read_raw
from tillroll.sources.scratch import materialize


def test_sample_preserves_column_distributions(spark, small_dir):
    population = read_raw(spark, small_dir, "raw_sales").collect()
    sample = sales_sample(spark, small_dir).collect()
    assert Counter(sample) <= Counter(population)
    for population_values, sample_values in zip(zip(*population), zip(*sample)):
        sample_counts = Counter(sample_values)
        for value, count in Counter(population_values).items():
            assert abs(sample_counts[value] - 0.6 * count) <= 1 + 3.5 * math.sqrt(count)


@pytest.mark.parametrize("sample", [sample_rows, sample_stored_rows])
def test_duplicate_rows_are_sampled_independently(any_session, sample):
    duplicates = materialize(raw_sales(any_session, *[make_sale(None)] * 2_000))
    assert sample(duplicates, 0.25).count() == pytest.approx(500, abs=80)


def test_stored_table_sample_is_independent_of_file_splits_and_avoids_shuffle(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"value": list(range(50)) * 40}), tmp_path / "t.parquet", 100
    )
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    unsplit, split = [
        sample_stored_rows(read_raw(s, str(tmp_path), "t"))
        for s in (spark, split_session)
    ]
    assert bag(unsplit) == bag(split)
    assert "Exchange" not in get_physical_plan(split)


def test_sample_depends_on_seed_but_not_partitioning(spark, strained, awkward_dir):
    df = read_raw(spark, awkward_dir, "raw_sales")
    repartitioned = read_raw(strained, awkward_dir, "raw_sales").repartition(7)
    assert bag(sample_rows(df)) == bag(sample_rows(repartitioned))
    assert bag(sample_rows(df)) != bag(sample_rows(df, seed=1))
    assert bag(sample_rows(repartitioned, 1)) == bag(df)


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, math.nan])
@pytest.mark.parametrize("sample", [sample_rows, sample_stored_rows])
def test_rejects_out_of_range_fraction(spark, sample, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample(spark.range(1), fraction)
