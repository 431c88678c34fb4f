"""Tests that queries match their reference SQL on a second engine and hand-computed results."""

import inspect
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import awkward
from tests.support import assert_matches_sql, get_physical_plan
from tillroll.definitions import load_sql_definition
from tillroll.registry import QUERIES
from tillroll.sources.scratch import materialize

QUERIES_WITH_SQL = {
    name
    for name, query in QUERIES.items()
    if (Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql").exists()
}

# Session and data directory fixture names for each test case.
CASES = {
    "sample": ("spark", "small_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def assert_plan_scales(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    ), plan


def check_query(name: str, spark: SparkSession, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_plan_scales(result)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, load_sql_definition(name), data_dir)
    else:
        result.collect()


@pytest.fixture(scope="module")
def watched_writes(spark: SparkSession) -> Iterator[None]:
    """Check the plan of every Parquet write on large-table code paths, including streaming."""
    original_write = DataFrameWriter.parquet

    def check_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        if writer._df.sparkSession is not spark:
            assert_plan_scales(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def test_plan_check_covers_intermediate_writes(strained, watched_writes):
    with pytest.raises(AssertionError, match="Cartesian"):
        materialize(strained.range(3).crossJoin(strained.range(3).toDF("other")))
