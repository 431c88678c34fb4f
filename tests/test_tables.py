"""Tests for stored tables: file layout, upserts, and state after an interrupted write."""

from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import bag, list_data_files
from tillroll.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
    scratch_scope,
)
from tillroll.sources.tables import DATE_COLUMN, AppendLog, Table

KEY_COLUMNS = ["id", DATE_COLUMN]
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [
    ("b", MONDAY, 1),
    ("a", MONDAY, 1),
    ("a", TUESDAY, 1),
    ("a", None, 1),
    (None, MONDAY, 1),
]
UPSERT_ROWS = [("a", MONDAY, 2), ("a", MONDAY, 2), ("a", None, 2), (None, MONDAY, 2)]
MERGED_ROWS = [row for row in INITIAL_ROWS if row != ("a", MONDAY, 1)] + UPSERT_ROWS


def make_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, f"id string, {DATE_COLUMN} date, version long")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    empty_table = Table(spark, f"{tmp_path}/sales", by_day=True, cluster_by=["id"])
    return empty_table.replace(make_df(spark, INITIAL_ROWS))


def test_writes_one_sorted_file_per_partition_and_keeps_null_dates(spark, table):
    assert bag(table.read()) == bag(make_df(spark, INITIAL_ROWS))
    (monday_file,) = list_data_files(f"{table.location}/{DATE_COLUMN}={MONDAY}")
    assert pq.ParquetFile(monday_file).read()["id"].to_pylist() == [None, "a", "b"]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_partitioned_write_avoids_small_files(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    date_expr = F.date_add(F.lit(MONDAY), F.expr("int(id % 5)"))
    df = session.range(400, numPartitions=8).withColumn(DATE_COLUMN, date_expr)
    table = Table(session, f"{tmp_path}/sales", by_day=True).replace(df)
    assert len(list_data_files(table.location)) == 5


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    date_expr = F.when(F.col("id") % 100 == 0, TUESDAY).otherwise(MONDAY)
    df = session.range(50_000, numPartitions=8).withColumn(DATE_COLUMN, date_expr)
    table = Table(session, f"{tmp_path}/sales", by_day=True).replace(df)
    assert len(list_data_files(f"{table.location}/{DATE_COLUMN}={MONDAY}")) >= 4


def test_read_days_prunes_other_partitions(table):
    pruned = table.read_days([TUESDAY, None, date(2030, 1, 1)])
    assert len(pruned.inputFiles()) == 2
    assert set(bag(pruned)) == {("a", TUESDAY, 1), ("a", None, 1)}
    assert table.read_days([]).dtypes == table.read().dtypes
    assert table.read_days([]).count() == 0


def test_replace_drops_old_partitions_and_columns(spark, table):
    table.replace(make_df(spark, [("z", TUESDAY, 9)]).drop("version"))
    assert list(bag(table.read())) == [("z", TUESDAY)]
    assert table.replace(make_df(spark, [])).read().count() == 0


def test_failed_replace_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "version", F.raise_error("broken input").cast("long")
    )
    with pytest.raises(Exception, match="broken input"):
        table.replace(failing_df)
    assert bag(table.read()) == bag(make_df(spark, INITIAL_ROWS))


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    log = AppendLog(spark, f"{tmp_path}/log")
    for load_id in ("one", "two", "one"):
        log.append(spark.range(2), load_id)
    assert log.read().count() == 4


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        folder = create_scratch_folder(spark, "test")
        assert folder.startswith(get_scratch_root(spark))
        assert Path(folder.removeprefix("file:")).exists()
    assert not Path(folder.removeprefix("file:")).exists()
    assert outer_scope_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
