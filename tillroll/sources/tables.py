"""Parquet-backed tables with idempotent writes, so an interrupted job can be safely rerun."""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.settings import small_file_bytes
from tillroll.sources.filesystem import OwnedFolder, SharedPath
from tillroll.sources.scratch import get_compression_codec, enable_shuffle_cleanup

DATE_COLUMN = "transaction_date"

_LOAD_COLUMN = "load"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def get_distinct_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct dates in ``df``. Two-digit years limit them to a century, plus null."""
    return [row[DATE_COLUMN] for row in df.select(DATE_COLUMN).distinct().collect()]


def is_on_dates(dates: Collection[date | None]) -> Column:
    """Return a partition-pruning predicate for ``dates``, where None matches null dates."""
    date_literals = ", ".join(f"date'{day}'" for day in dates if day is not None)
    predicate = (
        F.expr(f"{DATE_COLUMN} is not null and {DATE_COLUMN} in ({date_literals})")
        if date_literals
        else F.lit(False)
    )
    return predicate | F.col(DATE_COLUMN).isNull() if None in dates else predicate


def is_in_small_file(table_df: DataFrame) -> Column:
    """Return a file-pruning predicate for rows read from files below the small-file threshold."""
    return table_df.metadataColumn("_metadata")["file_size"] < small_file_bytes(
        table_df.sparkSession
    )


def _list_partition_paths(
    folder: SharedPath, dates: Collection[date | None]
) -> list[str]:
    partition_names = {f"{DATE_COLUMN}={day or _NULL_PARTITION}" for day in dates}
    return [
        f"{folder}/{name}"
        for name in sorted(partition_names.intersection(folder.names()))
    ]


def rebalance_by_date(df: DataFrame, range_columns: Sequence[str]) -> DataFrame:
    """Repartition so low-volume dates produce few files and skewed dates span many tasks."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", DATE_COLUMN)
    return df.repartitionByRange(DATE_COLUMN, *range_columns)


class Table:
    """A single-writer Parquet table, optionally partitioned by date and clustered.

    Spark's overwrite deletes old files before all new ones are in place. Replacement rows are
    therefore staged once in ``<table>.journal`` and committed by renaming; if the commit is
    interrupted, the next writer completes it. The old files are kept in the journal's ``replaced``
    folder. An empty folder has no data to lose and is written directly.

    A change may have an id, which is recorded in the journal so that a restarted job can skip
    changes it has already applied.

    ``derived`` maps column names to expressions over other columns of the same row. These columns
    are stored like any other, but computed last to keep them out of the shuffle and sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        by_day: bool = False,
        cluster_by: Sequence[str] = (),
        derived: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.by_day = by_day
        self.cluster_by = list(cluster_by)
        self.derived = dict(derived or {})
        self._folder = SharedPath(spark, self.location)
        self._journal = SharedPath(spark, f"{self.location}.journal")
        self._success = self._folder / "_SUCCESS"
        self._pending = self._journal / "pending"
        self._first_change = self._journal / "first"
        self._schema = self._journal / "schema.json"

    def exists(self) -> bool:
        return self._success.exists() or self._pending.exists()

    def read(self) -> DataFrame:
        return self._read([self.location])

    def read_days(self, dates: Collection[date | None]) -> DataFrame:
        """Read the partitions for ``dates`` (None for null) without listing files in any others."""
        return self._read(_list_partition_paths(self._folder, dates))

    def claim(self) -> None:
        """Mark the folder as owned by this table. Raise if it already contains unmanaged files."""
        if self._first_change.exists():
            return
        if not self._folder.is_empty():
            raise FileExistsError(
                f"{self.location} holds files that this library did not write"
            )
        self._first_change.write_text("")

    def needs(self, change_id: str | None) -> bool:
        """Recover any interrupted commit, then return whether ``change_id`` is yet to be applied."""
        self.recover()
        if change_id is None or not self.exists():
            return True
        is_applied = (self._journal / f"applied/{change_id}").exists()
        return not is_applied and self._first_change.read_text() != change_id

    def replace(
        self, df: DataFrame, change_id: str | None = None, rebalance: bool = True
    ) -> "Table":
        """Overwrite the entire table, including its schema, with ``df``.

        Disable ``rebalance`` if ``df`` was last shuffled by date, to avoid another shuffle.
        """
        df = self.gathered(df) if rebalance else df
        return self._change(df, change_id, whole=True)

    def replace_days(
        self, df: DataFrame, change_id: str | None = None, rebalance: bool = True
    ) -> "Table":
        """Overwrite the date partitions present in ``df``, or the entire table if unpartitioned.

        As with ``replace``, ``df`` may be derived from this same table.
        """
        df = self.gathered(df) if rebalance else df
        return self._change(df, change_id, whole=not self.by_day)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by date for writing if the table is partitioned."""
        return rebalance_by_date(df, self.cluster_by) if self.by_day else df

    def recover(self) -> None:
        """Complete any pending commit by moving its staged files into the table."""
        if not self._pending.exists():
            return
        manifest = json.loads(self._pending.read_text())
        staged_data_dir = self._journal / f"saved-{manifest['stamp']}/rows"
        backup_dir = self._journal / f"replaced/{manifest['stamp']}"
        self._folder.move_entries(
            sorted(set(manifest["replaces"]) - set(backup_dir.names())), backup_dir
        )
        staged_data_dir.move_entries(staged_data_dir.names(), self._folder)
        self._schema.write_text(manifest["schema"])
        self._pending.move_to(self._journal / f"applied/{manifest['id']}")

    def _read(self, paths: list[str]) -> DataFrame:
        if self._pending.exists():
            raise RuntimeError(
                f"{self.location} is half written; rerun its job or call recover()"
            )
        if not self._success.exists():
            raise FileNotFoundError(f"no table has been written to {self.location}")
        # Spark cannot infer the schema when there are no files or only the null partition.
        schema = StructType.fromJson(json.loads(self._schema.read_text()))
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
        return df.select(*schema.names) if self.by_day else df

    def _change(self, df: DataFrame, change_id: str | None, whole: bool) -> "Table":
        self.claim()
        if not self.needs(change_id):
            return self
        change_id = change_id or uuid.uuid4().hex
        if not self.exists():
            self._first_change.write_text(change_id)
            whole = True
        if self._folder.is_empty():
            self._schema.write_text(df.schema.json())
            self._write(df, self._folder)
            return self

        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_dir = OwnedFolder(self.spark, f"{self._journal}/saved-{version}")
        self._write(df, staging_dir / "rows")
        staged_entries = set((staging_dir / "rows").names())
        replaced_entries = [
            name for name in self._folder.names() if whole or name in staged_entries
        ]
        manifest_path = staging_dir / "change.json"
        manifest = {
            "id": change_id,
            "stamp": version,
            "replaces": replaced_entries,
            "schema": df.schema.json(),
        }
        manifest_path.write_text(json.dumps(manifest))
        staging_dir.keep_after_exit()
        manifest_path.move_to(self._pending)
        self.recover()
        staging_dir.delete()
        return self

    def _clustered(self, df: DataFrame) -> DataFrame:
        sort_columns = (
            [DATE_COLUMN, *self.cluster_by] if self.by_day else self.cluster_by
        )
        sorted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        # The original values of these columns are unused, so Spark prunes them at the source.
        derived_columns = {
            name: expr for name, expr in self.derived.items() if name in df.columns
        }
        return sorted_df.withColumns(derived_columns) if derived_columns else sorted_df

    def _write(self, df: DataFrame, empty_folder: SharedPath) -> None:
        writer = self._clustered(df).write.options(**_WRITE_SUCCESS_FILE)
        if self.by_day:
            writer = writer.partitionBy(DATE_COLUMN).option(
                "compression", get_compression_codec(self.spark)
            )
        with enable_shuffle_cleanup(df.sparkSession):
            writer.parquet(str(empty_folder), mode="append")


class AppendLog:
    """An append-only Parquet dataset. Each load has its own subfolder, so replays are idempotent."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = SharedPath(spark, location)

    def exists(self) -> bool:
        return any(self.finished_loads())

    def finished_loads(self) -> Iterator[str]:
        """Return the ids of completed loads. A failed load leaves only an empty folder."""
        load_ids = self._folder.names()
        return (
            load_id
            for load_id in load_ids
            if (self._folder / f"{load_id}/_SUCCESS").exists()
        )

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Write ``df`` under ``load_id``, overwriting any previous attempt, and read it back."""
        location = f"{self._folder}/{load_id}"
        df.write.options(**_WRITE_SUCCESS_FILE).parquet(location, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(location)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all loads, merging their schemas if ``schema`` is not given."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.parquet(f"{self._folder}/*")


class DatePartitionedLog:
    """Like ``AppendLog``, but partitioned by date and then by load."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = SharedPath(spark, location)

    def exists(self) -> bool:
        return self._folder.exists()

    def append(
        self, df: DataFrame, load_id: str, range_columns: Sequence[str] | None = None
    ) -> None:
        """Write ``df`` under ``load_id``, overwriting any previous attempt.

        Skewed dates may be split by ``range_columns``. Omit it if ``df`` was last shuffled by date,
        to avoid another shuffle.
        """
        df = df if range_columns is None else rebalance_by_date(df, range_columns)
        load_df = df.withColumn(_LOAD_COLUMN, F.lit(load_id))
        writer = load_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            DATE_COLUMN, _LOAD_COLUMN
        )
        with enable_shuffle_cleanup(df.sparkSession):
            writer.parquet(str(self._folder), mode="overwrite")

    def read(self, schema: StructType) -> DataFrame:
        return self._read([str(self._folder)], schema).select(*schema.names)

    def read_days(
        self,
        dates: Collection[date | None],
        schema: StructType,
        only: str | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Read the partitions for ``dates`` without listing files in any others.

        ``only`` restricts the result to one load id, and ``without`` excludes one.
        """
        df = self._read(_list_partition_paths(self._folder, dates), schema)
        if only is not None:
            df = df.filter(F.col(_LOAD_COLUMN) == only)
        if without is not None:
            df = df.filter(F.col(_LOAD_COLUMN) != without)
        return df.select(*schema.names)

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema]).add(_LOAD_COLUMN, "string")
        )
        # The base path does not exist until the first load is written.
        reader = reader.option("basePath", str(self._folder)) if paths else reader
        return reader.parquet(*paths)
