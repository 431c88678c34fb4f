"""Landing tables that store CSV exports as delivered, for the staging layer to read."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import FRACTIONAL, WHOLE, infer_field_type
from tillroll.sources.csv_files import (
    FILE_VERSION_COLUMNS,
    CsvExport,
    list_files,
    with_line_numbers,
    read_lines,
    stream_lines,
)
from tillroll.sources.filesystem import SharedPath
from tillroll.sources.raw import PRODUCT_COLUMNS, SALES_COLUMNS, STORE_COLUMNS
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import AppendLog, Table
from tillroll.streaming.runner import run_stream

_MAX_DECIMAL_DIGITS = 38


class UnknownDatasetError(ValueError):
    """The dataset name does not match any landing table."""


class MalformedExportError(ValueError):
    """An export has lines with more or fewer fields than their header."""


@dataclass(frozen=True)
class Dataset:
    """An export type: its landing table, the columns staging expects, and which are numeric."""

    table: str
    columns: list[str]
    counts: tuple[str, ...] = ()
    prices: tuple[str, ...] = ()

    def may_be_numeric(self, column: str) -> bool:
        """Return whether the column is eligible for numeric type inference.

        Ids, names and dates remain strings even if all digits, so ``007`` does not become ``7``.
        """
        if column in self.columns:
            return column in self.counts + self.prices
        return not f"_{column}".endswith("_id")


# Maps public dataset names to their landing table definitions.
DATASETS = {
    "Sales_Data": Dataset(
        "sales", SALES_COLUMNS, ("quantity_sold",), ("price_per_unit",)
    ),
    "Store_Data": Dataset("stores", STORE_COLUMNS),
    "Product_Data": Dataset("products", PRODUCT_COLUMNS, prices=("orig_price",)),
}


class LandingTable:
    """A dataset's latest full load, plus any subsequent appends."""

    def __init__(self, spark: SparkSession, warehouse: str, dataset_name: str):
        if dataset_name not in DATASETS:
            raise UnknownDatasetError(
                f"{dataset_name!r} is none of {', '.join(DATASETS)}"
            )
        self.spark = spark
        self.dataset = DATASETS[dataset_name]
        table_path = f"{warehouse}/{self.dataset.table}"
        self._loaded = Table(spark, table_path)
        # Appended rows are strings and can't share a schema with a typed load. Store them in a
        # subfolder of the table so that the next full load overwrites them too.
        self._appended = AppendLog(spark, f"{table_path}/_appended")
        self._checkpoints = f"{table_path}.checkpoints"

    def load(self, source: str) -> int:
        """Overwrite the table with an export, inferring column types, and return the row count.

        Empty lines are skipped and empty fields become null. The whole export is rejected if any
        line's field count differs from its header's.
        """
        with scratch_scope():
            export = CsvExport(read_lines(self.spark, source), self.dataset.columns)
            numeric_cols = [
                name for name in export.columns if self.dataset.may_be_numeric(name)
            ]
            row_count, malformed_count, example_file, *col_stats = (
                _collect_export_stats(export, numeric_cols)
            )
            if malformed_count:
                raise MalformedExportError(
                    f"nothing was loaded: {malformed_count} ragged lines, one in {example_file}"
                )
            types = {
                name: self._stored_type(name, stats)
                for name, stats in zip(numeric_cols, col_stats)
            }
            typed_cols = [
                export.filled_field(name).cast(types.get(name, "string")).alias(name)
                for name in export.columns
            ]
            self._loaded.replace(
                export.filled_records().select(*typed_cols, *export.other_fields())
            )
        return row_count

    def seed(self, source: str) -> None:
        """Overwrite the table with manually maintained seed data.

        Mismatched field counts are allowed, and blank fields become null.
        """
        with scratch_scope():
            export = CsvExport(read_lines(self.spark, source), self.dataset.columns)
            columns = [
                F.when(F.trim(export.field(name)) != "", export.field(name)).alias(name)
                for name in export.columns
            ]
            self._loaded.replace(
                export.filled_records().select(*columns, *export.other_fields())
            )

    def append(self, source: str, files_per_batch: int | None = None) -> int:
        """Append new or modified files under ``source`` and return the number of rows added.

        Data lines become rows of strings, and empty lines become rows of nulls. Each file version
        is ingested exactly once, even across interruptions and reruns. The file stream only detects
        new paths, so modified files are found by comparing their size and modification time with
        those of the versions already ingested.
        """
        self._loaded.claim()
        self._loaded.recover()
        source_key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()
        checkpoint = SharedPath(self.spark, f"{self._checkpoints}/{source_key}")
        ingested_files = AppendLog(self.spark, f"{checkpoint}.files")
        row_counts = []

        def ingest(lines: DataFrame, load_id: str) -> None:
            export = CsvExport(lines, self.dataset.columns)
            columns = [export.field(name).alias(name) for name in export.columns]
            df = export.records.select(*columns, *export.other_fields())
            row_counts.append(self._appended.append(df, load_id).count())
            ingested_files.append(export.files, load_id)

        # List files before the stream starts, so any that arrive in between are left to the stream.
        source_files = list_files(self.spark, source) if checkpoint.exists() else None
        stream = stream_lines(self.spark, source, files_per_batch)
        run_stream(
            stream,
            str(checkpoint),
            lambda batch, load_id: ingest(with_line_numbers(batch), load_id),
        )
        if source_files is not None and (
            modified_ids := _find_new_files(source_files, ingested_files)
        ):
            # An interrupted load is retried with the same id until its files are recorded.
            prefix = f"{source_key}-rewritten-"
            load_count = sum(
                load.startswith(prefix) for load in ingested_files.finished_loads()
            )
            with scratch_scope():
                ingest(
                    read_lines(self.spark, source, only=modified_ids),
                    f"{prefix}{load_count}",
                )
        return sum(row_counts)

    def load_rows(self, df: DataFrame) -> None:
        """Overwrite the table with raw rows from a DataFrame instead of files."""
        self._loaded.replace(df.select(*self.dataset.columns))

    def append_rows(self, df: DataFrame, load_id: str) -> None:
        """Append raw rows from a DataFrame. Idempotent for a given ``load_id``."""
        self._loaded.claim()
        self._loaded.recover()
        self._appended.append(
            _cast_to_strings(df.select(*self.dataset.columns)), load_id
        )

    def read(self) -> DataFrame:
        """Read all ingested columns with their inferred types, or as strings after an append."""
        if not self._appended.exists():
            return self._full_load()
        appended = self._appended.read()
        return _cast_to_strings(self._full_load()).unionByName(
            appended, allowMissingColumns=True
        )

    def raw(self) -> DataFrame:
        """Read the columns that staging expects, as strings."""
        loaded = _cast_to_strings(self._full_load().select(*self.dataset.columns))
        if not self._appended.exists():
            return loaded
        return loaded.unionByName(self._appended.read(loaded.schema))

    def _full_load(self) -> DataFrame:
        if self._loaded.exists():
            return self._loaded.read()
        null_cols = [
            F.lit(None).cast("string").alias(name) for name in self.dataset.columns
        ]
        return self.spark.range(0).select(*null_cols)

    def _stored_type(self, column: str, stats: Row) -> str:
        """Return the narrowest type that gives staging the same values as the original strings."""
        if stats.kind == WHOLE:
            return "bigint"
        # Casting counts to decimal would make a valid "2" indistinguishable from an invalid "2.0".
        if stats.kind == FRACTIONAL and column not in self.dataset.counts:
            if stats.length + stats.scale <= _MAX_DECIMAL_DIGITS:
                return f"decimal({stats.length + stats.scale},{stats.scale})"
        return "string"


def _find_new_files(files: DataFrame, ingested_files: AppendLog) -> list[str]:
    """Return the ids of files whose current version has not been ingested.

    Collecting is safe because Spark already holds the file listing in driver memory.
    """
    if ingested_files.exists():
        files = files.join(
            ingested_files.read(files.schema), FILE_VERSION_COLUMNS, "anti"
        )
    return [file.file_id for file in files.collect()]


def _collect_export_stats(export: CsvExport, columns: list[str]) -> Row:
    """Profile an export in a single pass.

    Return the row count, the malformed row count, an example malformed file, and type inference
    statistics for each column.
    """
    is_malformed = F.col("field_count") != F.col("header_fields")
    col_stats = []
    for field in map(export.field, columns):
        integer_length = F.length(F.substring_index(field, ".", 1))
        col_stats.append(
            F.struct(
                F.max(infer_field_type(field)).alias("kind"),
                F.max(integer_length).alias("length"),
                F.greatest(F.max(F.length(field) - integer_length - 1), F.lit(0)).alias(
                    "scale"
                ),
            )
        )
    row_stats = [
        F.count("*"),
        F.count_if(is_malformed),
        F.min(F.when(is_malformed, F.col("file_id"))),
    ]
    return export.filled_records().agg(*row_stats, *col_stats).first()


def _cast_to_strings(df: DataFrame) -> DataFrame:
    # Header names may contain dots and backticks, so reference columns by position instead of name.
    positional_df = df.toDF(
        *[f"column_{position}" for position in range(len(df.columns))]
    )
    non_map_cols = [
        name for name, dtype in positional_df.dtypes if not dtype.startswith("map<")
    ]
    string_df = positional_df.withColumns(
        {name: F.col(name).cast("string") for name in non_map_cols}
    )
    return string_df.toDF(*df.columns)
