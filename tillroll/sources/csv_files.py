"""Read folders of CSV files in which each file has its own header.

Files are read as text, so large files are split across tasks. A DataFrame of lines has ``file_id``,
``line_no`` and ``line_text`` columns; the line with a file's lowest ``line_no`` is its header.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import normalise_heading, split_fields
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.streaming.runner import create_file_stream_reader

# Columns that identify a specific version of a file.
FILE_VERSION_COLUMNS = ["file_id", "file_size", "modified_at"]
OTHER_FIELDS = "other_fields"

_UNNAMED = "unnamed"
# Limits on the header names that are collected to the driver and become columns in the query plan.
_MAX_EXTRA_COLUMNS = 64
_MAX_COLUMN_NAME_LENGTH = 128

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def read_lines(
    spark: SparkSession, path: str, only: Collection[str] | None = None
) -> DataFrame:
    """Read lines from a file or folder, optionally restricted to the file ids in ``only``."""
    # By default, input splits depend on the number of executors, which can change. Pin the minimum
    # partition count for the rest of the session so that line numbers are stable across scans.
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    lines = _with_file_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    return with_line_numbers(
        lines if only is None else lines.filter(F.col("file_id").isin(*only))
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new files in a folder. Pass each micro-batch to ``with_line_numbers``."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``FILE_VERSION_COLUMNS`` for each non-empty file under ``path`` at call time."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select(*_file_version_columns())


def _file_version_columns() -> list[Column]:
    fields = ["file_path", "file_size", "file_modification_time"]
    return [
        F.col(f"_metadata.{field}").alias(name)
        for field, name in zip(fields, FILE_VERSION_COLUMNS)
    ]


def _with_file_metadata(df: DataFrame) -> DataFrame:
    line = F.col("value")
    return df.select(
        *_file_version_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` column that sorts in file order.

    ``lines`` must come directly from a file scan with deterministic partitioning, such as a
    streaming micro-batch.
    """
    line_no = F.struct("block", F.monotonically_increasing_id().alias("serial"))
    return lines.select(*FILE_VERSION_COLUMNS, line_no.alias("line_no"), "line_text")


def extract_file_headers(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per file with ``header_no``, ``header_text`` and ``headings``.

    Any ``extra_cols`` are passed through from the header line.
    """
    first_line = F.min_by(
        F.struct("line_no", "line_text", *extra_cols), "line_no"
    ).alias("header")
    headings = F.transform(split_fields(F.col("header.line_text")), normalise_heading)
    return (
        lines.groupBy("file_id")
        .agg(first_line)
        .select(
            "file_id",
            F.col("header.line_no").alias("header_no"),
            F.col("header.line_text").alias("header_text"),
            headings.alias("headings"),
            *[f"header.{name}" for name in extra_cols],
        )
    )


class CsvExport:
    """Records from a set of CSV files, with fields aligned by normalised header name.

    ``columns`` lists the ``expected`` names, followed by the most common additional header names.
    Remaining fields, such as those from headerless files, go into the ``other_fields`` map.
    ``records`` has one row per data line, with ``file_id``, ``line_text``, ``field_count`` and
    ``header_fields``; use ``field`` to access its values. ``files`` holds the
    ``FILE_VERSION_COLUMNS`` of every file.
    """

    def __init__(self, lines: DataFrame, expected: list[str]):
        names = F.transform(
            "headings", lambda name: F.when(name == "", _UNNAMED).otherwise(name)
        )
        headers = materialize(
            extract_file_headers(lines, *FILE_VERSION_COLUMNS[1:]).withColumn(
                "headings", names
            )
        )
        self._repeats, self._has_others = _select_column_headers(headers, expected)
        self.columns = [*expected, *sorted(self._repeats.keys() - set(expected))]
        self.files = headers.select(*FILE_VERSION_COLUMNS)

        self._places = {
            name: f"places_{index}" for index, name in enumerate(self._repeats)
        }
        layouts = headers.select(
            "file_id",
            "header_no",
            F.size("headings").alias("header_fields"),
            *[
                _header_positions(name).alias(column)
                for name, column in self._places.items()
            ],
            *(["headings"] if self._has_others else []),
        )
        self.records = (
            lookup_join(lines, layouts, "file_id", "inner")
            .filter(F.col("line_no") > F.col("header_no"))
            .withColumn("fields", split_fields(F.col("line_text")))
            .withColumn("field_count", F.size("fields"))
        )

    def filled_records(self) -> DataFrame:
        """Return ``records`` with empty lines filtered out."""
        return self.records.filter(F.col("line_text") != "")

    def field(self, name: str) -> Column:
        """Return the named field, or null if it is missing from the header or the line.

        For duplicate header names, use the last matching field present in the line.
        """
        if name not in self._places:
            return F.lit(None).cast("string")
        positions = F.col(self._places[name])
        if self._repeats[name] > 1:
            positions = F.filter(
                positions, lambda position: position < F.col("field_count")
            )
        return F.get("fields", F.array_max(positions))

    def filled_field(self, name: str) -> Column:
        """Return ``field(name)`` with empty strings converted to null."""
        return F.nullif(self.field(name), F.lit(""))

    def other_fields(self) -> list[Column]:
        """Return a list with one map column of the fields not in ``columns``, keyed by header name.

        The list is empty if ``columns`` covers every header name.
        """
        if not self._has_others:
            return []

        def should_include(entry: Column, position: Column) -> Column:
            later_headings = F.slice(
                "headings", position + 2, F.col("field_count") - position - 1
            )
            heading = entry["headings"]
            return ~heading.isin(self.columns) & ~F.array_contains(
                later_headings, heading
            )

        pairs = F.arrays_zip("headings", "fields")
        entries = F.filter(
            F.slice(pairs, 1, F.least("header_fields", "field_count")), should_include
        )
        return [F.map_from_entries(entries).alias(OTHER_FIELDS)]


def _select_column_headers(
    headers: DataFrame, expected: list[str]
) -> tuple[dict[str, int], bool]:
    """Select the header names to expose as columns.

    Return each selected name's maximum occurrences in one header, and whether any were excluded.
    """
    heading = F.col("heading")
    occurrences = F.size("headings") - F.size(F.array_remove("headings", heading))
    is_valid_name = (F.length(heading) <= _MAX_COLUMN_NAME_LENGTH) & (
        heading != OTHER_FIELDS
    )
    limit = len(expected) + _MAX_EXTRA_COLUMNS
    candidates = (
        headers.groupBy("headings")
        .count()
        .withColumn("heading", F.explode(F.array_distinct("headings")))
        .groupBy(F.when(is_valid_name, heading).alias("heading"))
        .agg(F.max(occurrences).alias("repeats"), F.sum("count").alias("files"))
        .orderBy(heading.isin(expected).desc_nulls_last(), F.desc("files"), heading)
        .take(limit + 1)
    )
    columns = {
        row.heading: row.repeats
        for row in candidates[:limit]
        if row.heading is not None
    }
    return columns, len(candidates) > len(columns)


def _header_positions(name: str) -> Column:
    matches = F.transform(
        "headings", lambda heading, position: F.when(heading == name, position)
    )
    return F.array_compact(matches)
