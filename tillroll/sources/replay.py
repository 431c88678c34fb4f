"""Replay archived input through the file-based jobs, for backfills and rebuilds.

The archive stores CSV exports as a table of lines, and sales as raw tables. Replaying writes those
rows back to files unchanged, so loaders and streams ingest them just like the original input.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.settings import rows_per_task, estimate_task_count
from tillroll.sources.filesystem import OwnedFolder, SharedPath
from tillroll.sources.scratch import materialize, create_scratch_folder
from tillroll.streaming.runner import read_parquet_stream


def unpack_exports(feed_lines: DataFrame, request_ids: Collection[int]) -> str:
    """Write the archived files for ``request_ids`` to a new folder and return its path.

    Files too large for one task are split into parts, each with a copy of the header.
    """
    spark = feed_lines.sparkSession
    exports_root = f"{create_scratch_folder(spark, 'exports')}/exports"
    files = feed_lines.groupBy("file_id").agg(
        F.min_by("request_id", "line_no").alias("request_id"),
        F.min("line_no").alias("header_no"),
        F.ceil(F.count("*") / rows_per_task(spark)).alias("parts"),
        F.count("*").alias("lines"),
    )
    requested_files = materialize(
        files.filter(F.col("request_id").isin(list(request_ids)))
    )
    task_count = estimate_task_count(
        spark, requested_files.agg(F.sum("lines")).first()[0] or 0
    )
    part_ids = F.when(
        F.col("line_no") == F.col("header_no"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("line_no"), "parts")))
    partition_cols = ["request_id", "file"]
    (
        lookup_join(feed_lines.drop("request_id"), requested_files, "file_id", "inner")
        .withColumn("part", F.explode(part_ids))
        .withColumn("file", F.concat_ws("-", "file_id", "part"))
        .repartition(task_count, *partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(exports_root, lineSep="\r\n")
    )
    for request_id in request_ids:
        SharedPath(spark, get_export_folder(exports_root, request_id)).make_folder()
    return exports_root


def get_export_folder(exports_root: str, request_id: int) -> str:
    """Return the folder where ``unpack_exports`` wrote a request's files."""
    return f"{exports_root}/request_id={request_id}"


def move_export_to_inbox(export_path: str, inbox: OwnedFolder, stem: str) -> None:
    """Move an unpacked export's files, in order, to ``<stem>_1.csv``, ``<stem>_2.csv`` and so on.

    Additional parts of a split file include the part number, as in ``<stem>_1.1.csv``.
    """
    folder = SharedPath(inbox.spark, export_path)
    parts = [name.removeprefix("file=").rpartition("-") for name in folder.names()]
    file_ids = sorted({file_id for file_id, _, _ in parts}, key=int)
    file_numbers = {file_id: number for number, file_id in enumerate(file_ids, start=1)}
    for file_id, _, part in parts:
        part_folder = folder / f"file={file_id}-{part}"
        (file_name,) = part_folder.names()
        suffix = "csv" if part == "0" else f"{part}.csv"
        inbox.receive(
            part_folder / file_name, f"{stem}_{file_numbers[file_id]}.{suffix}"
        )


def replay_in_batches(
    df: DataFrame, schema: str, batch_count: int = 2
) -> Iterator[DataFrame]:
    """Write ``df`` to a new inbox in batches, yielding a stream over the inbox after each one.

    Running a streaming job on every yield stops and resumes it between batches. Rows are assigned
    to batches by hash, so dates and deliveries arrive out of order and split across batches.
    """
    spark = df.sparkSession
    inbox = create_scratch_folder(spark, "inbox")
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(batch_count))
    for batch_index in range(batch_count):
        df.filter(hash_bucket == batch_index).write.parquet(
            f"{inbox}/wave-{batch_index}"
        )
        yield read_parquet_stream(spark, inbox, schema)
