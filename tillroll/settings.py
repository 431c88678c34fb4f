"""Session settings for performance tuning. None of them affects results."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tillroll.rowsPerTask"
BROADCAST_LIMIT = "spark.tillroll.broadcastLimit"
SMALL_FILE_BYTES = "spark.tillroll.smallFileBytes"

# Cost of a wide row that one task sorts several times, relative to a row that is sorted once.
WIDE_ROW_LOAD = 4

_DEFAULT_ROWS_PER_TASK = 100_000
_DEFAULT_SMALL_FILE_SIZE = "256k"
_MAX_DEFAULT_BROADCAST = 128 * 1024**2
# A hash table is a few times larger than its input rows, and one stage may probe several tables.
_HEAP_PER_BROADCAST_BYTE = 64
# Per-task row and Parquet byte limits that keep a sort of the widest rows within a few hundred MB.
_ROWS_PER_SORT = 400_000
_BYTES_PER_SCAN_TASK = 32 * 1024**2
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

_override_lock = Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str] = {}


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key, group or file may be split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def small_file_bytes(spark: SparkSession) -> int:
    """Return the size below which a merge compacts a date partition's files with its new rows."""
    return _parse_bytes(spark.conf.get(SMALL_FILE_BYTES, _DEFAULT_SMALL_FILE_SIZE))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the tasks needed to sort or aggregate the rows in memory while using all cores."""
    parallelism = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(parallelism, ceil(row_count / _ROWS_PER_SORT))


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size so that each task can sort its input in memory."""
    size = min(
        _parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY)), _BYTES_PER_SCAN_TASK
    )
    return overridden(spark, _MAX_PARTITION_BYTES_KEY, str(size))


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting.

    When contexts overlap, the first to enter sets the value and the last to exit restores it.
    """
    override_key = (spark, key)
    with _override_lock:
        if not _active_override_counts[override_key]:
            _original_values[override_key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _active_override_counts[override_key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _active_override_counts[override_key] -= 1
            if not _active_override_counts[override_key]:
                del _active_override_counts[override_key]
                spark.conf.set(key, _original_values.pop(override_key))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in uncompressed bytes, or 0 if broadcasts are disabled.

    Spark's own threshold is meant for estimates from compressed files and is far too low for a
    measured size, so the default is a small fraction of the smallest heap.
    """
    if configured := spark.conf.get(BROADCAST_LIMIT, None):
        return _parse_bytes(configured)
    if _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")) <= 0:
        return 0
    roles = ["driver"] if is_local(spark) else ["driver", "executor"]
    heap = min(
        _parse_bytes(spark.conf.get(f"spark.{role}.memory", "1g"), "m")
        for role in roles
    )
    return min(heap // _HEAP_PER_BROADCAST_BYTE, _MAX_DEFAULT_BROADCAST)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _parse_bytes(size: str, default_unit: str = "b") -> int:
    number, unit = re.fullmatch(r"(-?\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
