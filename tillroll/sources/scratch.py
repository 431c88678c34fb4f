"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there rather than cached on executors, so they survive executor
loss. Each scratch folder is unique and is deleted on application exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.settings import is_local, overridden
from tillroll.sources.filesystem import OwnedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders_in_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder from ``spark.checkpoint.dir`` or the Spark context.

    If neither is set, local sessions use a temporary folder and other sessions raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder unique to this run and return its path."""
    folder = OwnedFolder(
        spark, f"{get_scratch_root(spark)}/tillroll-{label}-{uuid.uuid4().hex}"
    )
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs.

    Write out any results inside the block; DataFrames built in it can't be used afterwards.
    """
    folders: list[OwnedFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.delete()


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until garbage collection, and a job with many materialized steps needs
    disk space for all of them at once.
    """
    return overridden(spark, _SHUFFLE_CLEANUP_KEY, "true")


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large files: the session's setting, or zstd if unset."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, computing it once and truncating its lineage.

    The result belongs to ``spark`` if given, otherwise to the session of ``df``. Unlike
    ``checkpoint()``, the copy is columnar, so later reads benefit from column pruning.
    ``compact`` trades write time for better compression.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    df.write.parquet(
        path, compression=get_compression_codec(spark) if compact else None
    )
    return spark.read.schema(df.schema).parquet(path)
