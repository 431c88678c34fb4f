"""Deterministic sampling that is reproducible across runs, clusters and retries.

``DataFrame.sample`` returns different rows when the input partitioning changes, and hashing only the
column values would select either all duplicates of a row or none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.settings import rows_per_task

DEFAULT_FRACTION = 0.6
DEFAULT_SEED = 42


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def sample_stored_rows(
    parquet_df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row of a Parquet table with probability ``fraction``, in one pass with no shuffle.

    Duplicate rows are distinguished by file name and row index.
    """
    _validate_fraction(fraction)
    random_value = uniform(
        seed, *parquet_df.columns, "_metadata.file_name", "_metadata.row_index"
    )
    return parquet_df.filter(random_value < fraction)


def sample_rows(
    rows: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row of any DataFrame with probability ``fraction``, regardless of row order.

    Duplicates are counted, numbered and sampled independently, with heavily duplicated rows spread
    across tasks. This requires a shuffle, so prefer ``sample_stored_rows`` for a stored table.
    """
    _validate_fraction(fraction)
    chunk_size = rows_per_task(rows.sparkSession)
    copy_count = F.col("_copies")
    chunk_start = F.col("_first")
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    non_skewed_df = counts_df.filter(copy_count <= chunk_size).withColumn(
        "_first", F.lit(1)
    )
    skewed_df = (
        counts_df.filter(copy_count > chunk_size)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), copy_count, F.lit(chunk_size)))
        )
        .repartition("_first", *rows.columns)
    )
    copy_indexes = F.sequence(
        chunk_start, F.least(chunk_start + (chunk_size - 1), copy_count)
    )
    indexed_df = non_skewed_df.unionByName(skewed_df).withColumn(
        "_copy", F.explode(copy_indexes)
    )
    return indexed_df.filter(uniform(seed, *rows.columns, "_copy") < fraction).select(
        *rows.columns
    )


def _validate_fraction(fraction: float) -> None:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
