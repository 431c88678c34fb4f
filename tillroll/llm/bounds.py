"""Downsample a table of any size to a bounded number of rows for model training.

A plain ``orderBy(...).limit(n)`` sends ``n`` rows from every partition to a single node, so its
cost grows with the table. Instead, a threshold is computed first to filter rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sampling import uniform

# Oversample by this margin so that getting fewer rows than requested is extremely unlikely.
_SURPLUS_FACTOR, _SURPLUS_ROWS = 1.5, 200


def hash_sample(df: DataFrame, limit: int, seed: int, *key: Column | str) -> DataFrame:
    """Return the ``limit`` rows with the lowest seeded hash of ``key``. Scans ``df`` twice."""
    hash_value = uniform(seed, *key)
    fraction = (limit * _SURPLUS_FACTOR + _SURPLUS_ROWS) / max(df.count(), 1)
    return df.filter(hash_value < fraction).orderBy(hash_value, *key).limit(limit)


def count_cutoff(materialized_df: DataFrame, count_col: str, limit: int) -> int:
    """Return the lowest threshold exceeded by at most ``limit`` rows. Counts must be positive."""
    # There are few distinct counts: at most the square root of twice their sum.
    histogram = materialized_df.groupBy(F.col(count_col).alias("level")).agg(
        F.count("*").alias("rows")
    )
    cumulative = histogram.withColumn(
        "rows", F.sum("rows").over(Window.orderBy(F.desc("level")))
    )
    return cumulative.filter(F.col("rows") > limit).agg(F.max("level")).first()[0] or 0
