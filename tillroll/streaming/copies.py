"""Deduplication across micro-batches, no matter how late a duplicate arrives.

Without a watermark, Spark's state store would retain every row indefinitely and read and write each
one individually. Instead, previously seen rows are stored in date-partitioned Parquet and compared
with each batch in bulk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.grouping import aggregate_by_day
from tillroll.sources.tables import DatePartitionedLog, get_distinct_dates


def deduplicate_batch(
    batch_df: DataFrame, seen_log: DatePartitionedLog, load_id: str
) -> DataFrame:
    """Return the distinct batch rows not in any other load of ``seen_log``, ready to append.

    Only the partitions for the batch's dates are read. Previous attempts at the same load are
    ignored, so a replay returns the same rows. ``batch_df`` is evaluated more than once.
    """
    existing_df = seen_log.read_days(
        get_distinct_dates(batch_df), batch_df.schema, without=load_id
    )
    combined_df = batch_df.withColumn("_is_new", F.lit(True)).union(
        existing_df.select("*", F.lit(False))
    )
    distinct_df = aggregate_by_day(
        combined_df, batch_df.columns, F.min("_is_new").alias("_is_new")
    )
    return distinct_df.filter("_is_new").drop("_is_new")
