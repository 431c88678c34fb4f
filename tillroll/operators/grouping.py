"""High-cardinality aggregations, with nearly as many groups as rows.

Spark runs a partial aggregation before the shuffle. At this cardinality it doesn't reduce the row
count: it fills task memory, spills, and shuffles wider rows than it read. Only hot keys benefit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.operators.joins import join_on_keys
from tillroll.settings import rows_per_task, estimate_task_count
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import DATE_COLUMN

# Target number of sampled rows per ``rows_per_task`` input rows.
_SAMPLES_PER_TASK = 100

Transform = Callable[[DataFrame], DataFrame]


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_key_transform: Transform | None = None,
    load: Column | None = None,
    task_multiplier: int = 1,
) -> DataFrame:
    """Repartition ``df`` once by ``keys`` into bounded-size partitions and apply ``transform``.

    Keys whose sampled load exceeds ``rows_per_task`` skip the repartition and use
    ``hot_key_transform`` (default: ``transform``). Both must give the same result for a key, so
    sampling affects only the execution plan. ``load`` is the cost of each row, measured in rows.
    ``task_multiplier`` shrinks tasks by that factor without changing the hot key threshold.
    ``df`` is read up to three times.
    """
    regular_df, hot_df, num_tasks = _split_hot_keys(df, keys, load, task_multiplier)
    result = transform(regular_df.repartition(num_tasks, *keys))
    return (
        result
        if hot_df is None
        else result.unionByName((hot_key_transform or transform)(hot_df))
    )


def aggregate_by_day(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys``, which include the date, and partition for writing in the same shuffle.

    Partition size is bounded: a low-volume day stays in one partition, and a high-volume day spans
    as many as it needs. Hot keys use map-side partial aggregation. ``df`` is read several times.
    """
    regular_df, hot_df, num_tasks = _split_hot_keys(df, keys)
    # Two-digit years limit this to a century of dates. Hash order mixes low- and high-volume days.
    day_stats = regular_df.groupBy(DATE_COLUMN).agg(F.count("*").alias("_rows"))
    global_window = Window.partitionBy(F.col("_rows") > 0)
    day_stats = day_stats.withColumns(
        {
            "_before": F.sum("_rows").over(
                global_window.orderBy(F.xxhash64(DATE_COLUMN), DATE_COLUMN)
            )
            - F.col("_rows"),
            "_total": F.sum("_rows").over(global_window),
            "_parts": F.ceil(F.col("_rows") / rows_per_task(df.sparkSession)),
        }
    )
    bucket = F.pmod(F.xxhash64(*keys), "_parts")
    row_offset = F.col("_before") + F.col("_rows") * bucket / F.col("_parts")
    result = (
        join_on_keys(
            regular_df, F.broadcast(day_stats), [DATE_COLUMN], "left", nulls_match=True
        )
        .select(
            *df.columns,
            F.floor(row_offset * num_tasks / F.col("_total")).cast("int").alias("_task")
        )
        .repartitionById(num_tasks, "_task")
        .groupBy("_task", *keys)
        .agg(*agg_exprs)
        .drop("_task")
    )
    return (
        result
        if hot_df is None
        else result.unionByName(hot_df.groupBy(*keys).agg(*agg_exprs))
    )


def _split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    load: Column | None = None,
    task_multiplier: int = 1,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the regular-key rows, the hot-key rows (or None), and the estimated task count."""
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task(spark))
    key_loads = materialize(
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("_key_hash"))
        .agg((F.sum(F.lit(1) if load is None else load) / fraction).alias("_load"))
    )
    total_load, max_load = key_loads.agg(
        coalesce_zero(F.sum("_load")), coalesce_zero(F.max("_load"))
    ).first()
    num_tasks = estimate_task_count(spark, total_load * task_multiplier)
    if max_load <= rows_per_task(spark):
        return df, None, num_tasks

    hot_keys = F.broadcast(key_loads.filter(F.col("_load") > rows_per_task(spark)))
    hot_df, regular_df = [
        df.join(hot_keys, key_hash == F.col("_key_hash"), how)
        for how in ("semi", "anti")
    ]
    return regular_df, hot_df, num_tasks
