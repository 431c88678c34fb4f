"""Equi-joins from a large, skewed table (one key may hold a third of the rows) to a lookup table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillroll.functions.measures import coalesce_zero
from tillroll.settings import broadcast_limit, rows_per_task, shuffle_partitions
from tillroll.sources.scratch import materialize

# Target number of sampled rows per ``rows_per_task`` input rows when detecting hot keys.
_SAMPLES_PER_TASK = 100
# Hot keys are salted into buckets of a quarter of a shuffle partition, to balance partition sizes.
_SALT_BUCKETS_PER_PARTITION = 4
# Sample fraction for estimating key frequencies, and number of log-scale bins per doubling.
_USE_SAMPLE, _GRADES_PER_DOUBLING = 0.1, 8

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_VALUE = 16

# The Bloom filter is stored as a table of 64-bit words. Each key sets three bits of one word.
_BYTES_PER_WORD = 3 * _BYTES_PER_VALUE
_KEYS_PER_WORD = 4
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``other`` to ``rows``, using a broadcast join if it fits and a salted join otherwise.

    Measuring ``other`` takes an extra scan, so materialize it first if it is expensive. ``how`` is
    ``left``, ``inner``, ``semi`` or ``anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        other = other.dropna(subset=keys)
    if fits_broadcast(other):
        return join_on_keys(rows, F.broadcast(other), keys, how, nulls_match)
    return salted_join(rows, other, keys, how, nulls_match)


def partial_broadcast_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a lookup join where most rows match a small subset of ``other``, e.g. sales to products.

    If ``other`` is too large to broadcast, its most frequently used keys are broadcast up to the
    limit, and only rows with the remaining keys are shuffled. ``rows`` is then read several times,
    so it should be cheap to compute. ``how`` is ``left`` or ``inner``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        other = other.dropna(subset=keys)
    if fits_broadcast(other):
        return join_on_keys(rows, F.broadcast(other), keys, how, nulls_match)
    frequent_df = _select_frequent_key_rows(rows, other, keys)
    if frequent_df is None:
        return salted_join(rows, other, keys, how, nulls_match)
    matched_df = join_on_keys(
        rows, F.broadcast(frequent_df), keys, "inner", nulls_match
    )
    remaining_df = join_on_keys(
        rows, F.broadcast(frequent_df), keys, "anti", nulls_match
    )
    return matched_df.union(salted_join(remaining_df, other, keys, how, nulls_match))


def sparse_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a lookup join against a materialized table that few of ``rows`` match.

    If ``lookup_df`` is too large to broadcast, only candidate matches are shuffled. ``rows`` is
    then read several times, so it should be cheap to compute. ``how`` is ``left`` or ``semi``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df = lookup_df.dropna(subset=keys)
    if fits_broadcast(lookup_df):
        return join_on_keys(rows, F.broadcast(lookup_df), keys, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, keys)
    joined_df = salted_join(candidates_df, lookup_df, keys, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches in ``lookup_df`` and non-matches.

    The Bloom filter is capped at the broadcast limit. Beyond that, extra keys raise the false
    positive rate, but there are no false negatives. Each output reads ``rows`` separately.
    """
    max_words = broadcast_limit(lookup_df.sparkSession) // _BYTES_PER_WORD
    if max_words <= 0:
        return rows, rows.limit(0)
    num_words = min(max_words, lookup_df.count() // _KEYS_PER_WORD + 1)
    key_hash = _key_hash(rows, lookup_df, keys)
    bit_mask = F.expr(_BLOOM_MASK_SQL)
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(num_words))
    bloom_filter = materialize(
        lookup_df.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed_df = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    temp_cols = ["_hash", "_word", "_bits"]
    return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
        ~might_match
    ).drop(*temp_cols)


def join_on_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on identically named columns, keeping the key columns from ``rows``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in ``rows`` across as many tasks as it needs.

    AQE also splits skewed joins, but not when one side comes directly from an aggregation on the
    join key, which is the usual case here. The salt hashes the row's contents, to split keys
    colocated by an earlier shuffle, and its input partition ID, to split exact duplicates. Both
    are stable across task retries.
    """
    key_hash = _key_hash(rows, other, keys)
    hot_keys = _find_hot_keys(rows.select(key_hash.alias("_key_hash")))
    if hot_keys is None:
        return join_on_keys(rows, other, keys, how, nulls_match)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left"
        ).drop("_key_hash")

    num_buckets = F.coalesce("_spread", F.lit(1))
    salt = F.pmod(F.xxhash64(*_hashable_columns(rows), "_partition"), num_buckets).cast(
        "int"
    )
    salted_df = (
        with_bucket_count(rows.withColumn("_partition", F.spark_partition_id()))
        .withColumn("_salt", F.when(num_buckets > 1, salt).otherwise(0))
        .drop("_partition")
    )
    replicated_df = with_bucket_count(other).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    joined_df = join_on_keys(
        salted_df.drop("_spread"),
        replicated_df.drop("_spread"),
        [*keys, "_salt"],
        how,
        nulls_match,
    )
    return joined_df.drop("_salt")


def _key_hash(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to a common type so equal values hash the same on both sides."""
    common_schema = rows.select(*keys).union(other.select(*keys)).schema
    return F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in common_schema]
    )


def _select_frequent_key_rows(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Filter ``other`` to the most used keys that fit the broadcast limit; return None if none fit."""
    max_bytes = broadcast_limit(other.sparkSession)
    if max_bytes <= 0:
        return None
    key_hash = _key_hash(rows, other, keys)
    sample_by_key = rows.sample(_USE_SAMPLE, seed=0).groupBy(
        key_hash.alias("_key_hash")
    )
    # Add hash-based jitter to break ties between the many keys with equal counts.
    frequency = F.col("count") + F.pmod("_key_hash", F.lit(100)) / 100
    key_bins = sample_by_key.count().select(
        "_key_hash", F.floor(F.log2(frequency) * _GRADES_PER_DOUBLING).alias("_grade")
    )
    binned_df = materialize(
        other.join(key_bins, key_hash == F.col("_key_hash")).drop("_key_hash")
    )
    bin_sizes = sorted(
        binned_df.groupBy("_grade").agg(F.sum(estimate_row_bytes(other))).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(size for _, size in bin_sizes)
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(bin_sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        binned_df.filter(F.col("_grade") >= selected_bins[-1]).drop("_grade")
        if selected_bins
        else None
    )


def _hashable_columns(rows: DataFrame) -> list[Column]:
    return [
        rows[index]
        for index, (_, dtype) in enumerate(rows.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame | None:
    """Return the hash and salt bucket count of each key that needs multiple buckets, or None.

    Hot keys can't outnumber buckets, so the result size is bounded by the shuffle partition count.
    """
    spark = key_hashes.sparkSession
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task(spark))
    sample_counts = materialize(
        key_hashes.sample(fraction, seed=0).groupBy("_key_hash").count()
    )
    total_count, max_count = sample_counts.agg(
        coalesce_zero(F.sum("count")), coalesce_zero(F.max("count"))
    ).first()
    total_buckets = shuffle_partitions(spark) * _SALT_BUCKETS_PER_PARTITION
    bucket_size = max(total_count / total_buckets, fraction * rows_per_task(spark))
    if max_count <= bucket_size:
        return None
    num_buckets = F.ceil(F.col("count") / bucket_size).cast("int").alias("_spread")
    return sample_counts.select("_key_hash", num_buckets).filter("_spread > 1")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated uncompressed size fits the broadcast limit."""
    max_bytes = broadcast_limit(df.sparkSession)
    if max_bytes <= 0:
        return False
    return (df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= max_bytes


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df``, in bytes."""
    size = F.lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
