"""Sigma clipping: iteratively remove each group's outliers until none remain.

Values are integers, and one exactly three standard deviations from the mean must be kept, so
boundary cases use exact integer arithmetic. A Spark aggregation resolves groups without outliers.
The others run all their iterations on arrays within one task, vectorized across groups. A group with
too many distinct values for one task stays distributed and needs one aggregation per iteration.
"""

import math
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.settings import rows_per_task
from tillroll.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = "rounds int, all_rows bigint, kept_rows bigint, mean double, low bigint, high bigint"
# Squares of 18-digit values overflow Spark's decimals, so split them into high and low digits first.
_SPLIT_BASE = 10**9
# Squared deviations within this relative tolerance of the threshold are rechecked with integers.
_BOUNDARY_TOLERANCE = 1e-7


def sigma_clip(histogram: DataFrame, group_col: str, sigmas: int = 3) -> DataFrame:
    """Clip a materialized histogram of non-null ``group_col``, positive ``value`` and ``row_count``.

    Each iteration removes all values more than ``sigmas`` sample standard deviations from the mean
    of the remaining values. The result has, per group, the number of ``rounds`` that removed values,
    ``all_rows`` and ``kept_rows``, and the ``mean``, ``low`` and ``high`` of the retained values.
    """
    value = F.col("value").cast("decimal(19,0)")
    row_count = F.col("row_count")
    group_stats = materialize(
        histogram.groupBy(group_col)
        .agg(
            F.count("*").alias("size"),
            F.sum(row_count).alias("all_rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum(value * row_count).alias("total"),
            F.sum(F.when(value < _SPLIT_BASE, value * value * row_count)).alias(
                "squares"
            ),
        )
        .withColumn("settled", _is_within_bounds(sigmas))
    )
    results = [
        group_stats.filter("settled").select(
            group_col,
            F.lit(0).alias("rounds"),
            "all_rows",
            F.col("all_rows").alias("kept_rows"),
            (F.col("total").cast("double") / F.col("all_rows")).alias("mean"),
            "low",
            "high",
        )
    ]
    is_large = F.col("size") > rows_per_task(histogram.sparkSession)
    small_groups, large_groups = [
        group_stats.filter(~F.col("settled") & size_filter).select(
            group_col, "all_rows", "low", "high"
        )
        for size_filter in (~is_large, is_large)
    ]
    results.append(
        _clip_in_tasks(
            lookup_join(histogram, small_groups, group_col, "semi"), group_col, sigmas
        )
    )
    if not large_groups.isEmpty():
        large_histogram = materialize(
            lookup_join(histogram, large_groups, group_col, "semi")
        )
        results += _clip_iteratively(large_histogram, large_groups, group_col, sigmas)
    return reduce(DataFrame.unionByName, results)


def _is_within_bounds(sigmas: int) -> Column:
    """Check whether a group's min and max are within its clipping bounds; false on overflow."""
    row_count = F.col("all_rows").cast("decimal(19,0)")
    total = F.col("total")

    def try_product(*factors: Column) -> Column:
        return reduce(F.try_multiply, factors)

    max_scaled_dev = F.greatest(
        row_count * F.col("high") - total, total - row_count * F.col("low")
    )
    scaled_var = try_product(row_count, F.col("squares")) - try_product(total, total)
    in_bounds = try_product(
        max_scaled_dev, max_scaled_dev, row_count - 1
    ) <= try_product(scaled_var, row_count, F.lit(sigmas**2))
    return (F.col("high") < _SPLIT_BASE) & F.coalesce(in_bounds, F.lit(False))


def _compute_bounds(
    rows: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the min and max integers within ``sigmas`` sample standard deviations of the mean."""
    scaled_margin = math.isqrt(
        sigmas**2 * rows * (rows * sum_squares - total**2) // max(rows - 1, 1)
    )
    return -((scaled_margin - total) // rows), (total + scaled_margin) // rows


def _clip_groups(
    values: np.ndarray, counts: np.ndarray, sizes: np.ndarray, sigmas: int
) -> list:
    """Clip contiguous sorted groups of the given ``sizes``; return the ``_RESULT_SCHEMA`` columns."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    all_rows = np.add.reduceat(counts, np.cumsum(sizes) - sizes)
    rounds = np.zeros(len(sizes), np.int32)
    mean = np.zeros(len(sizes))
    kept_rows, low, high = np.zeros((3, len(sizes)), np.int64)
    while len(values):
        active_ids, starts, sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        row_counts = kept_rows[active_ids] = np.add.reduceat(counts, starts)
        low[active_ids], high[active_ids] = values[starts], values[starts + sizes - 1]
        shifted_values = (values - low[group_ids]).astype(float)
        shifted_mean = np.add.reduceat(shifted_values * counts, starts) / row_counts
        mean[active_ids] = low[active_ids] + shifted_mean
        squared_dev = (shifted_values - np.repeat(shifted_mean, sizes)) ** 2
        variance = np.add.reduceat(squared_dev * counts, starts) / np.maximum(
            row_counts - 1, 1
        )
        threshold = np.repeat(sigmas**2 * variance, sizes)
        is_outlier = squared_dev > threshold

        for borderline_idx in np.flatnonzero(
            np.logical_or.reduceat(
                np.abs(squared_dev - threshold) < _BOUNDARY_TOLERANCE * threshold,
                starts,
            )
        ):
            group_slice = slice(
                starts[borderline_idx], starts[borderline_idx] + sizes[borderline_idx]
            )
            exact_values, weights = values[group_slice].astype(object), counts[
                group_slice
            ].astype(object)
            lower_bound, upper_bound = _compute_bounds(
                *[weights @ exact_values**power for power in range(3)], sigmas
            )
            is_outlier[group_slice] = (exact_values < lower_bound) | (
                exact_values > upper_bound
            )

        has_outliers = np.logical_or.reduceat(is_outlier, starts)
        rounds[active_ids] += has_outliers
        remaining = np.repeat(has_outliers, sizes) & ~is_outlier
        values = values[remaining]
        counts = counts[remaining]
        group_ids = group_ids[remaining]
    return [rounds, all_rows, kept_rows, mean, low, high]


def _clip_in_tasks(histogram: DataFrame, group_col: str, sigmas: int) -> DataFrame:
    @F.arrow_udf(_RESULT_SCHEMA)
    def clip(values: pa.Array, counts: pa.Array) -> pa.Array:
        flat_arrays = [
            array.to_numpy() for array in (values.flatten(), counts.flatten())
        ]
        columns = _clip_groups(*flat_arrays, values.value_lengths().to_numpy(), sigmas)
        names = [field.split()[0] for field in _RESULT_SCHEMA.split(", ")]
        return pa.StructArray.from_arrays(columns, names)

    entries = F.sort_array(F.collect_list(F.struct("value", "row_count"))).alias(
        "entries"
    )
    grouped_df = histogram.groupBy(group_col).agg(entries)
    clipped_df = grouped_df.select(
        group_col, clip("entries.value", "entries.row_count").alias("result")
    )
    return clipped_df.select(group_col, "result.*")


def _clip_iteratively(
    histogram: DataFrame, large: DataFrame, group_col: str, sigmas: int
) -> list[DataFrame]:
    """Clip large groups in Spark, returning one DataFrame of newly converged groups per iteration."""

    @F.arrow_udf("low bigint, high bigint")
    def compute_group_bounds(moments: pa.Array) -> pa.Array:
        bounds = []
        for row_count, total, upper_sq, cross_term, lower_sq in (
            map(int, row) for row in moments.to_pylist()
        ):
            sum_squares = (
                upper_sq * _SPLIT_BASE**2 + 2 * cross_term * _SPLIT_BASE + lower_sq
            )
            bounds.append(
                dict(
                    zip(
                        ("low", "high"),
                        _compute_bounds(row_count, total, sum_squares, sigmas),
                    )
                )
            )
        return pa.array(bounds)

    upper = F.expr(f"value div {_SPLIT_BASE}")
    lower = F.col("value") % _SPLIT_BASE
    terms = [F.lit(1), F.col("value"), upper * upper, upper * lower, lower * lower]
    moments = F.array(
        *[F.sum(term.cast("decimal(19,0)") * F.col("row_count")) for term in terms]
    )
    has_converged = (F.col("band.low") <= F.col("low")) & (
        F.col("high") <= F.col("band.high")
    )

    results, active_groups = [], large
    while not active_groups.isEmpty():
        retained_df = lookup_join(histogram, active_groups, group_col, "inner").filter(
            "value between low and high"
        )
        group_stats = materialize(
            retained_df.groupBy(group_col, "all_rows").agg(
                F.sum("row_count").alias("kept_rows"),
                (moments[1].cast("double") / F.sum("row_count")).alias("mean"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                compute_group_bounds(moments).alias("band"),
            )
        )
        converged_groups = group_stats.filter(has_converged).drop("band")
        results.append(converged_groups.withColumn("rounds", F.lit(len(results))))
        active_groups = group_stats.filter(~has_converged).select(
            group_col,
            "all_rows",
            F.greatest("low", "band.low").alias("low"),
            F.least("high", "band.high").alias("high"),
        )
    return results
