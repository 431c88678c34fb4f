"""Compute each row's Hilbert curve index over multiple columns.

Rows that are close on the curve are close in every column, whereas a lexicographic sort preserves
locality only in its first column.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import GroupOrder
from tillroll.sources.scratch import materialize

_MAX_BITS = 10


def curve_position(df: DataFrame, dimensions: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index, with each dimension quantised to at most ``2 ** bits`` levels."""
    if not dimensions or not 1 <= bits <= min(_MAX_BITS, 63 // len(dimensions)):
        raise ValueError(
            f"need dimensions of 1 to {_MAX_BITS} bits each, and 63 bits in all"
        )

    @F.arrow_udf("long")
    def encode_levels(*levels: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([level.to_numpy() for level in levels]), bits)
        )

    return encode_levels(*quantise_dimensions(df, dimensions, bits))


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``coordinates``.

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coordinates.astype(np.int64)
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            # Decode the next Gray code bit, then invert or swap the lower bits to orient the curve.
            is_set = (axis >> bit) & 1
            index = (index << 1) | (is_set ^ (index & 1))
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    return index


def quantise_dimensions(
    df: DataFrame, dimensions: Sequence[Column], bits: int
) -> list[Column]:
    """Map each dimension to a quantile level using the exact midrank percentile of its value.

    Supports any orderable type. Nulls map to the top level. Only the lower bound of each level is
    collected to the driver.
    """
    value_cols = [f"value{axis}" for axis in range(len(dimensions))]
    masked_values = [
        F.when(F.col("axis") == axis, F.col(name))
        for axis, name in enumerate(value_cols)
    ]
    counts_df = materialize(
        df.select(*[value.alias(name) for name, value in zip(value_cols, dimensions)])
        .withColumn("axis", F.explode(F.sequence(F.lit(0), F.lit(len(value_cols) - 1))))
        .withColumns(dict(zip(value_cols, masked_values)))
        .dropna(how="all", subset=value_cols)
        .groupBy("axis", *value_cols)
        .agg(F.count("*").alias("rows"), F.lit(0).alias("zero"))
    )
    ranked_df = GroupOrder(counts_df, ["axis"], "zero", value_cols).with_running_totals(
        counts_df, {"rows": F.col("rows")}
    )
    percentile = (F.col("rows_so_far") - F.col("rows") / 2) / F.col("rows_in_group")
    lower_bounds = (
        ranked_df.groupBy("axis", F.floor(percentile * 2**bits).alias("level"))
        .agg(*[F.min(name).alias(name) for name in value_cols])
        .collect()
    )

    def build_level_expr(axis: int) -> Column:
        value = dimensions[axis]
        data_type = counts_df.schema[value_cols[axis]].dataType
        axis_bounds = sorted(
            (row for row in lower_bounds if row.axis == axis), key=lambda row: row.level
        )
        steps = [
            (F.lit(row[value_cols[axis]]).cast(data_type), row.level)
            for row in axis_bounds
        ]
        return F.when(value.isNull(), 2**bits - 1).otherwise(
            _search_steps(value, steps)
        )

    return [build_level_expr(axis) for axis in range(len(value_cols))]


def _search_steps(value: Column, steps: list[tuple[Column, int]]) -> Column:
    """Build a binary search expression for the last level with a lower bound <= ``value``."""
    if len(steps) <= 1:
        return F.lit(steps[0][1] if steps else 0)
    mid = len(steps) // 2
    left = _search_steps(value, steps[:mid])
    right = _search_steps(value, steps[mid:])
    return F.when(value < steps[mid][0], left).otherwise(right)
