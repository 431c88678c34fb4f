"""Exact quantiles from a materialized histogram of values and their ``row_count``.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. Cumulative
counts over range-partitioned slices give the same results without that limit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tillroll.operators.ordering import GroupOrder

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    histogram_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative frequency reaches each fraction.

    Groups with only null values are omitted.
    """
    return _group_with_cumulative_counts(histogram_df, group_by, value_col).agg(
        *[
            _value_at_rank(
                value_col, F.col("rows_in_group") * _to_decimal(fraction)
            ).alias(name)
            for name, fraction in fractions.items()
        ]
    )


def interpolated_quantile(
    histogram_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fraction: float,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``quantile`` by linear interpolation between the two nearest values.

    If a value can appear in many histogram rows, ``tiebreakers`` names the columns that distinguish them.
    """
    rank = (F.col("rows_in_group") - 1) * _to_decimal(fraction) + 1
    lower = _value_at_rank(value_col, F.floor(rank))
    upper = _value_at_rank(value_col, F.ceil(rank))
    weight = F.max(rank - F.floor(rank)).cast("double")
    quantile = lower + weight * (upper - lower)
    return _group_with_cumulative_counts(
        histogram_df, group_by, value_col, tiebreakers
    ).agg(quantile.alias("quantile"))


def _group_with_cumulative_counts(
    histogram_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    tiebreakers: Sequence[str] = (),
) -> GroupedData:
    non_null_df = histogram_df.filter(F.isnotnull(value_col))
    order = GroupOrder(non_null_df, group_by, value_col, tiebreakers)
    return order.with_running_totals(non_null_df, {"rows": F.col("row_count")}).groupBy(
        *group_by
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(F.when(F.col("rows_so_far") >= rank, F.col(value_col)))


def _to_decimal(fraction: float) -> Column:
    """Cast to decimal to avoid floating-point error, so 7% of 100 rows is exactly 7."""
    return F.lit(fraction).cast("decimal(13,12)")
