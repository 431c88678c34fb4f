"""Exact ranks and running totals within groups that may be too large for one task.

A window partitioned by day or category sorts each entire group in a single task, so group sizes are
checked first. If the data is skewed, the rows are range-partitioned into slices of roughly equal
size using sampled boundaries. Windows then run within each slice, and the totals of the preceding
slices are added as offsets. Sampling only affects load balancing, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillroll.functions.measures import as_column, coalesce_zero
from tillroll.operators.joins import join_on_keys, estimate_row_bytes
from tillroll.operators.ranges import Ranges
from tillroll.settings import rows_per_task, shuffle_partitions

_SLICES_PER_PARTITION = 4
# Row and byte limits for the sample and the broadcast boundary and offset tables.
_MAX_SLICES = 50_000
_MAX_SAMPLE_BYTES = 128 * 1024**2
_SAMPLES_PER_SLICE = 20

_FIRST = Window.unboundedPreceding
_CURRENT = Window.currentRow
_LAST = Window.unboundedFollowing


def nulls_last(values: Sequence[Column | str]) -> list[Column]:
    """Return the struct fields for an ascending, nulls-last sort key over ``values``."""
    return [
        field for value in map(as_column, values) for field in (value.isNull(), value)
    ]


class GroupOrder:
    """Skew-aware ordering within groups by a numeric column, then ``ties`` ascending, nulls last.

    ``source_df`` is scanned several times (ordering columns only), so it should be materialized.
    The methods accept either ``source_df`` itself or ``source_df`` with additional columns, which
    allows several orderings to be chained.

    ``load`` is a positive integer weight for rows that vary widely in size, such as documents.
    When it is set, the rows are always split into slices of roughly equal total weight.

    ``num_tasks`` is the required parallelism, for when it may exceed the shuffle partition count.
    """

    def __init__(
        self,
        source_df: DataFrame,
        group_by: Sequence[str],
        value: str,
        ties: Sequence[str] = (),
        descending: bool = False,
        load: Column | None = None,
        num_tasks: int | None = None,
    ):
        self._stored = source_df
        self._group_by = list(group_by)
        self._value = value
        self._ties = list(ties)
        self._descending = descending
        self._direction = F.desc_nulls_last if descending else F.asc_nulls_last
        self._tasks = max(shuffle_partitions(source_df.sparkSession), num_tasks or 0)

        needs_slices = load is not None or not group_by or self._has_large_group()
        self._slices = self._sample_slices(load) if needs_slices else None
        self.is_sliced = self._slices is not None

    def with_slice(self, rows: DataFrame, name: str = "_slice") -> DataFrame:
        """Add each row's slice index. Indexes increase in sort order."""
        if not self.is_sliced:
            return rows.withColumn(name, F.lit(0))
        return self._slices.with_number(rows, self._sort_key(), name)

    def with_running_totals(
        self, rows: DataFrame, weights: Mapping[str, Column]
    ) -> DataFrame:
        """Add the inclusive running total ``<name>_so_far`` and the group total ``<name>_in_group``.

        Weights must not be null. A constant weight of 1 yields row numbers.
        """
        window = self._window(with_ties=True)
        columns = {}
        for name, weight in weights.items():
            running_total = F.sum(weight).over(window.rowsBetween(_FIRST, _CURRENT))
            partition_total = F.sum(weight).over(window.rowsBetween(_FIRST, _LAST))
            columns[f"{name}_so_far"] = (
                coalesce_zero(self._offset(f"_{name}_before")) + running_total
            )
            columns[f"{name}_in_group"] = F.coalesce(
                self._offset(f"_{name}_all"), partition_total
            )
        if not self.is_sliced:
            return rows.withColumns(columns)
        offsets_df = self._slice_totals(
            {f"_{name}": F.sum(w) for name, w in weights.items()}
        )
        return self._extend_by_slice(rows, offsets_df, columns)

    def with_rank(
        self, rows: DataFrame, rank_col: str, percentile_col: str
    ) -> DataFrame:
        """Add a 1-based row number and the fraction of the group's other rows with a lower value.

        For the percentile, nulls tie with each other above all values; a single-row group gets 0.
        """
        if not self._descending:
            raise ValueError("ranks count from the highest value; pass descending=True")
        value_window = self._window(with_ties=False)
        full_window = value_window.rowsBetween(_FIRST, _LAST)
        group_size = F.coalesce(
            self._offset("_rows_all"), F.count("*").over(full_window)
        )
        non_null_count = F.coalesce(
            self._offset("_valued_all"), F.count(self._value).over(full_window)
        )
        gte_count = coalesce_zero(self._offset("_not_lower")) + F.count(
            self._value
        ).over(value_window)
        lower_count = non_null_count - F.when(F.col(self._value).isNull(), 0).otherwise(
            gte_count
        )
        row_number = F.row_number().over(self._window(with_ties=True)).cast("long")
        columns = {
            rank_col: coalesce_zero(self._offset("_rows_before")) + row_number,
            percentile_col: coalesce_zero(F.try_divide(lower_count, group_size - 1)),
        }
        if not self.is_sliced:
            return rows.withColumns(columns)

        offsets_df = self._slice_totals(
            {"_rows": F.count("*"), "_valued": F.count(self._value)},
            F.max(self._value).alias("_highest"),
        )
        # Slices with the same value are peers in this range frame, so ties are counted across slices.
        peer_window = Window.partitionBy(*self._group_key()).orderBy(
            self._direction("_highest")
        )
        gte_offset = F.sum("_valued").over(peer_window) - F.col("_valued")
        return self._extend_by_slice(
            rows, offsets_df.withColumn("_not_lower", gte_offset), columns
        )

    def _has_large_group(self) -> bool:
        sizes_df = self._stored.groupBy(*self._group_by).agg(
            F.count("*").alias("_rows")
        )
        total_rows, max_group_rows = sizes_df.agg(
            coalesce_zero(F.sum("_rows")), coalesce_zero(F.max("_rows"))
        ).first()
        return max_group_rows > max(
            total_rows / self._tasks, rows_per_task(self._stored.sparkSession)
        )

    def _offset(self, name: str) -> Column:
        """Return a cross-slice aggregate column, which is null for groups within a single slice."""
        return F.col(name) if self.is_sliced else F.lit(None).cast("long")

    def _group_key(self) -> list[Column | str]:
        return self._group_by or [F.col("_slice").isNull()]

    def _window(self, with_ties: bool) -> WindowSpec:
        tiebreakers = (
            [F.asc_nulls_last(name) for name in self._ties] if with_ties else []
        )
        partition_cols = (
            ["_slice", *self._group_by] if self.is_sliced else self._group_by
        )
        return Window.partitionBy(*partition_cols).orderBy(
            self._direction(self._value), *tiebreakers
        )

    def _slice_totals(
        self, sums: Mapping[str, Column], *extra_aggs: Column
    ) -> DataFrame:
        """Compute each slice's preceding totals and group totals, for multi-slice groups only."""
        window = Window.partitionBy(*self._group_key()).orderBy("_slice")
        preceding_window = window.rowsBetween(_FIRST, -1)
        full_window = window.rowsBetween(_FIRST, _LAST)
        return (
            self.with_slice(self._stored)
            .groupBy("_slice", *self._group_by)
            .agg(*[total.alias(name) for name, total in sums.items()], *extra_aggs)
            .select(
                "*",
                F.count("*").over(full_window).alias("_slices"),
                *[
                    F.sum(name).over(preceding_window).alias(f"{name}_before")
                    for name in sums
                ],
                *[F.sum(name).over(full_window).alias(f"{name}_all") for name in sums],
            )
            .filter("_slices > 1")
        )

    def _extend_by_slice(
        self, rows: DataFrame, offsets_df: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        join_keys = ["_slice", *self._group_by]
        num_partitions_arg = (
            [self._tasks] if self._tasks > shuffle_partitions(rows.sparkSession) else []
        )
        sliced_df = self.with_slice(rows).repartition(*num_partitions_arg, *join_keys)
        # Safe to broadcast: at most two rows per slice, as only its first and last groups can span slices.
        joined_df = join_on_keys(
            sliced_df, F.broadcast(offsets_df), join_keys, "left", nulls_match=True
        )
        return joined_df.select(
            *rows.columns, *[expr.alias(name) for name, expr in columns.items()]
        )

    def _sort_key(self) -> Column:
        """Build a struct that sorts by group, then by value and tiebreakers within each group."""
        value = -F.col(self._value) if self._descending else F.col(self._value)
        leading_fields = [*map(F.col, self._group_by), *nulls_last([value])]
        tiebreaker_fields = nulls_last(self._ties)
        return F.struct(
            *[field.alias(f"lead{i}") for i, field in enumerate(leading_fields)],
            F.lit(0).alias("fence"),
            *[field.alias(f"tie{i}") for i, field in enumerate(tiebreaker_fields)],
        )

    def _sample_slices(self, load: Column | None) -> Ranges | None:
        """Sample sort key ranges of roughly equal load; return None if there are too few rows."""
        spark = self._stored.sparkSession
        load = F.lit(1) if load is None else load
        key_bytes = estimate_row_bytes(
            self._stored.select(*self._group_by, self._value, *self._ties)
        )
        total_load, weighted_bytes = self._stored.agg(
            F.sum(load), F.sum(load.cast("double") * key_bytes)
        ).first()
        if not total_load:
            return None
        num_slices = min(self._tasks * _SLICES_PER_PARTITION, _MAX_SLICES)
        sample_size = min(
            num_slices * _SAMPLES_PER_SLICE,
            _MAX_SAMPLE_BYTES * total_load / weighted_bytes,
        )
        sample_df = self._stored.filter(
            F.rand(seed=0) < load * (sample_size / total_load)
        )
        keys_df = sample_df.select(self._sort_key().alias("key"))

        # A boundary may split tied values. For ranking, sentinel boundaries just before and after that
        # value ensure that a value split across slices never shares a slice with other values.
        def add_sentinels(boundary: Column) -> Column:
            return F.array(
                *[boundary.withField("fence", F.lit(side)) for side in (-1, 0, 1)]
            )

        boundary_keys = F.filter(
            F.sort_array(F.collect_list("key")),
            lambda _, i: i % _SAMPLES_PER_SLICE == 1,
        )
        if self._ties and self._descending:
            boundary_keys = F.sort_array(
                F.flatten(F.transform(boundary_keys, add_sentinels))
            )
        boundaries = keys_df.select(
            F.transform(boundary_keys, lambda key: F.to_json(key))
        ).first()[0]
        return (
            Ranges(spark, boundaries, keys_df.schema["key"].dataType)
            if boundaries
            else None
        )
