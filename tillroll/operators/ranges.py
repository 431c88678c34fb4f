"""Assign each row to one of many sorted ranges without a shuffle or a range join."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillroll.sources.scratch import materialize

# Step sizes for a binary search over one small boundary array.
_STRIDES = (64, 32, 16, 8, 4, 2, 1)
_RANGES_PER_LIST = sum(_STRIDES) + 1


class Ranges:
    """A multi-level range index over sorted, JSON-encoded ``boundaries`` small enough to broadcast.

    Thousands of literals would slow down every query planning phase. The plan therefore embeds only
    a small top-level array, and finer boundaries are looked up by the previous level's range index.
    """

    def __init__(self, spark: SparkSession, boundaries: list[str], key_type: DataType):
        def to_json_array(start: int, spacing: int) -> str:
            end = start + spacing * _RANGES_PER_LIST
            return f"[{','.join(boundaries[start + spacing - 1 : end - 1 : spacing])}]"

        self._finer_lists: dict[int, DataFrame] = {}
        spacing = 1
        while spacing * _RANGES_PER_LIST <= len(boundaries):
            starts = range(0, len(boundaries), spacing * _RANGES_PER_LIST)
            arrow_table = pa.table(
                {
                    "_start": starts,
                    "_list": [to_json_array(start, spacing) for start in starts],
                }
            )
            parsed = F.from_json("_list", ArrayType(key_type))
            lookup_df = spark.createDataFrame(arrow_table).withColumn("_list", parsed)
            self._finer_lists[spacing] = materialize(lookup_df)
            spacing *= _RANGES_PER_LIST
        self._widest_spacing = spacing
        self._widest_list = F.from_json(
            F.lit(to_json_array(0, spacing)), ArrayType(key_type)
        )

    def with_number(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add the range index as ``output_col``: the number of boundaries at or below ``key``."""
        range_index = F.col(output_col)

        def binary_search(
            search_df: DataFrame, boundaries: Column, spacing: int
        ) -> DataFrame:
            array_offset = (range_index / spacing).cast("int") % _RANGES_PER_LIST
            for stride in _STRIDES:
                should_advance = F.get(
                    boundaries, array_offset + (stride - 1)
                ) <= F.col("_key")
                step = F.when(should_advance, stride * spacing).otherwise(0)
                search_df = search_df.withColumn(output_col, range_index + step)
            return search_df

        df = df.withColumns({"_key": key, output_col: F.lit(0)})
        df = binary_search(df, self._widest_list, self._widest_spacing)
        for spacing, lookup_df in reversed(self._finer_lists.items()):
            joined_df = df.join(
                F.broadcast(lookup_df), range_index == F.col("_start"), "left"
            )
            df = binary_search(joined_df, F.col("_list"), spacing).drop(
                "_start", "_list"
            )
        return df.drop("_key")
