"""Shard a corpus along a Hilbert curve so that metadata filters can skip most files.

Documents are sorted by curve position, shuffling their texts only once. Exact running totals split
the sorted rows into balanced shards. Each shard is stored as *runs*: files that each hold one
contiguous range of the curve. A manifest records the min and max of every dimension in every run.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import documents
from tillroll.llm.documents import ROW_STRUCT, ROW_KEY
from tillroll.llm.hilbert import curve_position
from tillroll.operators.ordering import GroupOrder
from tillroll.sources.filesystem import SharedPath
from tillroll.sources.scratch import materialize

_PARTITION_COLUMNS = ["shard", "run"]
# Per-row task overhead in bytes, excluding the text.
_ROW_LOAD = 200


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    balance: str = "bytes",
    bits: int = 6,
) -> DataFrame:
    """Add ``size``, ``curve``, ``shard``, ``run`` and ``slot`` (the position within the shard).

    ``size`` is the text's UTF-8 byte length plus one. With ``balance="bytes"``, each shard is
    within one document's size of the mean; with ``"rows"``, row counts differ by at most one. Slots
    are zero-based, in curve order. ``docs`` is read three times and must be deterministic.

    Null dimensions sort last. Null and empty texts have size 1. A text larger than the target shard
    size is not split, and may leave a shard empty. Ties on the curve are broken by id (nulls last),
    then by text hash; duplicate rows each get their own slot. Empty input returns an empty result.
    Existing columns with the same names as the output columns are replaced.
    """
    if num_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError("need at least one shard, and a balance of 'bytes' or 'rows'")
    packed_df = documents.select_with_row_key(
        docs,
        documents.pack_row(),
        (F.octet_length(documents.text()).cast("long") + 1).alias("size"),
        curve_position(docs, [F.col(name) for name in dimensions], bits).alias("curve"),
    )
    metadata_df = materialize(packed_df.drop(ROW_STRUCT))
    order = GroupOrder(
        metadata_df, [], "curve", ROW_KEY, load=F.col("size") + _ROW_LOAD
    )
    weight = F.col("size") if balance == "bytes" else F.lit(1)

    def with_shard(df: DataFrame) -> DataFrame:
        # Assign each document to the shard containing the midpoint of its cumulative weight range.
        twice_midpoint = (2 * F.col("weight_so_far") - weight).cast("decimal(20,0)")
        shard = F.call_function(
            "div", twice_midpoint * num_shards, 2 * F.col("weight_in_group")
        )
        running_totals = order.with_running_totals(
            df, {"rows": F.lit(1), "weight": weight}
        )
        return running_totals.withColumn("shard", shard.cast("int"))

    # One row per shard, so the broadcast size is bounded by num_shards.
    shard_starts = materialize(
        with_shard(metadata_df)
        .groupBy("shard")
        .agg(F.min("rows_so_far").alias("first"))
    )
    sharded_df = with_shard(order.with_slice(packed_df, "run")).join(
        F.broadcast(shard_starts), "shard", "left"
    )
    slot = F.col("rows_so_far") - F.col("first")
    return documents.unpack_rows(
        sharded_df, "size", "curve", *_PARTITION_COLUMNS, slot=slot
    )


class ShardedCorpus:
    """A corpus stored under ``location`` as ``data/shard=<n>/run=<n>``, with a manifest."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = SharedPath(spark, location)

    def write(self, sharded_df: DataFrame, dimensions: Sequence[str]) -> None:
        """Write the output of ``assign_shards``. Fails if the location already holds a corpus."""
        sorted_df = sharded_df.sortWithinPartitions(*_PARTITION_COLUMNS, "slot")
        sorted_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(
            str(self._folder / "data"), compression="zstd"
        )
        ranges = [
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
            for name in dimensions
        ]
        grouped_by_run = self._data(sharded_df.schema).groupBy(*_PARTITION_COLUMNS)
        grouped_by_run.agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.struct(*ranges).alias("ranges"),
        ).write.parquet(str(self._folder / "manifest"))
        # Write the schema last as a commit marker, so a partially written corpus can't be read.
        (self._folder / "schema.ddl").write_text(sharded_df.schema.toNullable().toDDL())

    def manifest(self) -> DataFrame:
        """Return each run's ``shard``, ``rows``, ``size`` and dimension ``ranges``."""
        return self._spark.read.parquet(str(self._folder / "manifest"))

    def read(self, range_filters: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read the documents, optionally filtered by inclusive dimension ranges.

        Nulls never match a range. Only runs whose ranges overlap every filter are scanned.
        """
        schema = StructType.fromDDL((self._folder / "schema.ddl").read_text())
        if not range_filters:
            return self._data(schema)

        def overlaps(name: str, low: object, high: object) -> Column:
            run_range = F.col("ranges")[name]
            return (run_range["high"] >= low) & (run_range["low"] <= high)

        predicate = reduce(
            and_, [overlaps(name, *bounds) for name, bounds in range_filters.items()]
        )
        runs = self.manifest().filter(predicate).select(*_PARTITION_COLUMNS).collect()
        pruned_df = self._data(
            schema, [f"shard={shard}/run={run}" for shard, run in runs]
        )
        return pruned_df.filter(
            reduce(
                and_,
                [
                    F.col(name).between(*bounds)
                    for name, bounds in range_filters.items()
                ],
            )
        )

    def _data(
        self, schema: StructType, partition_paths: Sequence[str] = ("",)
    ) -> DataFrame:
        base_path = str(self._folder / "data")
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{path}" for path in partition_paths]).to(
            schema.toNullable()
        )
