"""Exact deduplication against a persistent index of text digests.

The index is a table, bucketed and sorted by digest, that maps each digest to the id of the document
that introduced it. The distinct digests of each new batch are checked against the index with a
sort-merge anti-join; only the batch is shuffled, never the index. New digests are appended.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import documents
from tillroll.llm.documents import ROW_KEY
from tillroll.operators.joins import lookup_join
from tillroll.settings import shuffle_partitions
from tillroll.sources.filesystem import SharedPath
from tillroll.sources.scratch import materialize

# Lets Spark reuse the sort order of single-file buckets instead of sorting them again.
_BUCKETED_SCAN_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
# Matches whitespace that is not already a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(documents.text(), _WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """A digest index in the directory ``location``, created on first use. Supports one writer at a time.

    ``buckets`` applies only at creation and defaults to the session's shuffle partition count.
    Later sessions can open the index from its location alone.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        if spark.conf.get(_BUCKETED_SCAN_ORDERING_CONF, None) is None:
            spark.conf.set(_BUCKETED_SCAN_ORDERING_CONF, "true")
        index_path = SharedPath(spark, location)
        layout_path = index_path / "layout.json"
        entries_path = index_path / "entries"
        if not layout_path.exists():
            entries_path.make_folder()
            layout_path.write_text(
                json.dumps({"buckets": buckets or shuffle_partitions(spark)})
            )
        self.buckets = json.loads(layout_path.read_text())["buckets"]
        table_hash = hashlib.sha256(
            f"{entries_path.uri()} {self.buckets}".encode()
        ).hexdigest()
        self._table = f"digest_index_{table_hash[:24]}"
        escaped_uri = entries_path.uri().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_uri}'"
        )

    def close(self) -> None:
        """Drop the index table from the session catalog without deleting its files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Return every currently indexed ``digest`` with ``keep_id``, the id of its canonical document."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merge(digests, "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return each row's ``doc_id``, ``digest``, ``keep_id`` and ``kept``.

        Among duplicate texts, the one from the earliest batch is kept, and within a batch the one
        with the smallest id (nulls last). Adding a batch is idempotent, even after a failure: it
        returns the same decisions and writes no duplicate entries.

        Null text is treated as empty, and long texts are hashed in full. Among rows with the same
        id and duplicate text, exactly one is kept. An empty batch adds nothing. Other columns are
        ignored.
        """
        return self._decide(docs).drop("text_hash")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch as ``add`` does and return the retained rows with all their columns.

        Among rows with the same id and text, the one whose JSON representation sorts first is kept.
        """
        return documents.filter_and_deduplicate(docs, self._decide(docs), "kept")

    def compact_into(self, location: str, buckets: int | None = None) -> "DigestIndex":
        """Compact the entries into a new index with one sorted file per bucket.

        Every batch adds a file to every bucket, and a corpus may outgrow its bucket count.
        This index is not modified. Call again to resume an interrupted copy.
        """
        target = DigestIndex(self._spark, location, buckets or self.buckets)
        target.unknown(self.entries()).write.insertInto(target._table)
        return target

    def _decide(self, docs: DataFrame) -> DataFrame:
        row_id = F.monotonically_increasing_id().alias("serial")
        keyed_docs = documents.select_with_row_key(
            docs, text_digest().alias("digest"), row_id
        )
        doc_digests = materialize(
            keyed_docs.withColumn("doc_id", F.col("doc_id").cast("long"))
        )
        sort_key = F.struct(F.col("doc_id").isNull(), *ROW_KEY, "serial")
        first_per_digest = materialize(
            doc_digests.groupBy("digest").agg(
                F.min(sort_key).alias("first"), F.count("*").alias("rows")
            )
        )
        new_entries = self.unknown(first_per_digest).select(
            "digest", F.col("first.doc_id").alias("keep_id")
        )
        new_entries.write.insertInto(self._table)

        # Most texts are new and unique, so only duplicates need a canonical document lookup.
        is_canonical = F.col("keep_id").eqNullSafe(F.col("first.doc_id"))
        duplicate_digests = materialize(
            self._merge(first_per_digest, "inner")
            .filter((F.col("rows") > 1) | ~is_canonical)
            .select(
                "digest",
                "keep_id",
                F.when(is_canonical, F.col("first.serial")).otherwise(-1),
            )
            .toDF("digest", "keep_id", "winner")
        )
        is_unique = F.col("winner").isNull()
        return lookup_join(doc_digests, duplicate_digests, "digest").select(
            *ROW_KEY,
            "digest",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            (is_unique | (F.col("winner") == F.col("serial"))).alias("kept"),
        )

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        bucketed = digests.repartition(self.buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", how)
