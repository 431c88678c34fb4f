"""Remove long substrings that occur more than once in a corpus, using a sharded suffix array.

A single suffix array over the corpus would need one round per byte of the longest text, and tasks
could not build parts of it independently. Instead, texts are split into short pieces, keyed so that
identical windows are co-located (``pieces``), and each shard builds a column-wise index (``bwt``):

1. Shuffle the piece keys without their bytes. A piece with a unique anchor cannot contain a repeat.
   Identical pieces repeat in full, so only one representative is needed.
2. Send the bytes of the remaining candidates, and of pieces sharing their anchors, to the shards.
3. Mark a window as repeated when its suffix shares that whole window with an adjacent index row.
4. Merge the marked spans per document and remove them from its text.

Hot keys that would overload a task are detected from a sample, which only affects load balancing.
Pieces and spans scale with the corpus, so they are joined to their texts with shuffle joins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import documents
from tillroll.llm.bwt import iter_sorted_suffixes
from tillroll.llm.characters import lengths_to_offsets, find_runs
from tillroll.llm.documents import ROW_STRUCT, ROW_KEY
from tillroll.llm.pieces import PIECE_SCHEMA, split_into_pieces
from tillroll.operators.joins import join_on_keys
from tillroll.settings import shuffle_partitions
from tillroll.sources.filesystem import SharedPath
from tillroll.sources.scratch import (
    materialize,
    enable_shuffle_cleanup,
    create_scratch_folder,
)

_SAMPLED_SHARE = 0.02
_MIN_SAMPLE_COUNT = 10
# Maximum number of hot keys per shuffle partition, which bounds the size of their broadcast.
_HOT_KEYS_PER_PARTITION = 200

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, **size_options: int
) -> DataFrame:
    """Add ``removed`` (the repeated byte spans) and ``kept`` (the remaining bytes) to ``docs``.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs at
    another position, in the same or a different document. All occurrences are removed, and matches
    never cross document boundaries. ``kept`` is binary because a span may end inside a character.
    ``docs`` is read four times.

    Nothing is removed from null, empty or short texts, and a null text yields an empty ``kept``.
    Texts are searched without truncation. Duplicate rows count as repeated text regardless of id,
    including null ids. Empty input returns an empty result. Existing ``removed`` and ``kept``
    columns are replaced.
    """
    spans = find_repeated_spans(docs, min_bytes, **size_options)
    packed_df = documents.select_with_row_key(docs, documents.pack_row())
    joined_df = join_on_keys(
        packed_df, spans, ROW_KEY, "left", nulls_match=True
    ).select(
        ROW_STRUCT,
        F.coalesce(F.col(ROW_STRUCT)["text"], F.lit("")).cast("binary").alias("bytes"),
        F.coalesce("removed", F.array().cast(_SPANS_TYPE)).alias("removed"),
    )
    return documents.unpack_rows(
        joined_df, "removed", kept=_remove_spans(F.col("bytes"), F.col("removed"))
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 4 * 1024**2,
    buffer_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Return the row key and sorted maximal spans (``removed``) of each document with repeats.

    Each shard indexes up to roughly ``shard_bytes`` of text. Each of its buffers holds
    ``buffer_bytes`` in memory and spills the rest to a file in the shared scratch folder.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    texts = documents.select_with_row_key(docs, documents.text().alias("text"))
    with enable_shuffle_cleanup(spark):
        pieces = materialize(
            _find_candidate_pieces(_build_balanced_pieces(texts, min_bytes))
        )
        pieces_to_index = pieces.filter("indexed")
        total_bytes = pieces_to_index.agg(F.sum("length")).first()[0] or 0
        num_shards = max(shuffle_partitions(spark), -(-total_bytes // shard_bytes))
        search_shard = partial(
            _find_repeated_spans,
            window=min_bytes,
            folder=SharedPath(spark, create_scratch_folder(spark, "tapes")).uri(),
            buffer_bytes=buffer_bytes,
        )
        duplicate_spans = pieces.filter("copied").select(
            *ROW_KEY, "start", (F.col("start") + F.col("length")).alias("end")
        )
        sharded_pieces = _attach_piece_bytes(pieces_to_index, texts).repartition(
            num_shards, "anchor"
        )
        matched_spans = sharded_pieces.mapInArrow(search_shard, duplicate_spans.schema)
        return materialize(_merge_spans(matched_spans.unionByName(duplicate_spans)))


def _build_balanced_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into pieces, rekeying to avoid skew. ``copied`` flags known duplicates.

    An anchor shared by many distinct pieces, such as one in a boilerplate line, is replaced by one
    anchor per window. Duplicates of a hot piece are salted, and one representative keeps the
    original anchor so that other pieces can still match it.
    """

    def split_texts(df: DataFrame, hot_anchors: np.ndarray) -> DataFrame:
        broadcast_anchors = documents.broadcast_model(
            texts.sparkSession, np.sort(hot_anchors)
        )
        return documents.flat_map_texts(
            df,
            lambda chunk: split_into_pieces(chunk, window, broadcast_anchors.value),
            PIECE_SCHEMA,
        )

    sample = materialize(texts.sample(_SAMPLED_SHARE, seed=0))
    distinct_count = F.count_distinct("digest").alias("count")
    anchor_counts = (
        split_texts(sample, np.empty(0, np.int64)).groupBy("anchor").agg(distinct_count)
    )
    hot_anchors = _find_hot_keys(anchor_counts).toArrow()["anchor"].to_numpy()

    grouped_pieces = split_texts(sample, hot_anchors).groupBy("anchor", "digest")
    hot_pieces = _find_hot_keys(
        grouped_pieces.agg(
            F.count("*").alias("count"), F.min(F.struct("*")).alias("example")
        )
    )
    known_duplicates = hot_pieces.select(
        "anchor", "digest", F.lit(True).alias("copied")
    )
    salted_anchor = F.xxhash64(*ROW_KEY, "start", F.spark_partition_id())
    return (
        split_texts(texts, hot_anchors)
        .join(F.broadcast(known_duplicates), ["anchor", "digest"], "left")
        .withColumn(
            "anchor", F.when(F.col("copied"), salted_anchor).otherwise(F.col("anchor"))
        )
        .fillna(False, ["copied"])
        .unionByName(hot_pieces.select("example.*", F.lit(True).alias("copied")))
    )


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    key_counts = materialize(key_counts)
    total = key_counts.agg(F.sum("count")).first()[0] or 0
    max_hot_keys = shuffle_partitions(key_counts.sparkSession) * _HOT_KEYS_PER_PARTITION
    return key_counts.filter(
        F.col("count") >= max(_MIN_SAMPLE_COUNT, total / max_hot_keys)
    )


def _find_candidate_pieces(pieces: DataFrame) -> DataFrame:
    """Return pieces that have an exact duplicate (``copied``) or need indexing (``indexed``)."""
    anchor_window = Window.partitionBy("anchor")
    digest_window = Window.partitionBy("anchor", "digest")
    is_first = F.row_number().over(digest_window.orderBy(*ROW_KEY, "start")) == 1
    return (
        pieces.withColumn("anchors", F.sum("anchors").over(anchor_window))
        .filter((F.col("anchors") > 1) | F.col("copied"))
        .withColumn("copied", F.col("copied") | (F.count("*").over(digest_window) > 1))
        .withColumn("indexed", is_first & ~F.min("copied").over(anchor_window))
        .filter(F.col("copied") | F.col("indexed"))
        .select(*ROW_KEY, "start", "length", "anchor", "copied", "indexed")
    )


def _attach_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    pieces_by_doc = pieces.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("anchor", "start", "length")).alias("pieces")
    )
    binary_texts = texts.withColumn("text", F.col("text").cast("binary"))

    def with_bytes(piece: Column) -> Column:
        return piece.withField(
            "bytes", F.substring("text", piece["start"] + 1, piece["length"])
        )

    joined_df = join_on_keys(
        binary_texts, materialize(pieces_by_doc), ROW_KEY, "inner", nulls_match=True
    )
    return joined_df.select(*ROW_KEY, F.inline(F.transform("pieces", with_bytes)))


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int, folder: str, buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans found among the pieces of one shard."""
    batches = list(batches)
    if not batches:
        return
    pieces = pa.concat_batches(batches)
    offsets = lengths_to_offsets(pieces["length"].to_numpy() + 1)
    is_repeat_start = np.zeros(offsets[-1], bool)
    previous_suffix = np.zeros(1, np.int64)
    piece_bytes = pieces["bytes"].to_pylist()
    for rows in iter_sorted_suffixes(
        piece_bytes, window, folder, buffer_bytes, shortest=window
    ):
        suffixes = np.concatenate([previous_suffix, rows.suffix])
        matches = np.flatnonzero(rows.common >= window)
        is_repeat_start[suffixes[matches]] = is_repeat_start[suffixes[matches + 1]] = (
            True
        )
        previous_suffix = suffixes[-1:]

    starts, ends = find_runs(is_repeat_start)
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = pieces["start"].to_numpy()[piece_indices] - offsets[piece_indices]
    spans = pieces.select(ROW_KEY).take(piece_indices)
    spans = spans.append_column("start", pa.array(starts + shift, pa.int32()))
    yield spans.append_column("end", pa.array(ends + shift + window - 1, pa.int32()))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(F.get(starts, index + 1) > F.get(ends, index), F.lit(True))

    merged_spans = F.arrays_zip(
        F.filter(starts, lambda _, index: has_gap_after(index - 1)),
        F.filter(ends, lambda _, index: has_gap_after(index)),
    )
    return (
        spans.groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .withColumns(
            {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
        )
        .select(*ROW_KEY, merged_spans.cast(_SPANS_TYPE).alias("removed"))
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Return ``text_bytes`` with ``spans`` removed. The spans must be sorted."""
    kept_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text_bytes)),
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.array_join(kept_segments, "").cast("binary")
