"""Detect near-duplicate documents with SimHash (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated first. The top levels of the trees are built from a bounded sample,
and their leaves define overlapping shards. Each shard builds its subtree in one task and emits one
edge per fingerprint instead of all pairs. The sample only affects shard balance: the groups are
exact for any sample.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm import documents, vantage
from tillroll.llm.documents import ROW_KEY
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.settings import shuffle_partitions
from tillroll.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

_FINGERPRINTS_PER_SHARD = 1_000_000
_SAMPLES_PER_SHARD = 32
# Caps the sample used to build the top levels of the trees, which bounds their broadcast size.
_MAX_SAMPLES = 1 << 18
_BATCHES_PER_ROUTING_CHUNK = 50


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased before hashing.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's row key, ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints within a Hamming distance of ``max_distance`` are connected. ``component_id`` is
    the smallest id in the connected component, and ``is_first`` flags the document with that id.
    Null ids sort last, and ties are broken by text hash.

    A text shorter than a shingle is treated as one shingle. Null and blank texts have fingerprint 0
    and are matched like any other. Long texts are not truncated. Duplicate rows produce duplicate
    results, empty input returns an empty result, and other columns are ignored.
    """
    fingerprint_udf = documents.make_text_udf(
        docs.sparkSession,
        lambda texts: [fingerprint(text, shingle_words) for text in texts],
        "long",
    )
    fingerprints = materialize(
        documents.select_with_row_key(
            docs, fingerprint_udf("text").alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_null"), *ROW_KEY)
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    components = find_fingerprint_components(
        distinct_df.select("fingerprint"), max_distance
    )
    duplicates = materialize(
        lookup_join(distinct_df, components, "fingerprint")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_min_keys = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("first"))
    )
    canonical_lookup = materialize(
        lookup_join(duplicates.drop("first"), component_min_keys, "component").drop(
            "component"
        )
    )
    canonical_key = F.coalesce("first", sort_key)
    return lookup_join(fingerprints, canonical_lookup, "fingerprint").select(
        *ROW_KEY,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the first document of each ``find_near_duplicate_groups`` group, with all columns.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return documents.filter_and_deduplicate(docs, groups, "is_first")


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``fingerprint`` that has a near duplicate, with its connected ``component``.

    The input must be materialized and contain distinct fingerprints.
    """
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    num_shards = max(shuffle_partitions(spark), count // _FINGERPRINTS_PER_SHARD)
    sample_size = min(
        num_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES, count // _SAMPLES_PER_SHARD
    )
    sample = fingerprints.sample(sample_size / max(count, 1), seed=0).toArrow()
    routing_tree = vantage.build_tree(
        _get_sorted_fingerprints(sample),
        max_distance,
        max(sample_size // num_shards, 4),
    )
    broadcast_tree = documents.broadcast_model(
        spark, (routing_tree, [leaf.part for leaf in routing_tree.leaves()])
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, _ = broadcast_tree.value
        while chunk := list(islice(batches, _BATCHES_PER_ROUTING_CHUNK)):
            for leaf, members in tree.route(
                _get_sorted_fingerprints(pa.Table.from_batches(chunk))
            ):
                shard_ids = np.full(len(members), leaf.number, np.int32)
                yield pa.record_batch(
                    {"shard": shard_ids, "fingerprint": members.view(np.int64)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        _, leaf_parts = broadcast_tree.value
        members = _get_sorted_fingerprints(shard)
        roots = vantage.find_component_roots(
            members, max_distance, leaf_parts[shard["shard"][0].as_py()]
        )
        is_non_root = roots != members
        return pa.table(
            {
                "a": members[is_non_root].view(np.int64),
                "b": roots[is_non_root].view(np.int64),
            }
        )

    edges = (
        fingerprints.mapInArrow(route_to_shards, "shard int, fingerprint long")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "a long, b long")
    )
    return connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _get_sorted_fingerprints(table: pa.Table) -> np.ndarray:
    return np.sort(table["fingerprint"].to_numpy().view(np.uint64))
