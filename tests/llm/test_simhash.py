"""Tests SimHash against a reference and vantage-point trees against all-pairs comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64

from tests.llm.corpus import colliding_columns_preserved, make_docs, make_edge_case_docs
from tillroll.llm import simhash, vantage
from tillroll.llm.queries import simhash_groups
from tillroll.sources.raw import read_raw


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        next_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def build_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def make_edge_case_fingerprints(max_distance: int) -> np.ndarray:
    """Build chains with Hamming steps at or just above ``max_distance``, plus a dense cluster."""
    rng = np.random.default_rng(max_distance)
    fingerprints = []
    for value in rng.integers(0, 2**64, 400, np.uint64).tolist():
        for _ in range(5):
            flipped_bits = rng.choice(64, max_distance + rng.integers(2), replace=False)
            value ^= sum(1 << bit for bit in flipped_bits.tolist())
            fingerprints.append(value)
    dense_cluster = rng.integers(0, 2**64, 900, np.uint64) & np.uint64(
        0x0421_0843_1084_2109
    )
    return np.unique(np.concatenate([np.array(fingerprints, np.uint64), dense_cluster]))


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a B\tc", "É b c d É", "a\xa0b\x1cc d e f", "x y " * 20_000],
    ids=lambda text: text[:12],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("leaf_size", [3, 192])
@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_tree_components_match_brute_force(monkeypatch, max_distance, leaf_size):
    monkeypatch.setattr(vantage, "_LEAF_SIZE", leaf_size)
    fingerprints = make_edge_case_fingerprints(max_distance)
    expected = propagate_min_labels(
        build_adjacency_matrix(fingerprints, max_distance), fingerprints
    )
    assert (vantage.find_component_roots(fingerprints, max_distance) == expected).all()


def test_trees_prune_most_pairs():
    fingerprints = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    )
    leaves = [
        members
        for _, members in vantage.build_tree(fingerprints, 4, 192).route(fingerprints)
    ]
    assert max(map(len, leaves)) <= 192
    assert sum(len(members) ** 2 for members in leaves) < 0.03 * len(fingerprints) ** 2


def test_sharded_components_match_brute_force(spark):
    fingerprints = make_edge_case_fingerprints(4)
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))
    component_ids = dict(simhash.find_fingerprint_components(df, 4).collect())
    actual = [
        component_ids.get(value, value)
        for value in fingerprints.view(np.int64).tolist()
    ]
    expected = propagate_min_labels(
        build_adjacency_matrix(fingerprints, 4), fingerprints
    ).tolist()
    assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))


def test_edge_case_rows_deduplicate_to_one_per_group(strained):
    docs = make_edge_case_docs(strained)
    near_duplicates = docs.filter("doc_id = 4").replace(4, 9, "doc_id")
    near_duplicates = near_duplicates.withColumn(
        "text", near_duplicates.text.substr(30, 10**7)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs.union(near_duplicates))
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and colliding_columns_preserved(rows)
    assert sorted(row.doc_id or 0 for row in rows) == [0, 0, 1, 4, 5, 6, 6, 7]


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(make_docs(spark, [])).collect() == []


def test_sample_tables(spark, small_dir):
    docs = read_raw(spark, small_dir, "documents").orderBy("doc_id").collect()
    fingerprints = np.array([reference_simhash(doc.text) for doc in docs], np.uint64)
    ids = np.array([doc.doc_id for doc in docs])
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        propagate_min_labels(build_adjacency_matrix(fingerprints, 4), ids),
    )
    assert sorted(map(tuple, simhash_groups(spark, small_dir).collect())) == list(
        expected
    )
