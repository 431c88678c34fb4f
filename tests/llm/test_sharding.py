"""Tests for Hilbert curve indexing, shard balance and completeness, and file pruning."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import colliding_columns_preserved, make_docs, make_edge_case_docs
from tests.support import bag, list_data_files
from tillroll.llm.hilbert import hilbert_index
from tillroll.llm.queries import SHARD_DIMENSIONS, hilbert_shards
from tillroll.llm.sharding import ShardedCorpus, assign_shards
from tillroll.sources.raw import read_raw


def validate_and_group_by_shard(rows: list) -> dict[int, list]:
    """Group rows by shard, asserting that slots are contiguous and in Hilbert curve order."""
    ordered = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve for row in ordered] == sorted(row.curve for row in rows)
    shards = defaultdict(list)
    for row in ordered:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "'text' AS text", "id % 64 AS year", "exp(id div 64) AS score"
    )
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.write(assign_shards(docs, ["year", "score"], 50, "rows"), ["year", "score"])
    assert {
        len(rows)
        for rows in validate_and_group_by_shard(corpus.read().collect()).values()
    } == {81, 82}
    for name, bounds in {"year": (20, 23), "score": (1, 25)}.items():
        filtered_df = corpus.read({name: bounds})
        assert bag(filtered_df, *docs.columns) == bag(
            docs.filter(F.col(name).between(*bounds))
        )
        assert (
            len(filtered_df.inputFiles()) < len(list_data_files(tmp_path / "data")) / 3
        )
    assert corpus.read({"year": (99, 100)}).collect() == []


def test_identical_rows_are_balanced_across_shards(spark):
    docs = make_docs(spark, [(1, "same", "en", "web")] * 100)
    shards = validate_and_group_by_shard(
        assign_shards(docs, SHARD_DIMENSIONS, 8).collect()
    )
    assert Counter(map(len, shards.values())) == {12: 4, 13: 4}


def test_edge_case_rows_round_trip(strained, tmp_path):
    docs = make_edge_case_docs(strained).withColumn("Shard", F.lit("replaced"))
    corpus = ShardedCorpus(strained, str(tmp_path))
    corpus.write(assign_shards(docs, SHARD_DIMENSIONS, 3), SHARD_DIMENSIONS)
    rows = corpus.read().collect()
    assert set(validate_and_group_by_shard(rows)) <= {
        0,
        1,
        2,
    } and colliding_columns_preserved(rows)
    assert Counter(tuple(row[:5]) for row in rows) == bag(docs, *docs.columns[:5])


def test_empty_table(spark, tmp_path):
    make_docs(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert hilbert_shards(spark, str(tmp_path)).collect() == []


def test_sample_tables(spark, medium_dir):
    docs = read_raw(spark, medium_dir, "documents").collect()
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    rows = hilbert_shards(spark, medium_dir).collect()
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in texts.items()
    ]
    assert sorted(tuple(row[:3]) for row in rows) == sorted(expected)
    sizes = np.array(
        [
            sum(row["size"] for row in shard_rows)
            for shard_rows in validate_and_group_by_shard(rows).values()
        ]
    )
    assert len(sizes) == 8
    assert np.abs(sizes - sizes.mean()).max() <= max(row["size"] for row in rows)
