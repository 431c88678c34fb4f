"""Test that the digest index keeps the first copy of a text across batches, sessions and replays."""

from contextlib import closing

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    colliding_columns_preserved,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    make_edge_case_rows,
)
from tests.support import assert_matches_sql, bag, list_data_files, get_physical_plan
from tillroll.definitions import load_sql_definition
from tillroll.llm.digest_index import DigestIndex, text_digest
from tillroll.llm.queries import digest_index_dedup


def add_and_collect_decisions(index: DigestIndex, docs) -> dict:
    return {row.doc_id: (row.keep_id, row.kept) for row in index.add(docs).collect()}


def test_deduplicates_later_batches_against_persisted_index(spark, tmp_path):
    batch_1 = make_docs(
        spark, [(5, "a b"), (3, "a \t\nb"), (4, "a b "), (6, "A b"), (7, "a\xa0b")]
    )
    batch_2 = make_docs(spark, [(1, "a\rb"), (9, "new"), (8, "new")])
    expected = {5: (3, False), 3: (3, True), 4: (4, True), 6: (6, True), 7: (7, True)}
    with closing(DigestIndex(spark, str(tmp_path), buckets=4)) as index:
        assert add_and_collect_decisions(index, batch_1) == expected

    reopened = DigestIndex(spark, str(tmp_path))
    assert reopened.buckets == 4
    assert add_and_collect_decisions(reopened, batch_2) == {
        1: (3, False),
        8: (8, True),
        9: (8, False),
    }
    assert add_and_collect_decisions(reopened, batch_1) == expected
    assert reopened.entries().count() == 5


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    docs = make_docs_from_texts(spark, map(str, range(300)))
    index.add(docs)
    files = [
        pq.read_table(file)["digest"].to_pylist() for file in list_data_files(tmp_path)
    ]
    assert len(files) == 5 and all(digests == sorted(digests) for digests in files)
    plan = get_physical_plan(index.unknown(docs.select(text_digest().alias("digest"))))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == plan.count("Sort [") == 1


@pytest.mark.parametrize("buckets", [None, 5])
def test_compaction_writes_one_sorted_file_per_bucket(spark, tmp_path, buckets):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for count in (100, 200):
        index.add(make_docs_from_texts(spark, map(str, range(count))))
    for _ in range(2):
        compacted = index.compact_into(str(tmp_path / "compact"), buckets)
    files = [
        pq.read_table(file)["digest"].to_pylist()
        for file in list_data_files(tmp_path / "compact")
    ]
    assert len(files) == (buckets or 2) and all(
        digests == sorted(digests) for digests in files
    )
    assert sorted(compacted.entries().collect()) == sorted(index.entries().collect())
    next_batch = make_docs(spark, [(900, "150"), (901, "new")])
    assert add_and_collect_decisions(compacted, next_batch) == {
        900: (150, False),
        901: (901, True),
    }


def test_deduplicate_preserves_all_columns(strained, tmp_path):
    index = DigestIndex(strained, str(tmp_path))
    assert index.deduplicate(make_docs(strained, [])).collect() == []
    index.add(make_docs(strained, [(99, " ")]))
    rows = index.deduplicate(make_edge_case_docs(strained)).collect()
    expected = {row for row in make_edge_case_rows() if row[0] not in (2, 3)}
    assert len(rows) == len(expected) and {tuple(row[:4]) for row in rows} == expected
    assert colliding_columns_preserved(rows)


def test_edge_case_rows(strained, tmp_path):
    decisions = bag(
        DigestIndex(strained, str(tmp_path))
        .add(make_edge_case_docs(strained))
        .drop("digest")
    )
    dropped = {row: count for row, count in decisions.items() if not row[2]}
    assert dropped == {(2, 1, False): 1, (5, 5, False): 1}
    assert decisions.total() == len(make_edge_case_rows())


def test_query_matches_sql_definition(spark, small_dir, tmp_path):
    make_edge_case_docs(spark).write.parquet(str(tmp_path / "odd/documents.parquet"))
    make_docs(spark, []).write.parquet(str(tmp_path / "empty/documents.parquet"))
    for folder in (small_dir, str(tmp_path / "odd"), str(tmp_path / "empty")):
        result = digest_index_dedup(spark, folder)
        assert_matches_sql(result, load_sql_definition("digest_index_dedup"), folder)
