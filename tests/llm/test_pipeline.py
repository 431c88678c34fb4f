"""Test the output of each pipeline stage on sample, edge-case and empty tables."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import colliding_columns_preserved, make_docs, make_edge_case_docs
from tests.support import bag
from tillroll.concurrency import run_concurrently
from tillroll.sources.raw import read_raw
from tillroll.sources.scratch import materialize


def test_stage_outputs_on_sample_tables(spark, medium_dir, monkeypatch):
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    result = corpus_pipeline.run(spark, medium_dir)
    docs = read_raw(spark, medium_dir, "documents")
    assert [df.dtypes for df in stage_outputs[:-1]] == [docs.dtypes] * 4
    filtered, deduped, decontaminated, mixed = map(bag, stage_outputs[:-1])

    labels = dict(
        read_raw(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    accepted_ids = {row[0] for row in filtered}
    assert sum(
        (doc_id in accepted_ids) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)

    first_row_by_text = {row[1]: row for row in sorted(filtered, reverse=True)}
    assert set(deduped) <= set(first_row_by_text.values())
    assert len(deduped) > 0.9 * len(first_row_by_text)

    items = [item.text for item in read_raw(spark, medium_dir, "benchmark").collect()]
    assert set(decontaminated) == {
        row for row in deduped if not any(item in row[1] for item in items)
    }
    assert (
        set(mixed) < set(decontaminated) < set(deduped) and 1 < max(mixed.values()) <= 3
    )

    assert bag(result, *docs.columns) == mixed
    assert set(bag(result, "shard")) == {(shard,) for shard in range(8)}


def test_each_stage_handles_edge_case_and_empty_tables(spark, small_dir):
    docs = materialize(make_edge_case_docs(spark))
    input_rows = bag(docs)

    def check_stage(stage) -> None:
        rows = materialize(stage(spark, docs, small_dir)).collect()
        assert rows and colliding_columns_preserved(rows)
        assert set(Counter(tuple(row[: len(docs.columns)]) for row in rows)) <= set(
            input_rows
        )
        assert (
            materialize(stage(spark, make_docs(spark, []), small_dir)).collect() == []
        )

    run_concurrently(
        spark,
        *[lambda fn=stage: check_stage(fn) for _, stage in corpus_pipeline.STAGES]
    )
