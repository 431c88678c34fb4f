"""Tests that the attention model learns low-quality passages from document-level labels."""

import numpy as np
import pytest

from tests.llm.corpus import (
    colliding_columns_preserved,
    make_docs,
    make_docs_from_texts,
    make_edge_case_docs,
    make_edge_case_rows,
    generate_text,
)
from tillroll.llm import attention, quality
from tillroll.llm.passages import PASSAGE_WORDS, encode_passages
from tillroll.llm.queries import attention_quality

LABELS_SCHEMA = "doc_id long, quality int"


def generate_passages(seed: int, num_passages: int, corrupt_index: int | None) -> bytes:
    """Generate synthetic text, optionally corrupting the passage at ``corrupt_index``."""
    parts = [
        generate_text((seed, index), PASSAGE_WORDS) for index in range(num_passages)
    ]
    if corrupt_index is not None:
        parts[corrupt_index] = parts[corrupt_index].upper().replace(" ", "!! ")
    return " ".join(parts).encode()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    initial_weights = attention.init_weights(5, rng)
    weights = {
        name: rng.normal(size=value.shape) / 2
        for name, value in initial_weights.items()
    }

    def loss(overrides: dict) -> float:
        score = attention.forward(weights | overrides, instances, sizes).score
        return -np.mean(np.log(np.where(labels, score, 1 - score)))

    for name, gradient in attention.compute_gradients(
        weights, instances, sizes, labels
    ).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_attention_finds_corrupt_passage_at_end_of_long_text():
    texts = [generate_passages(n, 6, n % 6 if n % 5 < 2 else None) for n in range(150)]
    labels = np.array([n % 5 >= 2 for n in range(150)], float)
    model = attention.train(*encode_passages(texts), labels)
    result = model.run(
        *encode_passages(
            [generate_passages(-1, 30, 29), generate_passages(-1, 30, None)]
        )
    )
    assert result.score[0] < 0.5 < result.score[1]
    assert result.attention[:30].argmax() == 29


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        b"",
        b"go go go go",
        b"go go",
        b" \n",
        generate_passages(1, 3, 1),
        b"\xff broken",
        b"go",
    ]
    batch_features, counts = encode_passages(texts)
    assert counts.tolist() == [1, 1, 1, 1, 3, 1, 1]
    assert np.array_equal(
        batch_features, np.vstack([encode_passages([text])[0] for text in texts])
    )


def test_edge_case_rows(strained):
    docs = make_edge_case_docs(strained)
    labelled = [
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 1),
        (5, 1),
        (6, 1),
        (7, None),
        (None, 1),
        (99, 0),
    ]
    model = quality.fit_quality_model(
        docs, strained.createDataFrame(labelled, LABELS_SCHEMA)
    )
    scored = quality.score_quality(
        docs.withColumnRenamed("lang", "score"), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    filtered = quality.filter_by_quality(docs, model).collect()
    assert {row.doc_id for row in filtered} - {7} == {
        4,
        5,
        6,
        None,
    } and colliding_columns_preserved(filtered)


def test_empty_tables(spark):
    model = quality.fit_quality_model(
        make_docs(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert quality.score_quality(make_docs(spark, []), model).collect() == []
    assert (
        quality.score_quality(make_docs(spark, [(1, "any")]), model).first().score
        == 0.5
    )


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored = attention_quality(spark, medium_dir)
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.95
        )

    flip_expr = (
        "if(crc32(cast(doc_id AS string)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    rescored = dict(
        attention_quality(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rescored == pytest.approx(dict(scored.select("doc_id", "score").collect()))


def test_longest_documents_are_dropped_when_sample_exceeds_max_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality.attention, "train", lambda _, counts, *args: counts.tolist()
    )
    docs = make_docs_from_texts(
        spark,
        [
            generate_text("long", 20_000),
            generate_text("short", 10),
            None,
            generate_text("brief", 10),
        ],
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(4)], LABELS_SCHEMA)
    assert quality.fit_quality_model(docs, labels, max_passages=10) == [1, 1, 1]
