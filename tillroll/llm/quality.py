"""Attention-based quality classifier that learns passage weights from document-level labels."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import attention, documents
from tillroll.llm.attention import AttentionModel
from tillroll.llm.bounds import hash_sample
from tillroll.llm.characters import lengths_to_offsets
from tillroll.llm.passages import NUM_FEATURES, encode_passages
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    seed: int = 0,
    max_passages: int = 200_000,
) -> AttentionModel:
    """Train a model on the full text of at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Documents are sampled by a
    seeded hash of the id, so the model doesn't depend on partitioning. Labels with a null id, a
    null value or no matching document are ignored, and duplicate labels are averaged. Documents are
    deduplicated by id, keeping the first text in byte order. With no examples, every score is 0.5.

    Training runs on the driver, so the longest documents are dropped if the sample exceeds
    ``max_passages`` passages in total.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    avg_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    )
    matched_labels = materialize(
        lookup_join(docs.select("doc_id"), avg_labels, "doc_id", "inner").distinct()
    )
    sampled_labels = materialize(
        hash_sample(matched_labels, max_documents, seed, "doc_id")
    )
    examples = (
        lookup_join(docs.select("doc_id", "text"), sampled_labels, "doc_id", "inner")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    encode_udf = documents.make_text_udf(
        docs.sparkSession, _encode_flat_features, "array<float>"
    )
    features_df = materialize(
        examples.select("doc_id", "label", encode_udf("text").alias("features"))
    )
    training_table = (
        _limit_to_passage_budget(features_df, max_passages).toArrow().sort_by("doc_id")
    )
    features = training_table["features"].combine_chunks()
    return attention.train(
        features.flatten().to_numpy().reshape(-1, NUM_FEATURES),
        features.value_lengths().to_numpy() // NUM_FEATURES,
        training_table["label"].to_numpy(),
        seed,
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a ``score`` column: the probability, from 0 to 1, that the text is labelled good.

    The score uses every passage of the text, without truncation, and depends only on the text.
    Nulls in other columns and duplicate rows have no effect. A null or blank text is scored as one
    empty passage. Empty input returns an empty result. An existing ``score`` column is replaced.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose ``score_quality`` score is at least ``threshold``."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: AttentionModel) -> Column:
    score_udf = documents.make_text_udf(
        docs.sparkSession,
        lambda texts: model.run(*encode_passages(texts)).score,
        "double",
    )
    return score_udf("text")


def _limit_to_passage_budget(features_df: DataFrame, max_passages: int) -> DataFrame:
    # The global window and broadcast stay small: the sample is bounded and features are excluded.
    sizes = features_df.select("doc_id", F.size("features").alias("size"))
    running_totals = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("size", "doc_id"))
    )
    within_budget_df = running_totals.filter(
        F.col("total") <= max_passages * NUM_FEATURES
    )
    return features_df.join(F.broadcast(within_budget_df), "doc_id", "semi")


def _encode_flat_features(texts: list[bytes]) -> list[np.ndarray]:
    features, passage_counts = encode_passages(texts)
    return np.split(
        features.ravel(), lengths_to_offsets(passage_counts)[1:-1] * NUM_FEATURES
    )
