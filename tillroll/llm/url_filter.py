"""Classify URLs with allow/block rules, falling back to character n-gram models.

One model is trained on accepted URLs and another on rejected URLs. Each URL is scored by its
per-byte log-likelihood ratio. Platt scaling (Platt, 1999), fitted on held-out URLs, converts that
ratio to a probability.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.llm import documents
from tillroll.llm.attention import sigmoid
from tillroll.llm.markov import MarkovModel, StoredModel, count_ngrams
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_NUM_FOLDS = 5
# Round ratios to 0.01 for calibration, so their histogram has at most a few thousand rows.
_RATIO_DIGITS = 2
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 100


class Rule(NamedTuple):
    """An allow/block rule that matches a host, including subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Both character models, plus coefficients that map their log ratio to rejection log-odds."""

    # Both models must be of the same type: in-memory or stored.
    accepted: MarkovModel | StoredModel
    rejected: MarkovModel | StoredModel
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host``, ``path``, longest matching ``rule`` and its ``verdict`` for each ``url``.

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. Block rules win ties on length.
    If no rule matches, ``rule`` and ``verdict`` are null.
    """

    def extract_url_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit("")
        )

    def when_rule_matches(rule: Rule, value: str) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        return F.when(host_matches & F.col("path").startswith(rule.path), value)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    null_string = F.lit(None).cast("string")
    host = F.translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return pages.withColumns({"host": host, "path": extract_url_part(2)}).withColumns(
        {
            "rule": F.coalesce(
                *[
                    when_rule_matches(rule, rule.host + rule.path)
                    for rule in sorted_rules
                ],
                null_string,
            ),
            "verdict": F.coalesce(
                *[when_rule_matches(rule, rule.verdict) for rule in sorted_rules],
                null_string,
            ),
        }
    )


def fit_url_model(
    labelled_df: DataFrame, order: int = 5, max_grams: int = 500_000
) -> UrlModel:
    """Fit a classifier on ``url`` and ``verdict``, using an 80/20 training/calibration split.

    Each model keeps all of its repeated n-grams. The models are broadcast if neither exceeds
    ``max_grams``; otherwise they stay in scratch storage and scoring uses joins, with the same
    results. Rows with a null URL or verdict are ignored. Duplicate URLs are counted each time and
    always land in the same fold. If either class has too little data to fit a model, every
    probability is 0.5.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = materialize(
        valid_df.select(
            F.col("url").alias("text"),
            (F.col("verdict") == BLOCK).alias("rejected"),
            (F.pmod(F.xxhash64("url"), F.lit(_NUM_FOLDS)) == 0).alias("calibrates"),
        )
    )
    train_df = examples.filter("NOT calibrates")
    accepted_model, rejected_model = run_concurrently(
        spark,
        lambda: count_ngrams(train_df.filter("NOT rejected"), order),
        lambda: count_ngrams(train_df.filter("rejected"), order),
    )
    model_sizes = accepted_model.rows.count(), rejected_model.rows.count()
    if max(model_sizes) <= max_grams:
        accepted_model = accepted_model.collected()
        rejected_model = rejected_model.collected()
    if min(model_sizes) == 0:
        return UrlModel(accepted_model, rejected_model, slope=0.0)
    holdout_df = _with_log_ratio(
        examples.filter("calibrates"), UrlModel(accepted_model, rejected_model), "text"
    )
    rounded_ratio = F.round("log_ratio", _RATIO_DIGITS)
    histogram = sorted(holdout_df.groupBy(rounded_ratio, "rejected").count().collect())
    return UrlModel(
        accepted_model,
        rejected_model,
        *_calibrate(*np.array(histogram, float).reshape(-1, 3).T),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add ``log_ratio`` and ``block_probability``, and fill in null verdicts.

    URLs that match no rule are blocked if their probability exceeds ``threshold``. If ``model`` is
    omitted, one is fitted on the pages labelled by the rules.

    Null URLs are treated as empty strings, and long URLs are not truncated. Duplicate rows get the
    same verdict. Empty input returns an empty result. Input columns that share a name with an
    output column are overwritten.
    """
    labelled_df = apply_rules(pages, rules)
    model = model or fit_url_model(labelled_df)
    log_odds = F.col("log_ratio") * model.slope + model.intercept
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        _with_log_ratio(labelled_df, model, "url")
        .withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
    )


def _with_log_ratio(df: DataFrame, model: UrlModel, url_col: str) -> DataFrame:
    """Add ``log_ratio`` using broadcast models, or by joining distinct URLs to stored models."""
    if isinstance(model.accepted, MarkovModel):
        return df.withColumn("log_ratio", _log_ratio(df.sparkSession, model, url_col))
    text = F.coalesce(url_col, F.lit("")).alias("text")
    join_key = F.unhex(F.sha2(text, 256)).alias("key")
    urls = materialize(df.select(join_key, text).distinct())
    accepted_scores, rejected_scores = (
        materialize(stored_model.mean_log_probabilities(urls)).withColumnRenamed(
            "mean_log", name
        )
        for name, stored_model in (
            ("accepted", model.accepted),
            ("rejected", model.rejected),
        )
    )
    log_ratio = (F.col("rejected") - F.col("accepted")).alias("log_ratio")
    log_ratios = materialize(
        accepted_scores.join(rejected_scores, "key").select("key", log_ratio)
    )
    scored_df = lookup_join(
        df.select(join_key, documents.pack_row()), log_ratios, "key"
    )
    return documents.unpack_rows(scored_df, "log_ratio")


def _log_ratio(spark: SparkSession, model: UrlModel, url_col: str) -> Column:
    model_broadcast = documents.broadcast_model(spark, model)

    def compute_log_ratios(urls: list[bytes]) -> np.ndarray:
        url_model = model_broadcast.value
        return url_model.rejected.mean_log_probability(
            urls
        ) - url_model.accepted.mean_log_probability(urls)

    return documents.make_text_udf(spark, compute_log_ratios, "double")(url_col)


def _calibrate(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit logistic regression by damped Newton steps, with a weak L2 prior on the identity map."""
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    prior = np.array([1.0, 0.0])

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, features @ weights) - labels * (features @ weights)
        return counts @ log_loss + _PRIOR_STRENGTH * np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(2), gradient)
        weights = min(
            (weights - step / 4**exponent for exponent in range(6)), key=compute_loss
        )
        if np.abs(step).max() < 1e-7:
            break
    return weights.tolist()
