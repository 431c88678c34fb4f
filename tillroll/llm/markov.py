"""Byte-level variable-order Markov models, trained in Spark with Witten-Bell smoothing.

An n-gram (a symbol and its preceding context) is packed into one integer, with the last symbol in
the lowest bits. No symbol is 0, so n-grams of different lengths never collide.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import documents
from tillroll.llm.bounds import count_cutoff
from tillroll.llm.characters import lengths_to_offsets, expand_spans
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

MAX_ORDER = 6
_SYMBOL_BITS = 9
# Bytes map to symbols 1 to 256. This symbol left-pads each text and is predicted at its end.
_BOUNDARY_SYMBOL = 257
# Pseudocounts given to the shorter context per distinct symbol seen after a context. Character
# models need more smoothing than the classic count of 1 (Carpenter, 2005).
ESCAPE_COUNTS = 6


@dataclass(frozen=True)
class MarkovModel:
    """An in-memory model of sorted n-grams and sorted contexts.

    ``shares`` holds the discounted n-gram probabilities and ``escapes`` the escape probability of
    each context.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def mean_log_probability(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's log-likelihood, averaged over its bytes and the end-of-text symbol."""
        ngrams, lengths = _extract_max_order_ngrams(texts, self.order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        log_probs = np.log(self.probabilities(unique_ngrams))[inverse]
        return np.add.reduceat(log_probs, lengths_to_offsets(lengths)[:-1]) / lengths

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol, interpolated over known contexts."""
        result = np.full(len(ngrams), 1 / _BOUNDARY_SYMBOL)
        for suffixes in _ngrams_by_order(ngrams, self.order):
            escape = _lookup_sorted(
                self.contexts, self.escapes, suffixes >> _SYMBOL_BITS, missing=1.0
            )
            result = (
                _lookup_sorted(self.grams, self.shares, suffixes, missing=0.0)
                + escape * result
            )
        return result


@dataclass(frozen=True)
class StoredModel:
    """A model of any size in scratch storage, as ``rows`` of ``gram``, ``times`` and ``share``."""

    order: int
    rows: DataFrame

    def collected(self) -> MarkovModel:
        """Collect the model to the driver. It must fit in memory."""
        ngrams_df = self.rows.select("gram", "share")
        ngrams, probs = (
            column.to_numpy() for column in ngrams_df.toArrow().sort_by("gram").columns
        )
        contexts, inverse = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
        return MarkovModel(
            self.order, ngrams, probs, contexts, 1 - np.bincount(inverse, probs)
        )

    def mean_log_probabilities(self, texts_df: DataFrame) -> DataFrame:
        """Score each ``text`` like ``MarkovModel``, returning its unique ``key`` and ``mean_log``."""
        order = self.order

        def extract_ngrams(chunk: list[bytes]) -> dict[str, np.ndarray]:
            ngrams, lengths = _extract_max_order_ngrams(chunk, order)
            return {
                "owner": np.repeat(np.arange(len(chunk)), lengths),
                "longest": ngrams,
            }

        ngrams_df = materialize(
            documents.flat_map_texts(texts_df, extract_ngrams, "longest long")
        )
        probs_df = materialize(
            self._probabilities(materialize(ngrams_df.select("longest").distinct()))
        )
        scored_df = lookup_join(ngrams_df, probs_df, "longest", "inner")
        return scored_df.groupBy("key").agg(
            F.avg(F.log("probability")).alias("mean_log")
        )

    def _probabilities(self, ngrams_df: DataFrame) -> DataFrame:
        context = F.shiftright("gram", _SYMBOL_BITS).alias("context")
        escapes_df = materialize(
            self.rows.groupBy(context).agg((1 - F.sum("share")).alias("escape"))
        )
        masks = [
            (1 << length * _SYMBOL_BITS) - 1 for length in range(1, self.order + 2)
        ]
        suffixes = F.array(*[F.col("longest").bitwiseAND(mask) for mask in masks])
        suffixes_df = ngrams_df.withColumn("gram", F.explode(suffixes)).select(
            "*", context
        )
        probs_df = materialize(
            lookup_join(suffixes_df, self.rows.select("gram", "share"), "gram")
        )
        terms_df = lookup_join(probs_df, escapes_df, "context").fillna(
            {"share": 0.0, "escape": 1.0}
        )
        # Longer n-grams pack into larger integers, so sorting puts the shortest context first.
        probability = F.aggregate(
            F.sort_array(F.collect_list(F.struct("gram", "share", "escape"))),
            F.lit(1 / _BOUNDARY_SYMBOL),
            lambda acc, term: term["share"] + term["escape"] * acc,
        )
        return terms_df.groupBy("longest").agg(probability.alias("probability"))


def fit_markov(texts_df: DataFrame, order: int, max_grams: int) -> MarkovModel:
    """Fit an in-memory model, pruned to at most ``max_grams`` of the most frequent n-grams."""
    counts_df = count_ngrams(texts_df, order).rows
    cutoff = count_cutoff(counts_df, "times", max_grams)
    return StoredModel(order, counts_df.filter(F.col("times") > cutoff)).collected()


def count_ngrams(texts_df: DataFrame, order: int) -> StoredModel:
    """Count the n-grams in the ``text`` column and keep those that occur more than once.

    The probability mass of dropped singletons backs off to the shorter context, so the effective
    order varies with the data and every text has a nonzero probability.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_chunk_ngrams(chunk: list[bytes]) -> dict[str, np.ndarray]:
        max_order_ngrams, _ = _extract_max_order_ngrams(chunk, order)
        ngrams, counts = np.unique(
            np.concatenate(_ngrams_by_order(max_order_ngrams, order)),
            return_counts=True,
        )
        return {
            "owner": np.zeros(len(ngrams), np.int64),
            "gram": ngrams,
            "times": counts,
        }

    counts_df = (
        documents.flat_map_texts(
            texts_df.select("text"), count_chunk_ngrams, "gram long, times long"
        )
        .groupBy("gram")
        .agg(F.sum("times").alias("times"))
    )

    # Window partitions stay small: a context has at most one row per symbol.
    context_window = Window.partitionBy(F.shiftright("gram", _SYMBOL_BITS))
    prob = F.col("times") / F.sum(F.col("times") + ESCAPE_COUNTS).over(context_window)
    return StoredModel(
        order, materialize(counts_df.withColumn("share", prob).filter("times > 1"))
    )


def _extract_max_order_ngrams(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max-order n-gram for every byte and end-of-text symbol, and the count per text."""
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths + order + 1)
    symbols = np.full(offsets[-1], _BOUNDARY_SYMBOL)
    content = np.frombuffer(b"".join(texts), np.uint8)
    symbols[expand_spans(offsets[:-1] + order, lengths)] = content.astype(np.int64) + 1
    target_indices = expand_spans(offsets[:-1] + order, lengths + 1)
    ngrams = sum(
        symbols[target_indices - lag] << (lag * _SYMBOL_BITS)
        for lag in range(order + 1)
    )
    return ngrams, lengths + 1


def _ngrams_by_order(ngrams: np.ndarray, order: int) -> list[np.ndarray]:
    return [
        ngrams & ((1 << length * _SYMBOL_BITS) - 1) for length in range(1, order + 2)
    ]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray | float:
    if len(keys) == 0:
        return missing
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
