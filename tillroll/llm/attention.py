"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag of instances has one label. Each instance is embedded, a gated network assigns it an attention
weight, and the weighted mean of the embeddings is scored. All three steps are trained jointly on
bag labels, so the model learns which instances determine the label.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillroll.llm.characters import lengths_to_offsets, expand_spans

_EMBEDDING, _ATTENTION = 24, 12
_STEPS, _BAGS_PER_STEP = 800, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-3
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99

Weights = Mapping[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Forward pass outputs: four per-instance arrays followed by two per-bag arrays."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Trained weights and the feature means used to centre the inputs."""

    weights: Weights
    centre: np.ndarray

    def run(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Score consecutive, non-empty bags."""
        return forward(self.weights, instances - self.centre, bag_sizes)


def train(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Minimize cross-entropy with Adam. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    feature_means = instances.sum(axis=0, dtype=float) / max(len(instances), 1)
    offsets = lengths_to_offsets(bag_sizes)[:-1]
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = instances[expand_spans(offsets[bags], bag_sizes[bags])] - feature_means
        lr = _LEARNING_RATE * min(1.0, 2 * (1 - step / _STEPS))
        lr *= np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
        for name, grad in compute_gradients(
            weights, batch, bag_sizes[bags], labels[bags]
        ).items():
            if not name.endswith("bias"):
                grad = grad + _WEIGHT_DECAY * weights[name]
            first_moments[name] += (1 - _MOMENTUM) * (grad - first_moments[name])
            second_moments[name] += (1 - _SQUARE_MOMENTUM) * (
                grad**2 - second_moments[name]
            )
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return AttentionModel(weights, feature_means)


def init_weights(num_features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "embed": sample_normal(num_features, _EMBEDDING),
        "embed_bias": np.zeros(_EMBEDDING),
        "content": sample_normal(_EMBEDDING, _ATTENTION),
        "gate": sample_normal(_EMBEDDING, _ATTENTION),
        "attend": sample_normal(_ATTENTION),
        "score": np.zeros(_EMBEDDING),
        "score_bias": np.zeros(1),
    }


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    offsets = lengths_to_offsets(bag_sizes)[:-1]
    embedded = np.tanh(instances @ weights["embed"] + weights["embed_bias"])
    content = np.tanh(embedded @ weights["content"])
    gate = sigmoid(embedded @ weights["gate"])
    logits = (content * gate) @ weights["attend"]
    attention = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
    pooled = np.add.reduceat(embedded * attention[:, None], offsets)
    score = sigmoid(pooled @ weights["score"] + weights["score_bias"])
    return ForwardPass(embedded, content, gate, attention, pooled, score)


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the gradient of the mean bag cross-entropy with respect to each weight."""
    embedded, content, gate, attention, pooled, score = forward(
        weights, instances, bag_sizes
    )
    d_logit = (score - labels) / len(labels)
    weighted_d_logit = np.repeat(d_logit, bag_sizes) * attention
    d_attn_logits = weighted_d_logit * (
        (embedded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["score"]
    )
    d_gated = np.outer(d_attn_logits, weights["attend"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_embedding = (1 - embedded**2) * (
        np.outer(weighted_d_logit, weights["score"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    return {
        "embed": instances.T @ d_embedding,
        "embed_bias": d_embedding.sum(axis=0),
        "content": embedded.T @ d_content,
        "gate": embedded.T @ d_gate,
        "attend": d_attn_logits @ (content * gate),
        "score": d_logit @ pooled,
        "score_bias": d_logit.sum(keepdims=True),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
