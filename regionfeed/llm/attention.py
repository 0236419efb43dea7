"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

A bag is a contiguous range of rows in a feature matrix. ``offsets`` holds the start row of each
bag, followed by the total row count. Every bag has at least one row.
"""

from dataclasses import dataclass

import numpy as np

from regionfeed.llm.texts import lengths_to_offsets
from regionfeed.llm.training import Adam, Weights, init_weights

HIDDEN_UNITS, ATTENTION_UNITS = 48, 16
BAGS_PER_BATCH = 64
# Prevents standardization from amplifying features with near-zero variance in the training data.
_MIN_STD = 0.1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class AttentionModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int = 600,
        seed: int = 0,
    ) -> "AttentionModel":
        """Train a model on binary (0 or 1) bag-level labels."""
        rng = np.random.default_rng(seed)
        weights = {
            "encode": init_weights(rng, features.shape[1], HIDDEN_UNITS),
            "encode_bias": np.zeros(HIDDEN_UNITS, np.float32),
            "value": init_weights(rng, HIDDEN_UNITS, ATTENTION_UNITS),
            "gate": init_weights(rng, HIDDEN_UNITS, ATTENTION_UNITS),
            "attend": np.zeros(ATTENTION_UNITS, np.float32),
            "score": np.zeros(HIDDEN_UNITS, np.float32),
            "score_bias": np.zeros(1, np.float32),
        }
        model = cls(features.mean(axis=0), features.std(axis=0) + _MIN_STD, weights)
        optimizer = Adam(weights, rate=0.005, steps=steps, decay=2.0)
        for _ in range(steps):
            bags = rng.integers(len(labels), size=BAGS_PER_BATCH)
            rows = np.concatenate(
                [np.arange(offsets[bag], offsets[bag + 1]) for bag in bags]
            )
            sizes = offsets[bags + 1] - offsets[bags]
            optimizer.step(
                model.gradients(features[rows], lengths_to_offsets(sizes), labels[bags])
            )
        return model

    def predict(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each row's attention weight in its bag."""
        layers = self._forward(features, offsets)
        return layers["probability"], layers["attention"]

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean logistic loss with respect to the weights."""
        weights = self.weights
        layers = self._forward(features, offsets)
        hidden = layers["hidden"]
        value = layers["value"]
        gate = layers["gate"]
        error = ((layers["probability"] - labels) / len(labels)).astype(hidden.dtype)
        row_error = layers["attention"] * error[layers["bag"]]
        d_logit = row_error * (
            (hidden - layers["pooled"][layers["bag"]]) @ weights["score"]
        )
        d_gated = np.outer(d_logit, weights["attend"])
        d_value = d_gated * gate * (1 - value * value)
        d_gate = d_gated * value * gate * (1 - gate)
        d_hidden = np.outer(row_error, weights["score"])
        d_hidden += d_value @ weights["value"].T + d_gate @ weights["gate"].T
        d_hidden *= hidden > 0
        return {
            "encode": layers["inputs"].T @ d_hidden,
            "encode_bias": d_hidden.sum(axis=0),
            "value": hidden.T @ d_value,
            "gate": hidden.T @ d_gate,
            "attend": d_logit @ (value * gate),
            "score": error @ layers["pooled"],
            "score_bias": error.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        weights, starts = self.weights, offsets[:-1]
        bag_ids = np.repeat(np.arange(len(starts)), np.diff(offsets))
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ weights["encode"] + weights["encode_bias"], 0)
        value = np.tanh(hidden @ weights["value"])
        gate = _sigmoid(hidden @ weights["gate"])
        logits = (value * gate) @ weights["attend"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return {
            "bag": bag_ids,
            "inputs": inputs,
            "hidden": hidden,
            "value": value,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "probability": _sigmoid(pooled @ weights["score"] + weights["score_bias"]),
        }
