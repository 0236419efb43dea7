"""Learned partitioning of a vector space, based on Dong et al., "Learning Space Partitions for
Nearest Neighbor Search" (ICLR 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small MLP then
learns which partitions hold a point's neighbours, which extends the partitioning to all vectors.
"""

import io
from dataclasses import dataclass

import numpy as np

from regionfeed.llm.training import Adam, Weights, init_weights

GRAPH_NEIGHBOURS = 15
HIDDEN_UNITS = 128
_ROWS_PER_BATCH = 256
_POWER_ITERATIONS = 40
_REFINEMENT_ITERATIONS = 12


@dataclass(frozen=True)
class Router:
    """Scores partitions for a vector. Ignores magnitude, as neighbours depend only on direction."""

    weights: Weights

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_parts: int, steps: int = 1000, seed: int = 0
    ) -> "Router":
        rng = np.random.default_rng(seed)
        inputs = _rms_normalize(sample).astype(np.float32)
        graph = build_knn_graph(inputs, GRAPH_NEIGHBOURS)
        neighbour_labels = partition_graph(graph, n_parts, rng)[graph]
        router = cls(
            {
                "first": init_weights(rng, inputs.shape[1], HIDDEN_UNITS),
                "first_bias": np.zeros(HIDDEN_UNITS, np.float32),
                "second": init_weights(rng, HIDDEN_UNITS, n_parts),
            }
        )
        optimiser = Adam(router.weights, rate=0.01, steps=steps, decay=0.01)
        for _ in range(steps):
            batch_idx = rng.integers(len(inputs), size=_ROWS_PER_BATCH)
            targets = (
                _count_votes(neighbour_labels[batch_idx], n_parts) / graph.shape[1]
            )
            optimiser.step(
                router._gradients(inputs[batch_idx], targets.astype(np.float32))
            )
        return router

    @classmethod
    def from_bytes(cls, data: bytes) -> "Router":
        return cls(dict(np.load(io.BytesIO(data))))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self.weights)
        return buffer.getvalue()

    @property
    def n_parts(self) -> int:
        return self.weights["second"].shape[1]

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector, the log probability that a neighbour is in each partition."""
        logits = self._forward(_rms_normalize(vectors))[1]
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["first"] + self.weights["first_bias"], 0
        )
        return hidden, hidden @ self.weights["second"]

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> Weights:
        hidden, logits = self._forward(inputs)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
            inputs
        )
        d_hidden = (d_logits @ self.weights["second"].T) * (hidden > 0)
        return {
            "first": inputs.T @ d_hidden,
            "first_bias": d_hidden.sum(axis=0),
            "second": hidden.T @ d_logits,
        }


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's top ``k`` neighbour indices by inner product, usually including itself."""
    k = min(k, len(points))
    batches = (
        points[i : i + _ROWS_PER_BATCH] for i in range(0, len(points), _ROWS_PER_BATCH)
    )
    batch_indices = (np.argpartition(-batch @ points.T, k - 1) for batch in batches)
    return np.concatenate([indices[:, :k].copy() for indices in batch_indices])


def partition_graph(
    graph: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection and size-preserving swaps."""
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    edges = np.stack([np.append(sources, graph), np.append(graph, sources)])
    labels = _spectral_bisect(len(graph), edges, n_parts, rng)
    for _ in range(_REFINEMENT_ITERATIONS):
        labels = _refine_by_swaps(labels, edges, n_parts, rng)
    return labels


def _spectral_bisect(
    n_nodes: int, edges: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    if n_parts == 1 or n_nodes < 2:
        return np.zeros(n_nodes, np.int64)
    # Power iteration: averaging over neighbours approximates the Fiedler vector, giving a small cut.
    degrees = np.bincount(edges[0], minlength=n_nodes) + 1
    fiedler = rng.standard_normal(n_nodes)
    for _ in range(_POWER_ITERATIONS):
        fiedler = (
            fiedler + np.bincount(edges[0], fiedler[edges[1]], n_nodes)
        ) / degrees
        fiedler = (fiedler - fiedler.mean()) / (fiedler.std() + 1e-30)
    n_lower_parts = n_parts // 2
    is_upper = np.argsort(np.argsort(fiedler)) >= n_nodes * n_lower_parts // n_parts
    labels = np.empty(n_nodes, np.int64)
    halves = (~is_upper, 0, n_lower_parts), (
        is_upper,
        n_lower_parts,
        n_parts - n_lower_parts,
    )
    for mask, label_offset, n_subparts in halves:
        sub_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _spectral_bisect(
            int(mask.sum()), sub_edges, n_subparts, rng
        )
    return labels


def _refine_by_swaps(
    labels: np.ndarray, edges: np.ndarray, n_parts: int, rng: np.random.Generator
):
    """Swap pairs of nodes into their neighbours' most common partitions, preserving sizes."""
    nodes = np.arange(len(labels))
    votes = np.bincount(
        edges[0] * n_parts + labels[edges[1]], minlength=len(labels) * n_parts
    )
    votes = votes.reshape(-1, n_parts)
    best_labels = votes.argmax(axis=1)
    gains = votes[nodes, best_labels] - votes[nodes, labels]
    # Move only a random subset, because moving all nodes at once would make neighbours oscillate.
    candidates = np.flatnonzero((gains > 0) & (rng.random(len(labels)) < 0.7))
    pending_moves: dict[tuple[int, int], list[int]] = {}
    labels = labels.copy()
    for node in candidates[np.argsort(-gains[candidates], kind="stable")]:
        source, target = labels[node], best_labels[node]
        if pending_moves.get((target, source)):
            labels[node], labels[pending_moves[target, source].pop(0)] = target, source
        else:
            pending_moves.setdefault((source, target), []).append(node)
    return labels


def _count_votes(labels: np.ndarray, n_parts: int) -> np.ndarray:
    flat_indices = np.arange(len(labels))[:, None] * n_parts + labels
    return np.bincount(flat_indices.ravel(), minlength=len(labels) * n_parts).reshape(
        -1, n_parts
    )


def _rms_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).mean(axis=1, keepdims=True))
