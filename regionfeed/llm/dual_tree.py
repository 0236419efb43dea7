"""Exact dual-tree top-k inner product search over sparse vectors (Ram and Gray, KDD 2012).

Each node stores the element-wise maximum of the vectors in its subtree. Values are non-negative, so
the inner product of two nodes is an upper bound on the score of every pair below them. If that
bound is below the lowest k-th score among the node's items, all of those pairs are pruned.
"""

import numpy as np

FAN_OUT = 8
_SKETCH_TERMS = 256
_POWER_ITERATIONS = 3
_LOOKUPS_PER_BATCH = 1 << 20


def compute_tree_order(rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
    """Return a row ordering that clusters rows with shared terms under the same nodes.

    ``rows`` and ``terms`` are the coordinates of the nonzero entries. Rows are recursively bisected
    along the principal component of the most frequent terms. The ordering only tightens bounds; it
    does not affect results.
    """
    doc_freqs = np.bincount(terms)
    columns = np.full(len(doc_freqs), _SKETCH_TERMS)
    top_terms = np.argsort(-doc_freqs, kind="stable")[:_SKETCH_TERMS]
    columns[top_terms] = np.arange(len(top_terms))
    sketch = np.zeros((n_rows, _SKETCH_TERMS + 1), np.float32)
    sketch[rows, columns[terms]] = 1

    def bisect_rows(row_ids: np.ndarray) -> np.ndarray:
        if len(row_ids) <= FAN_OUT:
            return row_ids
        centered = sketch[row_ids] - sketch[row_ids].mean(axis=0)
        projections = centered @ centered[0]
        for _ in range(_POWER_ITERATIONS):
            projections = centered @ (
                projections / (np.abs(projections).max() or 1) @ centered
            )
        row_ids = row_ids[np.argsort(projections, kind="stable")]
        split = 1 << (len(row_ids) - 1).bit_length() - 1
        return np.concatenate(
            [bisect_rows(row_ids[:split]), bisect_rows(row_ids[split:])]
        )

    return bisect_rows(np.arange(n_rows))


class MaxScoreTree:
    """A tree with rows as leaves (level 0) and up to ``FAN_OUT`` consecutive children per node."""

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, shape: tuple
    ):
        self._n_rows, self._n_terms = shape
        self._levels = [self._maxima(rows, terms, values)]
        while FAN_OUT**self.height < self._n_rows:
            keys, values = self._levels[-1]
            nodes, terms = np.divmod(keys, self._n_terms)
            self._levels.append(self._maxima(nodes // FAN_OUT, terms, values))

    @property
    def height(self) -> int:
        return len(self._levels) - 1

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        child_nodes = (
            np.reshape(nodes, (-1, 1)) * FAN_OUT + np.arange(FAN_OUT)
        ).ravel()
        return child_nodes[child_nodes * FAN_OUT ** (level - 1) < self._n_rows]

    def vector(self, level: int, node: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the node's terms and their maximum values."""
        keys, values = self._levels[level]
        start, end = keys.searchsorted(
            [node * self._n_terms, (node + 1) * self._n_terms]
        )
        return keys[start:end] - node * self._n_terms, values[start:end]

    def products(
        self, level: int, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each of ``nodes`` with one sparse vector."""
        keys, values = self._levels[level]
        products = np.empty(len(nodes), np.int64)
        batch_size = _LOOKUPS_PER_BATCH // (len(terms) + 1) + 1
        for start in range(0, len(nodes), batch_size):
            lookup_keys = (
                nodes[start : start + batch_size, None] * self._n_terms + terms
            )
            indices = keys[:-1].searchsorted(lookup_keys)
            products[start : start + batch_size] = (
                values[indices] * (keys[indices] == lookup_keys)
            ) @ weights
        return products

    def _maxima(
        self, nodes: np.ndarray, terms: np.ndarray, values: np.ndarray
    ) -> tuple:
        keys = nodes.astype(np.int64) * self._n_terms + terms
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order][group_starts], np.maximum.reduceat(
            values[order], group_starts
        )


class TopKTracker:
    """Tracks each item's top ``k`` documents, ordered by descending score and then by id.

    An item's slots are initialized to its *floor*, the score and id that a document must outrank.
    ``n_scored`` counts the (item, document) pairs that were not pruned.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.is_found = np.zeros(self.scores.shape, bool)
        self.n_scored = 0

    def search(
        self, item_tree: MaxScoreTree, doc_tree: MaxScoreTree, doc_ids: np.ndarray
    ) -> None:
        """Search another document tree and update each item's top-k results."""

        def visit(
            item_level: int, item_node: int, doc_level: int, doc_nodes: np.ndarray
        ) -> None:
            bounds = doc_tree.products(
                doc_level, doc_nodes, *item_tree.vector(item_level, item_node)
            )
            width = FAN_OUT**item_level
            threshold = self.scores[
                item_node * width : (item_node + 1) * width, -1
            ].min()
            is_candidate = bounds >= max(threshold, 1)
            if item_level == doc_level == 0:
                self.n_scored += len(doc_nodes)
            if not is_candidate.any():
                return
            if doc_level > item_level:
                visit(
                    item_level,
                    item_node,
                    doc_level - 1,
                    doc_tree.children(doc_level, doc_nodes[is_candidate]),
                )
            elif item_level:
                for child in item_tree.children(item_level, item_node):
                    visit(item_level - 1, child, doc_level, doc_nodes[is_candidate])
            else:
                self._offer(
                    item_node, bounds[is_candidate], doc_ids[doc_nodes[is_candidate]]
                )

        visit(item_tree.height, 0, doc_tree.height, np.zeros(1, np.int64))

    def _offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        is_found = np.concatenate([self.is_found[item], np.ones(len(ids), bool)])
        scores = np.append(self.scores[item], scores)
        ids = np.append(self.ids[item], ids)
        top_k = np.lexsort((ids, -scores))[: self.ids.shape[1]]
        self.scores[item], self.ids[item] = scores[top_k], ids[top_k]
        self.is_found[item] = is_found[top_k]
