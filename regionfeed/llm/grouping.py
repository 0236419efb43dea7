"""A grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics, 1996).

A packing is an array that maps each item to a bin id, numbered consecutively from 0. Genes are
whole bins, because offspring benefit from inheriting well-filled bins, not individual assignments.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 24
_ELIMINATED_BINS = 8
_MUTATION_RATE = 0.5


class Island:
    """Evolves a population of packings for items with ``sizes`` between 1 and ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        volume_bound = -(-int(self.sizes.sum()) // capacity)
        self.fewest_possible = max(volume_bound, int((2 * self.sizes > capacity).sum()))

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy variants."""
        empty_packing = np.full(len(self.sizes), _UNASSIGNED)
        return [self._best_fit(empty_packing, noise=0.02 * i) for i in range(count)]

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to ``children`` offspring; return the ``size`` best packings, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )
        for _ in range(children):
            del ranked[size:]
            if ranked[0][0][0] <= self.fewest_possible:
                break
            receiver = ranked[self._random.integers(len(ranked), size=2).min()][1]
            child = self.cross(receiver, ranked[self._random.integers(len(ranked))][1])
            if self._random.random() < _MUTATION_RATE:
                child = self.mutate(child)
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
        return [packing for _, packing in ranked[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: the bin count, then the negated sum of squared loads.

        The tiebreaker favors fuller bins, because a nearly empty bin is the easiest to eliminate.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Crossover: inject well-filled ``donor`` bins and repack conflicting ``receiver`` bins."""
        loads = self._loads(donor)
        # A donor bin is a candidate if any of its items is in an emptier bin in the receiver.
        candidates = np.unique(donor[loads[donor] > self._loads(receiver)[receiver]])
        well_filled = (
            candidates[loads[candidates] >= np.median(loads[candidates])]
            if len(candidates)
            else candidates
        )
        count = self._random.integers(1, _INJECTED_BINS + 1)
        is_injected = np.isin(
            donor, self._random.permutation(well_filled)[:count], kind="table"
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected], kind="table"),
            _UNASSIGNED,
            receiver,
        )
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Eliminate a few random bins, favoring emptier ones, and reinsert their items.

        Noise in the largest-first insertion order grows with the fraction of bins eliminated.
        Otherwise a small packing would always mutate into the best-fit decreasing solution.
        """
        loads = self._loads(packing)
        priority = (self.capacity - loads + 0.1) / self._random.exponential(
            size=len(loads)
        )
        is_evicted = np.isin(
            packing, np.argsort(-priority)[:_ELIMINATED_BINS], kind="table"
        )
        noise = self._random.random() * _ELIMINATED_BINS / len(loads)
        return self._best_fit(
            self._trade_up(np.where(is_evicted, _UNASSIGNED, packing)), noise
        )

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with smaller assigned items, which are easier to reinsert."""
        is_assigned = packing != _UNASSIGNED
        free_space = self.capacity - self._loads(packing, is_assigned)
        swappable = np.flatnonzero(is_assigned)
        swappable = swappable[free_space[packing[swappable]] > 0]
        for item in np.flatnonzero(~is_assigned):
            while len(swappable):
                gains = self.sizes[item] - self.sizes[swappable]
                gains *= gains <= free_space[packing[swappable]]
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                evicted = swappable[best]
                free_space[packing[evicted]] -= gains[best]
                packing[item], packing[evicted] = packing[evicted], _UNASSIGNED
                swappable[best], item = item, evicted
        return packing

    def _best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place each unassigned item, largest first, in the fullest bin with enough free space."""
        packing, is_assigned = packing.copy(), packing != _UNASSIGNED
        free_space = self.capacity - self._loads(packing, is_assigned)
        unassigned = np.flatnonzero(~is_assigned)
        noisy_sizes = self.sizes[unassigned] * (
            1 + noise * self._random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        min_size = self.sizes[unassigned].min(initial=self.capacity)
        usable_bins = np.flatnonzero(
            (free_space >= min_size) & (free_space < self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        n_bins = len(free_space)
        assignments = []
        for size in self.sizes[unassigned].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                remaining, bin_id = open_bins.pop(index)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(
        self, packing: np.ndarray, mask: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(packing[mask], self.sizes[mask]).astype(np.int64)
