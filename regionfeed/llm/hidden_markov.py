"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, Proc. IEEE 1989).

State 0 is the boundary state between texts: it is the only state that emits the end symbol, and its
transitions are the initial state distribution. Concatenated texts therefore remain independent.

The concatenated sequence is split into equal-length *lanes* that are processed in lockstep. Each
lane's transfer matrix gives the boundary conditions for the next and previous lanes, so results
match the sequential recursions, and one very long text takes no more steps than many short ones.
"""

import math
from dataclasses import dataclass

import numpy as np

END = 0
# Small enough that a product of smoothed probabilities cannot underflow between rescalings.
_RESCALE_INTERVAL = 8


@dataclass(frozen=True)
class HiddenMarkov:
    """Holds ``transitions[from, to]`` and ``emissions[symbol, state]`` probabilities or counts."""

    transitions: np.ndarray
    emissions: np.ndarray

    def log10_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given all preceding symbols."""
        emission_probs = self.emissions.take(_reshape_to_lanes(symbols), axis=0)
        _, scales = self._forward(emission_probs, self._transfers(emission_probs))
        return np.log10(scales.T.ravel()[: len(symbols)])

    def expected_counts(self, symbols: np.ndarray) -> "HiddenMarkov":
        """Compute expected transition and emission counts over complete texts (the E-step)."""
        lanes = _reshape_to_lanes(symbols)
        emission_probs = self.emissions.take(lanes, axis=0)
        transfers = self._transfers(emission_probs)
        state_probs, scales = self._forward(emission_probs, transfers)

        beta = _propagate_vector(
            np.ones(len(self.transitions)), transfers[::-1].transpose(0, 2, 1)
        )[::-1]
        beta = beta / (state_probs[-1] * beta).sum(axis=1, keepdims=True)
        transition_counts = np.zeros_like(self.transitions)
        for step in reversed(range(len(lanes))):
            state_probs[step + 1] *= beta
            weighted_beta = emission_probs[step] * beta / scales[step, :, None]
            transition_counts += state_probs[step].T @ weighted_beta
            beta = weighted_beta @ self.transitions.T
        transition_counts *= self.transitions
        posteriors = state_probs[1:].reshape(lanes.size, -1).T
        emission_counts = np.column_stack(
            [
                np.bincount(lanes.ravel(), weights, len(self.emissions))
                for weights in posteriors
            ]
        )
        # Subtract the counts from the empty texts that pad the last lane.
        n_padding = lanes.size - len(symbols)
        transition_counts[0, 0] = max(transition_counts[0, 0] - n_padding, 0)
        emission_counts[END, 0] -= n_padding
        return HiddenMarkov(transition_counts, emission_counts)

    def _transfers(self, emission_probs: np.ndarray) -> np.ndarray:
        """Compute the transfer matrices, indexed ``[lane, from, to]``.

        Each entry is the unnormalized joint probability of the lane's symbols and its final state.
        """
        _, n_lanes, n_states = emission_probs.shape
        product = np.repeat(np.eye(n_states)[:, None], n_lanes, axis=1)
        for step, step_probs in enumerate(emission_probs, 1):
            product = product @ self.transitions
            product *= step_probs
            if step % _RESCALE_INTERVAL == 0:
                product /= product.sum(axis=0) @ np.ones((n_states, n_states))
        return product.transpose(1, 0, 2)

    def _forward(
        self, emission_probs: np.ndarray, transfers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state probabilities before and after each step, and the scaling factors."""
        n_steps, n_lanes, n_states = emission_probs.shape
        alpha = np.empty((n_steps + 1, n_lanes, n_states))
        scales = np.empty((n_steps, n_lanes))
        alpha[0] = _propagate_vector(np.eye(n_states)[0], transfers)
        ones = np.ones(n_states)
        for step, step_probs in enumerate(emission_probs):
            joint = alpha[step] @ self.transitions * step_probs
            scales[step] = joint @ ones
            np.divide(joint, scales[step, :, None], out=alpha[step + 1])
        return alpha, scales


def _reshape_to_lanes(symbols: np.ndarray) -> np.ndarray:
    """Pad and reshape ``symbols`` into a roughly square ``[step, lane]`` array."""
    n_steps = math.isqrt(len(symbols))
    padded = np.pad(symbols, (0, -len(symbols) % n_steps), constant_values=END)
    return np.ascontiguousarray(padded.reshape(-1, n_steps).T, np.intp)


def _propagate_vector(vector: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply ``vector`` by each matrix in turn; return its value before each, up to scale."""
    prefix_products = np.empty(matrices.shape[:2])
    for i, matrix in enumerate(matrices):
        prefix_products[i] = vector
        vector = vector @ matrix
        vector /= vector.sum()
    return prefix_products
