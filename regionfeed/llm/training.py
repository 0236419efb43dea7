"""Weight initialisation and the optimiser shared by the small neural models."""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(rng: np.random.Generator, n_inputs: int, n_outputs: int) -> np.ndarray:
    return (rng.standard_normal((n_inputs, n_outputs)) / np.sqrt(n_inputs)).astype(
        np.float32
    )


class Adam:
    """Adam with decoupled weight decay and linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}
        self._done = 0

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            param = self._weights[name]
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.999**self._done)) + 1e-8
            param -= learning_rate * exp_avg / (1 - 0.9**self._done) / denominator
            if param.ndim > 1:
                param *= 1 - learning_rate * self._decay
