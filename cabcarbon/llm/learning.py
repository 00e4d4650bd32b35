"""Gradient descent utilities shared by the small neural models."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weight_matrix(
    rng: np.random.Generator, *shape: int, inputs: int
) -> np.ndarray:
    """Return random normal weights scaled to preserve variance for a fan-in of ``inputs``."""
    return (rng.normal(size=shape) / np.sqrt(inputs)).astype(np.float32)


class Adam:
    """Adam optimizer that updates weights in place.

    See Kingma and Ba, "Adam: a method for stochastic optimization".
    """

    def __init__(self, weights: Weights, epsilon: float = 1e-8) -> None:
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._epsilon
            self._weights[name] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denom
            )
