"""The arithmetic that a task does for the neural regressor: a ReLU network and Adam steps on a batch.

All weights of a network are one flat vector, so that the vectors of many tasks are easy to average.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# Adam's decay rates for the gradient's mean and square, and its guard against division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


def initial_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Uniform random weights, scaled to the width of each layer."""
    generator = np.random.default_rng(seed)
    draws = [
        generator.uniform(-1, 1, (a + 1) * b) * np.sqrt(6 / (a + b))
        for a, b in pairwise(sizes)
    ]
    return np.concatenate(draws).astype(np.float32)


def layers(
    weights: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix and bias, as views of the flat vector."""
    start = 0
    for inputs, outputs in pairwise(sizes):
        block = weights[start : start + (inputs + 1) * outputs].reshape(
            inputs + 1, outputs
        )
        yield block[:-1], block[-1]
        start += block.size


def activations(
    weights: np.ndarray, sizes: Sequence[int], x: np.ndarray
) -> list[np.ndarray]:
    """The input followed by each layer's output. Only the last layer is linear."""
    *hidden, (last_matrix, last_bias) = layers(weights, sizes)
    outputs = [x]
    for matrix, bias in hidden:
        outputs.append(np.maximum(outputs[-1] @ matrix + bias, 0))
    return [*outputs, outputs[-1] @ last_matrix + last_bias]


def predict(weights: np.ndarray, sizes: Sequence[int], x: np.ndarray) -> np.ndarray:
    """The network's output for each row of ``x``."""
    return activations(weights, sizes, x)[-1][:, 0]


def gradient(
    weights: np.ndarray, sizes: Sequence[int], x: np.ndarray, y: np.ndarray, l2: float
) -> np.ndarray:
    """The gradient of ``(sum of squared errors + l2 * sum of squared matrix entries) / (2 * rows)``."""
    *inputs, output = activations(weights, sizes, x)
    result = np.empty_like(weights)
    signal = output - y[:, None]
    by_layer = list(zip(inputs, layers(weights, sizes), layers(result, sizes)))
    for seen, (matrix, _), (by_matrix, by_bias) in reversed(by_layer):
        by_matrix[:] = seen.T @ signal + l2 * matrix
        by_bias[:] = signal.sum(axis=0)
        if seen is not x:
            signal = (signal @ matrix.T) * (seen > 0)
    return result / len(y)


def adam_step(state: np.ndarray, slope: np.ndarray, step: int, rate: float) -> None:
    """Take step number ``step``, from 1, in place. ``state`` stacks the weights and Adam's two averages."""
    weights, mean, square = state
    mean += (1 - MEAN_DECAY) * (slope - mean)
    square += (1 - SQUARE_DECAY) * (slope * slope - square)
    unbiased_rate = rate * (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
    weights -= unbiased_rate * mean / (np.sqrt(square) + EPSILON)
