"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are concatenated into one chain, with ``is_start`` marking the first position of each. Arrays have one
row per label and one column per position.
"""

from dataclasses import dataclass

import numpy as np

_STRETCH = 128
_CONVERGENCE_TOLERANCE = 1e-5
# Scores relative to the maximum are clipped to this floor so that products of potentials do not underflow.
_MIN_SCORE = -30.0


@dataclass
class Features:
    """Sparse features of ``n_items`` distinct observations: feature ``ids[i]`` belongs to item ``owners[i]``."""

    ids: np.ndarray
    owners: np.ndarray
    n_items: int


@dataclass
class ChainModel:
    """CRF parameters: emission weights per label and feature, and transition scores per pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        items: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
        *,
        shape: tuple[int, int],
        epochs: int = 30,
        rate: float = 0.2,
        l2: float = 1.0,
    ) -> "ChainModel":
        """Maximise the L2-regularised log-likelihood of ``labels`` for a chain of ``items`` using AdaGrad."""
        n_labels, n_features = shape
        active_ids, compact_ids = np.unique(features.ids, return_inverse=True)
        features = Features(compact_ids, features.owners, features.n_items)
        model = cls(
            np.zeros((n_labels, len(active_ids))), np.zeros((n_labels, n_labels))
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in parameters]
        for _ in range(epochs):
            gradients = model.gradients(features, items, is_start, labels)
            # A word's score sums dozens of weights but only one transition, so transitions get a higher learning rate.
            for param, gradient, accumulator, step in zip(
                parameters, gradients, accumulators, (rate, 5 * rate)
            ):
                gradient -= l2 * param
                accumulator += gradient**2
                param += step * gradient / np.sqrt(accumulator)
        weights = np.zeros((n_labels, n_features), np.float32)
        weights[:, active_ids] = model.weights
        return cls(weights, model.transitions)

    def marginals(
        self, features: Features, items: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Compute the marginal probability of each label at each position with the forward-backward algorithm."""
        forward, potentials, backward = self._sweeps(features, items, is_start)
        return _normalise(forward * potentials * backward)

    def gradients(
        self,
        features: Features,
        items: np.ndarray,
        is_start: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        forward, potentials, backward = self._sweeps(features, items, is_start)
        observed = np.eye(len(self.weights), dtype=np.float32).take(labels, axis=1)
        residuals = observed - _normalise(forward * potentials * backward)
        item_grads = (np.bincount(items, row, features.n_items) for row in residuals)
        weight_grads = [
            np.bincount(features.ids, row[features.owners], self.weights.shape[1])
            for row in item_grads
        ]

        has_next = ~is_start[1:]
        factors = np.exp(self.transitions)
        left = (forward * potentials)[:, :-1]
        right = (potentials * backward)[:, 1:]
        expected = factors * (
            (left * (has_next / (left * (factors @ right)).sum(axis=0))) @ right.T
        )
        return (
            np.array(weight_grads, float),
            (observed[:, :-1] * has_next) @ observed[:, 1:].T - expected,
        )

    def _sweeps(
        self, features: Features, items: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = np.array(
            [
                np.bincount(features.owners, row[features.ids], features.n_items)
                for row in self.weights
            ]
        )
        item_potentials = np.exp(
            np.maximum(scores - scores.max(axis=0), _MIN_SCORE), dtype=np.float32
        )
        potentials = item_potentials.take(items, axis=1)
        factors = np.exp(self.transitions).astype(np.float32)
        backward = _forward_messages(
            potentials[:, ::-1], factors, np.roll(is_start, -1)[::-1]
        )[:, ::-1]
        return _forward_messages(potentials, factors.T, is_start), potentials, backward


def _forward_messages(
    potentials: np.ndarray, step: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the earlier positions of its sequence.

    The chain is split into chunks that are processed together with vectorised operations. Each chunk starts from
    a uniform message and is rerun with the previous chunk's final message until convergence, which gives the same
    result as one sequential pass.
    """
    n_labels, length = potentials.shape
    padding = -length % _STRETCH
    chunks = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _STRETCH
    )
    chunks = np.ascontiguousarray(chunks.transpose(2, 0, 1))
    reset_mask = np.ascontiguousarray(
        np.pad(is_start, (0, padding)).reshape(-1, _STRETCH).T
    )

    messages = np.zeros_like(chunks)
    message = np.ones_like(chunks[0])
    while True:
        for offset in range(_STRETCH):
            message = np.where(reset_mask[offset], 1, message)
            if offset % 8 == 0 and np.allclose(
                message, messages[offset], rtol=_CONVERGENCE_TOLERANCE, atol=0
            ):
                return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
            messages[offset] = message
            message = _normalise(step @ (message * chunks[offset]))
        message = np.roll(message, 1, axis=1)


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values
