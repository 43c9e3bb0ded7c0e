"""Executor-side Arrow batch functions for the neural regressor: shard training, stats merging and prediction.

This module and ``perceptron`` are pickled by value, so the library does not need to be installed on executors.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfcast.learners import perceptron

cloudpickle.register_pickle_by_value(perceptron)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All fields are sums, so stats can be merged by addition. State and steps are weighted by training row count.
TRAINING_STATS_SCHEMA = "n_fitted double, steps double, n_checked double, squared_error double, state array<float>"


def train_on_shard(
    batches: Iterable[pa.RecordBatch],
    *,
    state: np.ndarray,
    steps: int,
    sizes: Sequence[int],
    batch_rows: int,
    rate: float,
    l2: float,
    shuffle_seed: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Evaluate the weights on the shard's early-stopping rows, train a copy on the rest, and yield stats for both."""
    local_state = state.copy()
    rng = np.random.default_rng(shuffle_seed)
    n_train = n_validation = squared_error = 0.0
    for batch in batches:
        x = _to_matrix(batch["x"])
        y = batch["y"].to_numpy()
        is_validation = batch["is_check"].to_numpy(zero_copy_only=False)
        errors = (
            perceptron.predict(state[0], sizes, x[is_validation]) - y[is_validation]
        )
        squared_error += float(np.square(errors, dtype=np.float64).sum())
        n_validation += len(errors)

        train_indices = rng.permutation(np.flatnonzero(~is_validation))
        n_train += len(train_indices)
        n_steps = math.ceil(len(train_indices) / batch_rows)
        for indices in (train_indices[step::n_steps] for step in range(n_steps)):
            steps += 1
            perceptron.adam_step(
                local_state,
                perceptron.compute_gradient(
                    local_state[0], sizes, x[indices], y[indices], l2
                ),
                steps,
                rate,
            )
    weighted_state = local_state.ravel() * n_train
    yield _build_stats_batch(
        weighted_state,
        n_fitted=n_train,
        steps=steps * n_train,
        n_checked=n_validation,
        squared_error=squared_error,
    )


def merge_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum training stats into a single row. Loads all input into memory, so it is meant for a few dozen rows."""
    stats_batches = list(batches)
    if stats_batches:
        merged = pa.concat_batches(stats_batches)
        sums = {
            name: float(merged[name].to_numpy().sum())
            for name in merged.schema.names
            if name != "state"
        }
        yield _build_stats_batch(_to_matrix(merged["state"]).sum(axis=0), **sums)


def predict_batch(x: pa.Array, weights: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Return the network's predictions for a batch of feature arrays."""
    return pa.array(perceptron.predict(weights, sizes, _to_matrix(x)), pa.float64())


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _build_stats_batch(state: np.ndarray, **sums: float) -> pa.RecordBatch:
    columns = {name: [total] for name, total in sums.items()}
    return pa.record_batch(
        {**columns, "state": pa.ListArray.from_arrays([0, len(state)], state)}
    )
