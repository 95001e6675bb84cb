"""Executor-side mini-batch training: Adam updates on a shard of rows.

Adam is described in Kingma and Ba, "Adam: A Method for Stochastic Optimization" (2015).
The optimizer state is a matrix whose rows are the weights and the first and second gradient moments.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Standard Adam decay rates for the two moments, and the epsilon that prevents division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8

SHARD_SCHEMA = "shard int, matrix binary"
TOTALS_SCHEMA = (
    "start_loss double, steps double, state array<double>, "
    "last_shard bigint, last_batch_loss double"
)


class Epoch(NamedTuple):
    """An epoch's initial state and settings for all shards. A `rate` of 0 only computes the loss."""

    number: int
    state: np.ndarray
    steps_taken: float
    rate: float
    batch_size: int
    positive_weight: float
    seed: int


def pack_shard(
    rows: pa.Table, centres: Sequence[float], scales: Sequence[float]
) -> pa.Table:
    """Pack a shard into one matrix sorted by key: scaled features, a bias column and the label."""
    ranks = np.argsort(pc.sort_indices(rows["key"]).to_numpy())
    matrix = np.ones((len(rows), len(centres) + 2))
    start = 0
    # The matrix is filled chunk by chunk and wrapped by Arrow directly, so it is the only copy made.
    for chunk in rows["values"].chunks:
        raw = chunk.flatten().to_numpy().reshape(-1, len(centres) + 1)
        row_idx = ranks[start : start + len(raw)]
        start = start + len(raw)
        matrix[row_idx, :-2] = (raw[:, :-1] - centres) / scales
        matrix[row_idx, -1] = raw[:, -1]
    offsets = np.array([0, matrix.nbytes], np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), 1, [None, *map(pa.py_buffer, (offsets, matrix))]
    )
    return pa.table({"shard": rows["shard"].slice(0, 1), "matrix": packed})


def _weighted_log_losses(
    margins: np.ndarray, is_fraud: np.ndarray, positive_weight: float
) -> np.ndarray:
    losses = np.logaddexp(0.0, np.where(is_fraud, -margins, margins))
    return np.where(is_fraud, positive_weight, 1.0) * losses


def _train_shard(
    shard: int, x: np.ndarray, is_fraud: np.ndarray, epoch: Epoch
) -> tuple[float, np.ndarray]:
    """Run one shuffled pass and return the last batch's loss and the packed step count and state."""
    weights, first_moment, second_moment = epoch.state.copy()
    steps = epoch.steps_taken
    order = np.random.default_rng(
        [epoch.seed % 2**64, epoch.number, shard]
    ).permutation(len(x))
    for start in range(0, len(order), epoch.batch_size):
        batch = order[start : start + epoch.batch_size]
        batch_x, batch_fraud = x[batch], is_fraud[batch]
        margins = batch_x @ weights
        probability = 0.5 + 0.5 * np.tanh(margins / 2)
        margin_grads = np.where(
            batch_fraud, epoch.positive_weight * (probability - 1), probability
        )
        gradient = margin_grads @ batch_x / len(batch)
        steps += 1
        first_moment += (1 - BETA_1) * (gradient - first_moment)
        second_moment += (1 - BETA_2) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - BETA_2**steps)) + EPSILON
        weights -= epoch.rate * first_moment / (1 - BETA_1**steps) / denominator
    last_loss = _weighted_log_losses(margins, batch_fraud, epoch.positive_weight).mean()
    return last_loss, np.concatenate([[steps], weights, first_moment, second_moment])


def run_epoch(
    epoch: Epoch, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train each shard in a task independently and sum the results, weighted by row count."""
    weights = epoch.state[0]
    start_loss = 0.0
    weighted_sum = np.zeros(1 + epoch.state.size)
    last_shard_loss = (-1, 0.0)
    for batch in shards:
        for shard, packed in zip(batch["shard"].to_pylist(), batch["matrix"]):
            matrix = np.frombuffer(packed.as_buffer()).reshape(-1, len(weights) + 1)
            x, is_fraud = matrix[:, :-1], matrix[:, -1] == 1
            start_loss += _weighted_log_losses(
                x @ weights, is_fraud, epoch.positive_weight
            ).sum()
            if epoch.rate:
                last_loss, shard_state = _train_shard(shard, x, is_fraud, epoch)
                weighted_sum += len(x) * shard_state
                last_shard_loss = max(last_shard_loss, (shard, last_loss))
    yield pa.record_batch(
        {
            "start_loss": [start_loss],
            "steps": [weighted_sum[0]],
            "state": [weighted_sum[1:]],
            "last_shard": [last_shard_loss[0]],
            "last_batch_loss": [last_shard_loss[1]],
        }
    )
