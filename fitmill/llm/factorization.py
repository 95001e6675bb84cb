"""A second-order factorization machine on sets of terms (Rendle, 2010).

A set's log odds are the intercept, plus a weight for each term, plus the dot product of the factor
vectors of each pair of terms. Pairwise interactions are computed in linear time as
(|sum v|^2 - sum |v|^2) / 2.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fitmill.llm.ragged import RaggedArray

# Adam's first and second moment decay rates, and the epsilon that prevents division by zero.
_BETA_1 = 0.9
_BETA_2 = 0.99
_EPSILON = 1e-8

_FACTOR_INIT_SCALE = 0.05

# Ramp up penalties over this fraction of the steps, because all-zero factors never recover.
_WARMUP_FRACTION = 0.1

# Update this many terms at a time so that the working arrays fit in the CPU cache.
_TERMS_PER_BLOCK = 8192


@dataclass(frozen=True)
class Training:
    """Hyperparameters for fitting a factorization machine.

    Penalties are in units of one example's loss: a term keeps a nonzero weight only if it corrects
    more than `weight_penalty` examples. Most terms end at exactly zero, so a long benign text
    cannot accumulate a high score.
    """

    rank: int = 4
    steps: int = 400
    batch_size: int = 1024
    rate: float = 0.3
    factor_rate: float = 0.05
    weight_penalty: float = 0.5
    factor_penalty: float = 5.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: an intercept, plus a weight and a factor vector for each term ID."""

    intercept: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, term_sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's predicted probability and the sum of its factor vectors."""
        squared_norms = np.einsum("ij,ij->i", self.factors, self.factors)
        adjusted_weights = self.weights - 0.5 * squared_norms
        active = term_sets.where(
            ((squared_norms > 0) | (self.weights != 0))[term_sets.values]
        )
        factor_sums = active.with_values(self.factors[active.values]).sums()
        linear = (
            self.intercept + active.with_values(adjusted_weights[active.values]).sums()
        )
        return (
            0.5
            + 0.5 * np.tanh((linear + 0.5 * np.square(factor_sums).sum(axis=1)) / 2),
            factor_sums,
        )

    def probabilities(self, term_sets: RaggedArray) -> np.ndarray:
        return self._forward(term_sets)[0]

    def gradients(self, term_sets: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the summed log loss for the intercept, weights and factors."""
        probabilities, factor_sums = self._forward(term_sets)
        errors = probabilities - labels
        sizes = term_sets.sizes
        term_ids = term_sets.values.astype(np.intp)

        def sum_by_term(set_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                term_ids, np.repeat(set_values, sizes), len(self.weights)
            )

        weight_grad = sum_by_term(errors)
        factor_grad = np.empty_like(self.factors)
        for dim, column in enumerate(factor_sums.T):
            factor_grad[:, dim] = (
                sum_by_term(errors * column) - weight_grad * self.factors[:, dim]
            )
        return [errors.sum(keepdims=True), weight_grad, factor_grad]


class _SparseAdam:
    """Adam optimiser that updates one array in place, with L1 soft-thresholding after each step."""

    def __init__(self, values: np.ndarray, rate: float, penalty: float) -> None:
        self._values = values
        self._rate = rate
        self._penalty = penalty
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(
        self, gradient: np.ndarray, scale: float, step_number: int, progress: float
    ) -> None:
        bias_correction = 1 - _BETA_1**step_number
        penalty = self._penalty * min(progress / _WARMUP_FRACTION, 1)
        for start in range(0, len(gradient), _TERMS_PER_BLOCK):
            block = slice(start, start + _TERMS_PER_BLOCK)
            values = self._values[block]
            mean = self._mean[block]
            mean_square = self._square[block]
            scaled_grad = scale * gradient[block]
            mean += (1 - _BETA_1) * (scaled_grad - mean)
            mean_square += (1 - _BETA_2) * (scaled_grad**2 - mean_square)
            # A parameter stays at zero until its gradient magnitude exceeds the penalty.
            is_active = (values != 0) | (np.abs(mean) > penalty * bias_correction)
            indices = np.unravel_index(
                np.flatnonzero(is_active.T), is_active.shape, order="F"
            )
            rms = np.sqrt(mean_square[indices] / (1 - _BETA_2**step_number)) + _EPSILON
            step_size = (1 - progress) * self._rate / rms
            updated = values[indices] - step_size * mean[indices] / bias_correction
            values[indices] = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * penalty, 0
            )


def _iter_minibatches(
    n_examples: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(n_examples), math.ceil(n_examples / batch_size)
        )


def fit_factorization_machine(
    term_sets: RaggedArray,
    labels: np.ndarray,
    has_weight: np.ndarray,
    training: Training,
) -> FactorizationMachine:
    """Fit a model to sets of term IDs by minimising the L1-penalised log loss of 0/1 `labels`.

    Every term has a factor vector. `has_weight` marks the terms that may also have a linear weight.
    """
    rng = np.random.default_rng(training.seed)
    n_terms = len(has_weight)
    model = FactorizationMachine(
        intercept=np.log([(labels.sum() + 1) / ((1 - labels).sum() + 2)]),
        weights=np.zeros(n_terms),
        factors=np.asfortranarray(
            rng.normal(0, _FACTOR_INIT_SCALE, (n_terms, training.rank))
        ),
    )
    if not len(term_sets):
        return model
    optimisers = [
        _SparseAdam(model.intercept, training.rate, 0.0),
        _SparseAdam(model.weights, training.rate, training.weight_penalty),
        _SparseAdam(model.factors, training.factor_rate, training.factor_penalty),
    ]
    batches = _iter_minibatches(len(term_sets), training.batch_size, rng)
    for step, batch in zip(range(training.steps), batches):
        gradients = model.gradients(term_sets.take(batch), labels[batch])
        gradients[1] *= has_weight
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(
                gradient, len(term_sets) / len(batch), step + 1, step / training.steps
            )
    return model
