"""A factorization machine (Rendle, 2010) over binary term features, trained with logistic loss."""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np

# The precision with which a decisive term predicts label 1, and the prior odds of being decisive.
_DECISIVE_PRECISION = 0.95
_DECISIVE_ODDS = 1e-4

# Flush decaying factors to zero before they become subnormal floats, which are very slow.
_EPSILON = 1e-12
_MIN_EXPONENT = -50


@dataclass(frozen=True)
class TrainingConfig:
    """``sparsity`` scales the L1 penalty on weights, and ``decay`` the L2 penalty on factors."""

    factors: int = 8
    steps: int = 1000
    batch_rows: int = 512
    learning_rate: float = 0.25
    sparsity: float = 0.15
    decay: float = 0.7
    seed: int = 42


class SparseRows:
    """A sparse binary matrix with ``width`` columns, built from each row's nonzero indices."""

    def __init__(self, rows: Sequence[np.ndarray], width: int):
        self.sizes = np.array([len(row) for row in rows])
        self._places = np.concatenate(rows, dtype=np.intp)
        self._starts = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        self._width = width

    def narrow(self) -> np.ndarray:
        """Drop all-zero columns in place and return the original indices of the remaining ones."""
        is_active = np.zeros(self._width, bool)
        index_map = np.empty(self._width, np.intp)
        is_active[self._places] = True
        term_ids = np.flatnonzero(is_active)
        index_map[term_ids] = np.arange(len(term_ids))
        self._places, self._width = index_map.take(self._places), len(term_ids)
        return term_ids

    def by_row(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the terms in each row."""
        sums = np.zeros(len(self.sizes))
        values = term_values.astype(float).take(self._places)
        sums[self.sizes > 0] = np.add.reduceat(values, self._starts)
        return sums

    def by_term(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` over the rows containing each term."""
        return np.bincount(self._places, row_values.repeat(self.sizes), self._width)


def _to_sparse_rows(features: SparseRows | np.ndarray) -> SparseRows:
    if isinstance(features, SparseRows):
        return features
    return SparseRows([np.flatnonzero(row) for row in features], features.shape[1])


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, term weights and pairwise inner products of factors.

    The interaction sum is divided by the square root of the number of terms, so that the many pairs
    in a long document do not dominate the prediction.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of binary features."""
        rows = copy(_to_sparse_rows(features))
        term_ids = rows.narrow()
        submodel = FactorizationMachine(
            self.bias, self.weights[term_ids], self.factors[term_ids]
        )
        return submodel._evaluate(rows)[0]

    def gradients(
        self, features: SparseRows | np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        rows = _to_sparse_rows(features)
        probabilities, sums = self._evaluate(rows)
        errors = (probabilities - labels) / len(labels)
        pair_errors = errors * _interaction_scale(rows)
        self_pair_errors = rows.by_term(pair_errors)
        factor_grads = np.empty_like(self.factors)
        for grad, factor, total in zip(factor_grads.T, self.factors.T, sums):
            grad[:] = rows.by_term(pair_errors * total) - self_pair_errors * factor
        return [errors.sum(keepdims=True), rows.by_term(errors), factor_grads]

    def _evaluate(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-row sums of each factor."""
        sums = [rows.by_row(factor) for factor in self.factors.T]
        self_interactions = rows.by_row(
            np.einsum("tf,tf->t", self.factors, self.factors)
        )
        interactions = (sum(total**2 for total in sums) - self_interactions) / 2
        return (
            _sigmoid(
                self.bias
                + rows.by_row(self.weights)
                + interactions * _interaction_scale(rows)
            ),
            sums,
        )


def _interaction_scale(rows: SparseRows) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(rows.sizes, 1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))


def _decisive_term_posterior(
    doc_freqs: np.ndarray, positive_freqs: np.ndarray, prior: float
) -> np.ndarray:
    """Return each term's posterior probability of being decisive rather than a chance effect."""
    positive_log_ratio = positive_freqs * np.log(_DECISIVE_PRECISION / prior)
    negative_log_ratio = (doc_freqs - positive_freqs) * np.log(
        (1 - _DECISIVE_PRECISION) / (1 - prior)
    )
    return _sigmoid(np.log(_DECISIVE_ODDS) + positive_log_ratio + negative_log_ratio)


def fit_factorization_machine(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    doc_freqs: np.ndarray,
    positive_freqs: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit the model with proximal AdaGrad. ``examples`` has one array of term indices per label.

    ``doc_freqs`` counts the rows containing each term, and ``positive_freqs`` those with label 1.
    Sampling noise grows roughly with the square root of a term's frequency, so its penalties scale
    the same way. A decisive term is initialized at full weight and exempt from the L1 penalty, so
    it remains predictive when it appears alone.

    Regularization is lazy: each step updates only the terms in its mini-batch, after applying the
    penalties accumulated since their last update.
    """
    rng = np.random.default_rng(config.seed)
    num_terms = len(doc_freqs)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    decisive_probs = _decisive_term_posterior(doc_freqs, positive_freqs, prior)
    model = FactorizationMachine(
        np.array([_logit(prior)], np.float32),
        (decisive_probs * (_logit(_DECISIVE_PRECISION) - _logit(prior))).astype(
            np.float32
        ),
        rng.normal(0, 0.05, (num_terms, config.factors)).astype(np.float32),
    )
    if not num_terms:
        return model
    noise_scale = np.sqrt(doc_freqs) / len(labels)
    l1_penalty = config.sparsity * noise_scale * (1 - decisive_probs)
    l2_penalty = (config.decay * noise_scale[:, None]).astype(np.float32)
    parameters = model.bias, model.weights, model.factors
    grad_sq_sums = [np.full_like(parameter, 1e-8) for parameter in parameters]
    last_update_step = np.zeros(num_terms, np.float32)

    def get_regularized_params(term_ids: np.ndarray, step: int) -> list[np.ndarray]:
        elapsed_steps = step - last_update_step[term_ids]
        step_sizes = [
            config.learning_rate / np.sqrt(acc.take(term_ids, 0))
            for acc in grad_sq_sums[1:]
        ]
        weights = model.weights[term_ids]
        threshold = elapsed_steps * step_sizes[0] * l1_penalty[term_ids]
        weights -= np.clip(weights, -threshold, threshold)
        log_decay = -elapsed_steps[:, None] * np.log(
            1 + step_sizes[1] * l2_penalty[term_ids]
        )
        factors = model.factors.take(term_ids, 0) * np.exp(
            np.maximum(log_decay, _MIN_EXPONENT)
        )
        factors *= np.abs(factors) >= _EPSILON
        return [model.bias, weights, factors]

    for step in range(config.steps):
        rows = rng.choice(
            len(labels), min(config.batch_rows, len(labels)), replace=False
        )
        features = SparseRows([examples[row] for row in rows], num_terms)
        term_ids = features.narrow()
        batch_params = get_regularized_params(term_ids, step)
        grads = FactorizationMachine(*batch_params).gradients(features, labels[rows])
        for i, indices in enumerate([[0], term_ids, term_ids]):
            grad_sq_sums[i][indices] = grad_sq_sum = (
                grad_sq_sums[i].take(indices, 0) + grads[i] ** 2
            )
            step_sizes = config.learning_rate / np.sqrt(grad_sq_sum)
            parameters[i][indices] = batch_params[i] - step_sizes * grads[i]
        last_update_step[term_ids] = step
    return FactorizationMachine(
        *get_regularized_params(np.arange(num_terms), config.steps)
    )
