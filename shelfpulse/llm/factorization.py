"""A second-order factorization machine (Rendle 2010) with logistic loss.

The logit is the sum of a bias, a linear term and pairwise interactions given by inner products of feature
factors. The interaction term is half the difference between the squared sum of the factors and the sum of
their squares, so its cost is linear rather than quadratic in the number of features.
"""

import math
from dataclasses import dataclass

import numpy as np

from shelfpulse.llm.terms import SparseRows


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad. Small samples train for extra epochs to reach ``min_steps`` updates."""

    rank: int = 4
    epochs: int = 4
    min_steps: int = 400
    batch_rows: int = 64
    rate: float = 0.4
    factor_rate: float = 0.03
    penalty: float = 1e-4
    factor_penalty: float = 1e-3
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model parameters. ``weights`` and ``factors`` have one row per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = rows.times(self.factors)
        squared_terms = np.square(self.factors).sum(axis=1)[rows.columns] * rows.values
        additive_terms = rows.sums(
            (self.weights[rows.columns] - squared_terms / 2) * rows.values
        )
        logits = (
            self.bias + additive_terms + np.square(factor_sums).sum(axis=1) / 2
        ).astype(np.float64)
        return np.exp(-np.logaddexp(0, -logits)), factor_sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        entry_grads = rows.spread(errors) * rows.values

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.columns, entry_values, len(self.weights))

        interaction_grads = np.column_stack(
            [
                sum_by_feature(entry_grads * rows.spread(column))
                for column in factor_sums.T
            ]
        )
        self_interaction_grads = (
            sum_by_feature(entry_grads * rows.values)[:, None] * self.factors
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(entry_grads),
            interaction_grads - self_interaction_grads,
        ]


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    prior_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a factorization machine to 0/1 labels. With no training rows, it predicts a probability of 1/11.

    ``prior_scales`` holds the prior scale of each linear weight: higher means larger steps and less regularization.
    """
    n_features = len(prior_scales)
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        bias=np.log(
            np.array(
                [(labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)], np.float32
            )
        ),
        weights=np.zeros(n_features, np.float32),
        factors=rng.normal(0, 0.02, (n_features, config.rank)).astype(np.float32),
    )
    if not len(labels):
        return model
    param_groups = [
        (model.bias, config.rate, 0),
        (
            model.weights,
            config.rate * prior_scales,
            config.penalty / np.square(prior_scales),
        ),
        (model.factors, config.factor_rate, config.factor_penalty),
    ]
    # A positive initial accumulator prevents a feature's first small gradients from causing full-size steps.
    accumulators = [np.full_like(params, 1e-3) for params, _, _ in param_groups]
    n_batches = math.ceil(len(labels) / config.batch_rows)
    for _ in range(max(config.epochs, math.ceil(config.min_steps / n_batches))):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            gradients = model.gradients(rows.take(batch), labels[batch])
            for (params, learning_rate, l2_penalty), accumulator, gradient in zip(
                param_groups, accumulators, gradients
            ):
                gradient = gradient + l2_penalty * params
                accumulator += np.square(gradient)
                params -= learning_rate * gradient / np.sqrt(accumulator)
    return model
