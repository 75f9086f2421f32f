"""A factorization machine for binary classification of feature sets.

See Rendle, "Factorization Machines" (2010). Each feature has a linear weight and a latent vector,
and every pair of features in a set adds the dot product of their vectors to the logit. The sum of
all pairwise interactions is computed in linear time.
"""

from dataclasses import dataclass

import numpy as np

from flowsentry.llm.arrays import Lists


@dataclass(frozen=True)
class OptimizerSettings:
    """Mini-batch AdaGrad settings. Penalties are relative to the loss summed over all examples."""

    factors: int = 8
    steps: int = 1000
    batch_size: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    weight_penalty: float = 0.3
    factor_penalty: float = 1.0
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True, eq=False)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def chances(self, examples: Lists) -> np.ndarray:
        """Return the probability of label 1 for each list of distinct feature indices."""
        vectors = self.vectors[examples.values]
        unary_terms = self.weights[examples.values] - (vectors**2).sum(axis=1) / 2
        return _sigmoid(
            self.bias
            + examples.sums(unary_terms)
            + (examples.sums(vectors) ** 2).sum(axis=1) / 2
        )


class _AdaGrad:
    """AdaGrad optimizer for one parameter array, with optional L1 soft thresholding."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values = values
        self._rate = rate
        self._squares = np.full_like(values, 1e-10)

    def step(self, gradient: np.ndarray, l1_penalty: float = 0.0) -> None:
        self._squares += gradient**2
        step_sizes = self._rate / np.sqrt(self._squares)
        updated = self.values - step_sizes * gradient
        self.values = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * l1_penalty, 0
        )


def fit_factorization_machine(
    examples: Lists,
    labels: np.ndarray,
    num_features: int,
    settings: OptimizerSettings = OptimizerSettings(),
) -> FactorizationMachine:
    """Minimize the logistic loss, with an L1 penalty on weights and an L2 penalty on vectors."""
    rng = np.random.default_rng(settings.seed)
    prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    bias = _AdaGrad(np.array(np.log(prior_odds)), settings.weight_rate)
    weights = _AdaGrad(np.zeros(num_features), settings.weight_rate)
    vectors = _AdaGrad(
        rng.normal(0, 0.01, (num_features, settings.factors)), settings.factor_rate
    )

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(float(bias.values), weights.values, vectors.values)

    for _ in range(settings.steps):
        batch_indices = rng.integers(len(labels), size=settings.batch_size)
        batch = examples.take(batch_indices)
        errors = (build_model().chances(batch) - labels[batch_indices]) / len(
            batch_indices
        )
        row_indices = batch.owners
        batch_vectors = vectors.values[batch.values]
        vector_grad = vectors.values * (settings.factor_penalty / len(labels))
        np.add.at(
            vector_grad,
            batch.values,
            errors[row_indices, None]
            * (batch.sums(batch_vectors)[row_indices] - batch_vectors),
        )
        vectors.step(vector_grad)
        weight_grad = np.bincount(batch.values, errors[row_indices], num_features)
        weights.step(weight_grad, settings.weight_penalty / len(labels))
        bias.step(errors.sum())
    return build_model()
