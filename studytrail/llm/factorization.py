"""A second-order factorization machine over binary features (Rendle, ICDM 2010).

An example's log-odds are the sum of a bias, a weight per active feature, and the dot product of the
factor vectors for each pair of active features. Sharing factors lets the model score pairs unseen
in training and compute all pairwise interactions in one pass over the features.
"""

from dataclasses import dataclass

import numpy as np

from studytrail.llm.batches import concat_ranges
from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Full passes over examples or features run in chunks of this size to keep temporary arrays small.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `rank=0` disables interactions, giving logistic regression."""

    rank: int = 8
    steps: int = 800
    batch_size: int = 256
    learning_rate: float = 0.1
    weight_penalty: float = 0.02
    factor_penalty: float = 0.3
    penalty_per_use: float = 0.03
    sparsity: float = 0.05
    doubt_sparsity: float = 1.0
    factor_sparsity: float = 6.0
    seed: int = 0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, examples: np.ndarray, features: np.ndarray, n_examples: int
    ) -> np.ndarray:
        """Predict P(label = 1) for each example from distinct (example, feature) index pairs."""
        weights = self.weights.take(features)
        factors = self.factors.take(features, axis=0)
        return _sigmoid(
            self.bias + _log_odds(weights, factors.T, examples, n_examples)[0]
        )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum each row of `values` by group, returning one column per group."""
    return np.array([np.bincount(groups, row, n_groups) for row in values]).reshape(
        len(values), n_groups
    )


def _log_odds(
    weights: np.ndarray, factors: np.ndarray, examples: np.ndarray, n_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's log-odds (excluding the bias) and factor sums.

    `factors` has one column per feature occurrence.
    """
    factor_sums = _sum_by_group(examples, factors, n_examples)
    unary_terms = weights - 0.5 * np.einsum("ij,ij->j", factors, factors)
    return (
        np.bincount(examples, unary_terms, n_examples)
        + 0.5 * np.square(factor_sums).sum(axis=0),
        factor_sums,
    )


def _gradient(
    params: np.ndarray, examples: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the summed log loss with respect to `params`.

    Each row holds a feature's weight and factors, except the last, which holds the bias.
    """
    active_params = np.ascontiguousarray(params.T).take(features, axis=1)
    log_odds, factor_sums = _log_odds(
        active_params[0], active_params[1:], examples, len(labels)
    )
    errors = _sigmoid(params[-1, 0] + log_odds) - labels
    # Factor sums grow with example length, so clip to keep one long example from dominating.
    grad_terms = np.vstack([errors, np.clip(errors * factor_sums, -1, 1)]).take(
        examples, axis=1
    )
    gradient = _sum_by_group(features, grad_terms, len(params)).T.astype(
        np.float32, order="C"
    )
    gradient[:, 1:] -= gradient[:, :1] * params[:, 1:]
    gradient[-1, 0] = errors.sum()
    return gradient


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Shrink each row's L2 norm by `threshold`, clamping at exactly zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
    return values * np.maximum(1 - threshold / (norms + 1e-12), 0)


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_CHUNK_SIZE, len(values), _CHUNK_SIZE))


def _count_features(
    features: np.ndarray, starts: np.ndarray, sizes: np.ndarray, n_features: int
) -> np.ndarray:
    """Count each feature's occurrences in the examples given by `starts` and `sizes`."""
    counts = np.zeros(n_features, np.int64)
    for chunk in zip(_split_into_chunks(starts), _split_into_chunks(sizes)):
        np.add.at(counts, features[concat_ranges(*chunk)], 1)
    return counts


def fit_factorization_machine(
    features: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    uncertainties: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a factorization machine with proximal RMSProp.

    Example `i` consists of the next `sizes[i]` entries of `features`. These index `uncertainties`,
    which rates from 0 to 1 how uncertain it is that each feature is predictive on its own.

    The L2 penalty grows with a feature's count in negative examples for weights, and with its total
    count for factors. This keeps common words from overfitting and limits interactions to what the
    weights can't explain. Rare features are regularized by sparsity penalties: group lasso on all
    factors, and an L1 penalty on each weight that grows with its uncertainty.

    Each step updates only the features in its batch, and unseen features stay zero. With no
    training examples, every predicted probability is 0.25.
    """
    n_examples = len(labels)
    n_features = len(uncertainties)
    rng = np.random.default_rng(config.seed)
    starts = np.cumsum(sizes) - sizes
    counts = _count_features(features, starts, sizes, n_features)
    negative_counts = counts - _count_features(
        features, starts[labels == 1], sizes[labels == 1], n_features
    )

    # Store the bias as the weight of an extra, always-active feature with no factors.
    params = np.zeros((n_features + 1, 1 + config.rank), np.float32)
    for chunk in _split_into_chunks(np.flatnonzero(counts)):
        params[chunk, 1:] = rng.normal(0, 0.01, (len(chunk), config.rank))
    params[n_features, 0] = np.log(
        (labels.sum() + 0.5) / (n_examples - labels.sum() + 1.5)
    )

    sparsity = np.float32(
        np.append(config.sparsity + config.doubt_sparsity * uncertainties, 0)
    )
    learning_rates = np.float32([1] + [0.2] * config.rank) * config.learning_rate

    sq_avg = np.zeros_like(params)
    n_updates = np.zeros(n_features + 1, np.float32)
    for step in range(1, config.steps + 1 if n_examples else 0):
        batch = rng.integers(n_examples, size=config.batch_size)
        examples = np.repeat(np.arange(len(batch)), sizes[batch])
        batch_features = features[concat_ranges(starts[batch], sizes[batch])]
        rows, inverse, batch_counts = np.unique(
            batch_features, return_inverse=True, return_counts=True
        )
        # Spread each feature's penalties evenly across its occurrences.
        penalty_scale = np.float32(np.append(batch_counts / counts[rows], 0))[:, None]
        rows = np.append(rows, n_features)

        batch_params = params.take(rows, axis=0)
        gradient = _gradient(batch_params, examples, inverse, labels[batch])
        n_updates[rows] += 1
        sq_avg[rows] = batch_sq_avg = 0.999 * sq_avg.take(
            rows, axis=0
        ) + 0.001 * np.square(gradient)
        progress = step / config.steps
        rms = np.sqrt(batch_sq_avg / (1 - 0.999 ** n_updates[rows, None])) + 1e-6
        step_size = learning_rates * (1 - progress) / rms
        batch_params -= step_size * gradient

        # Shrink uninformative parameters to exactly zero so they don't accumulate in very long
        # examples. All-zero factors have no gradient, so warm up their sparsity penalty to let the
        # model learn interactions first.
        prox_step = step_size * penalty_scale
        factor_sparsity = config.factor_sparsity * min(2 * progress, 1)
        batch_params[:, :1] = _soft_threshold(
            batch_params[:, :1], prox_step[:, :1] * sparsity[rows, None]
        )
        batch_params[:, 1:] = _soft_threshold(
            batch_params[:, 1:], prox_step[:, 1:] * factor_sparsity
        )
        penalty = np.zeros_like(batch_params)
        active = rows[:-1]
        penalty[:-1, 0] = (
            config.weight_penalty + config.penalty_per_use * negative_counts[active]
        )
        penalty[:-1, 1:] = (
            config.factor_penalty + config.penalty_per_use * counts[active, None]
        )
        params[rows] = batch_params / (1 + prox_step * penalty)

    del sq_avg
    weights = params[:n_features, 0].copy()
    factors = params[:n_features, 1:].copy()
    factors[n_updates[:n_features] == 0] = 0
    return FactorizationMachine(float(params[n_features, 0]), weights, factors)
