"""Cumulative-link (proportional odds) regression on sparse binary features.

P(grade >= grades[k + 1]) = logistic(score - thresholds[k]), where the score is the sum of the
weights of a text's features. All grades share the weights, and the thresholds are increasing.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stipend.llm.arrays import parent_indices, find_runs

# A feature is selected if a likelihood-ratio test associates it with a grade at p < 0.01.
CHI2_CRITICAL_VALUE = 6.63
MAX_FEATURES = 1 << 18


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: observed `grades` in ascending order and `weights` for sorted `features`."""

    grades: list[int]
    thresholds: list[float]
    features: np.ndarray
    weights: np.ndarray


def lookup_features(
    features: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `queries` in the sorted `features` and return the matching indices in each array."""
    positions = np.searchsorted(features, queries)
    matches = (
        np.flatnonzero(features.take(positions, mode="clip") == queries)
        if len(features)
        else positions[:0]
    )
    return matches, positions[matches]


def fit_ordinal(
    examples: list[np.ndarray], ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Maximise the penalised likelihood of the `ratings`, given each example's distinct features.

    Each weight's ridge penalty is divided by the square of its feature's shrunken log odds ratio,
    so that thousands of noisy features do not outweigh a few informative words.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades.tolist(), [], np.zeros(0, np.int32), np.zeros(0))
    features, scales = _select_features(examples, labels)
    feature_indices = [
        lookup_features(features, example)[1].astype(np.int32) for example in examples
    ]
    rows = parent_indices(np.array([len(indices) for indices in feature_indices]))
    columns = np.concatenate(feature_indices, dtype=np.intp)
    num_thresholds = len(grades) - 1

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(np.append(params[0], np.exp(params[1:num_thresholds]))),
            params[num_thresholds:] * scales,
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = np.bincount(rows, weights[columns], len(labels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least, p_above = (
            _sigmoid(scores - bounds[labels + offset]) for offset in (0, 1)
        )
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = p_above * (p_above - 1) / likelihood
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.exp(params[1:num_thresholds])
        )
        grad_weights = (
            -np.bincount(columns, (grad_lower + grad_upper)[rows], len(features))
            * scales
        )
        grad_ridge = penalty * params[num_thresholds:]
        loss = grad_ridge @ params[num_thresholds:] / 2 - np.log(likelihood).sum()
        return loss, np.append(grad_increments, grad_weights + grad_ridge)

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
            np.zeros(len(features)),
        ]
    )
    thresholds, weights = unpack_params(
        minimise_lbfgs(compute_loss_and_gradient, initial_params)
    )
    return OrdinalModel(grades.tolist(), thresholds.tolist(), features, weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _count_features(examples: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct features and their document frequencies, sorting in place to avoid a copy."""
    features = np.concatenate(examples)
    features.sort()
    starts, counts = find_runs(features)
    return features[starts], counts


def _select_features(
    examples: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by one-vs-rest G-tests and return them with their shrunken log odds ratios."""
    features, total_counts = _count_features(examples)
    features = features[total_counts > 1]
    total_counts = total_counts[total_counts > 1]
    scores = np.zeros(len(features))
    for label in range(labels.max() + 1):
        class_examples = [examples[index] for index in np.flatnonzero(labels == label)]
        class_features, counts = _count_features(class_examples)
        matches, positions = lookup_features(features, class_features)
        class_counts = np.bincount(positions, counts[matches], len(features))
        # Contingency table: rows are this grade vs. the rest, columns are feature present vs.
        # absent. One pseudocount per column is split between the rows by class size.
        class_sizes = np.array(
            [len(class_examples), len(labels) - len(class_examples)]
        )[:, None]
        present_counts = np.stack([class_counts, total_counts - class_counts])
        observed = np.stack(
            [present_counts, class_sizes - present_counts], axis=1
        ) + class_sizes[:, None] / len(labels)
        expected = observed.sum(axis=0) * class_sizes[:, None] / len(labels)
        statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
        log_odds_ratio = np.abs(
            np.log(observed[0, 0] * observed[1, 1] / (observed[0, 1] * observed[1, 0]))
        )
        scores = np.maximum(
            scores,
            log_odds_ratio
            * (1 - CHI2_CRITICAL_VALUE / np.maximum(statistic, CHI2_CRITICAL_VALUE)),
        )
    selected = np.sort(np.argsort(-scores, kind="stable")[:MAX_FEATURES])
    selected = selected[scores[selected] > 0]
    return features[selected], scores[selected]


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise `objective`, which returns (loss, gradient), by L-BFGS until the loss plateaus."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        direction /= max(np.abs(direction).max() / 5, 1)
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        params = params + direction
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if improvement <= 1e-6 * max(loss, 1):
            break
        if direction @ grad_delta > 0:
            history.append((direction, grad_delta))
            scale = direction @ grad_delta / (grad_delta @ grad_delta)
    return params
