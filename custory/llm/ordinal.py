"""The cumulative-link (proportional odds) model of McCullagh 1980 on sparse binary features.

One weight vector gives a score, and P(grade > k) = sigmoid(score - threshold[k]) for ascending thresholds.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from custory.llm.batches import segment_sums

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score with P(grade >= k) for each grade k from 0, followed by a zero."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return np.exp(-np.logaddexp(0, cutpoints - scores[:, None]))


def fit_ordinal(
    feature_indices: np.ndarray,
    feature_counts: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    levels: int,
    l1: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit (weights, thresholds) by maximum likelihood with an `l1` penalty on the weights.

    `feature_indices` concatenates the active features of all examples, and `feature_counts` gives the number per
    example. Thresholds are parameterised as the first threshold plus softplus gaps, which keeps them ordered. A weak
    Gaussian prior keeps them finite when a grade has no examples.
    """

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[n_features], np.logaddexp(0, params[n_features + 1 :]))
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = segment_sums(params[feature_indices], feature_counts)
        raw_cuts = params[n_features:]
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        # The probability of a grade is P(above its lower cutpoint) * P(below its upper cutpoint) * (1 - exp(-gap)).
        lower_nll = np.logaddexp(0, cutpoints[grades] - scores)
        upper_nll = np.logaddexp(0, scores - cutpoints[grades + 1])
        gap_factor = np.maximum(-np.expm1(-np.diff(cutpoints)), 1e-300)[grades]
        grad_lower = -np.expm1(-lower_nll)
        grad_upper = np.expm1(-upper_nll)
        grad_gap = 1 - 1 / gap_factor
        grad_cutpoints = np.bincount(grades, grad_lower - grad_gap, levels + 1)
        grad_cutpoints += np.bincount(grades + 1, grad_upper + grad_gap, levels + 1)
        grad_raw_cuts = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.exp(-np.logaddexp(0, -raw_cuts[1:]))
        )
        grad_weights = np.bincount(
            feature_indices,
            np.repeat(-grad_lower - grad_upper, feature_counts),
            n_features,
        )
        return (
            lower_nll + upper_nll - np.log(gap_factor)
        ).sum() + raw_cuts @ raw_cuts / 200, np.append(
            grad_weights, grad_raw_cuts + raw_cuts / 100
        )

    fitted_params = _minimise(
        loss_and_grad,
        penalties=np.append(np.full(n_features, l1), np.zeros(levels - 1)),
    )
    return fitted_params[:n_features], compute_thresholds(fitted_params)


def _minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise a smooth loss plus ``penalties @ abs(params)`` with orthant-wise L-BFGS (OWL-QN, Andrew and Gao 2007)."""
    params = np.zeros_like(penalties)
    is_penalised = penalties > 0
    objective, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        pseudo_grad = grad + np.where(
            params, penalties * np.sign(params), -np.clip(grad, -penalties, penalties)
        )
        orthant = np.where(params, np.sign(params), -np.sign(pseudo_grad))
        direction = -_inverse_hessian_times(pseudo_grad, history)
        for step_size in 0.5 ** np.arange(30):
            trial_params = params + step_size * direction
            trial_params[is_penalised & (trial_params * orthant <= 0)] = 0
            loss, trial_grad = loss_and_grad(trial_params)
            if (improvement := objective - loss - penalties @ np.abs(trial_params)) > 0:
                break
        else:
            break
        history.append((trial_params - params, trial_grad - grad))
        params = trial_params
        grad = trial_grad
        objective = objective - improvement
        if improvement < _TOLERANCE * objective:
            break
    return params


def _inverse_hessian_times(
    pseudo_grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to the free parameters, those with a nonzero pseudo-gradient."""
    free_indices = np.flatnonzero(pseudo_grad)
    pairs = [
        (step[free_indices], grad_diff[free_indices])
        for step, grad_diff in history
        if step[free_indices] @ grad_diff[free_indices] > 1e-12
    ]
    vector, alphas = pseudo_grad[free_indices], []
    for step, grad_diff in reversed(pairs):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector *= (
        pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1])
        if pairs
        else 1 / (1 + np.linalg.norm(vector))
    )
    for step, grad_diff in pairs:
        vector += (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
    result = np.zeros_like(pseudo_grad)
    result[free_indices] = vector
    return result
