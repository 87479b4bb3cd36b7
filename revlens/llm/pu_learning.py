"""Non-negative positive-unlabelled learning of a logistic model, in numpy.

Only trusted positives and unlabelled rows are needed. Given the share of
positives among all rows (the class prior), the risk of negatives is what the
unlabelled rows cost as negatives, less what the positives among them cost.
That difference can't be below zero for a true model, so training steps back
whenever it is.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_cut(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
             slack: float = 0.002) -> float:
    """The cut between scores of positives and negatives with the fewest expected errors.

    Errors are the non-negative risk with a cost of 1 for each wrong side. Of
    all cuts within `slack` of the best, takes the middle one.
    """
    cuts = np.unique(np.concatenate([positive, unlabelled]))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts, "left") / len(scores)
    found = prior * above(positive)
    errors = prior - found + np.maximum(0, above(unlabelled) - found)
    good = np.flatnonzero(errors <= errors.min() + slack)
    return float((cuts[max(good[0] - 1, 0)] + cuts[good[-1]]) / 2)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, threshold: float,
        steps: int = 400, rate: float = 0.05, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model, the last one its intercept.

    prior is the share of positives among unlabelled rows. Minimises the
    non-negative risk with Adam over all rows, then shifts the intercept so
    that the best cut between the classes has the score `threshold`. Without
    rows of either kind the model answers with the prior.
    """
    prior = float(np.clip(prior, 1e-3, 1 - 1e-3))
    weights = np.zeros(positive.shape[1] + 1, np.float64)
    weights[-1] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return weights
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    gradient = lambda rows, slope: np.append(slope @ rows, slope.sum()) / len(rows)
    for step in range(1, steps + 1):
        in_p = positive @ weights[:-1] + weights[-1]
        in_u = unlabelled @ weights[:-1] + weights[-1]
        as_negative = gradient(unlabelled, sigmoid(in_u)) - prior * gradient(positive, sigmoid(in_p))
        negative_risk = np.logaddexp(0, in_u).mean() - prior * np.logaddexp(0, in_p).mean()
        if negative_risk >= 0:
            slope = as_negative + prior * gradient(positive, sigmoid(in_p) - 1)
        else:
            slope = -as_negative
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    cut = best_cut(positive @ weights[:-1], unlabelled @ weights[:-1], prior)
    weights[-1] = np.log(threshold / (1 - threshold)) - cut
    return weights
