"""A sparse rule ensemble (Friedman and Popescu, 2008), compiled into one column expression.

Boosted trees generate candidate rules: the path to each node is a conjunction of split conditions.
A logistic regression with a lasso penalty then fits the rule weights, shrinking most to zero.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from casemart.llm.columns import sigmoid
from casemart.llm.training import expit

N_CUT_POINTS = 63
MIN_LEAF_ROWS = 5
LEARNING_RATE = 0.3
TOLERANCE = 1e-6

Features = Mapping[str, np.ndarray]


class SplitCondition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of label 1 for a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), w).otherwise(0)
            for rule, w in self.weights.items()
        )
        return sigmoid(sum(terms, lit(self.intercept)))

    def __str__(self) -> str:
        lines = (
            f"{w:+.2f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: Features,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. Empty or single-class input gives a smoothed base rate."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    paths = sorted(
        set(_generate_boosted_rules(features, labels, prior, n_trees, max_depth))
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {
        _evaluate_rule(rule, features).tobytes(): rule
        for rule in sorted(paths, key=len)[::-1]
    }
    rules = list(rules_by_mask.values())
    activations = [
        np.ones(len(labels), bool),
        *(_evaluate_rule(rule, features) for rule in rules),
    ]
    intercept, *weights = _fit_lasso_logistic(
        np.column_stack(activations), labels, l1_penalty
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _generate_boosted_rules(
    features: Features, labels: np.ndarray, prior: float, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Grow trees on the logistic loss, each on a random half of the features, and yield paths."""
    cut_points = {
        name: _compute_cut_points(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(cut_points[name], values)
        for name, values in features.items()
    }
    scores = np.full(len(labels), prior)
    rng = np.random.default_rng(0)

    def grow_tree(
        rows: np.ndarray, path: Rule, feature_names: list[str]
    ) -> Iterator[Rule]:
        probs = expit(scores[rows])
        row_stats = (labels[rows] - probs, probs * (1 - probs), None)
        best_gain, best_split = TOLERANCE, None
        for name in feature_names if len(path) < max_depth else ():
            grad_sum, hess_sum, n_left = (
                np.bincount(bins[name][rows], stat).cumsum() for stat in row_stats
            )
            gains = grad_sum**2 / (hess_sum + 1) + (grad_sum[-1] - grad_sum) ** 2 / (
                hess_sum[-1] - hess_sum + 1
            )
            gains = (gains - gains[-1]) * (
                np.minimum(n_left, len(rows) - n_left) >= MIN_LEAF_ROWS
            )
            if gains.max() > best_gain:
                best_gain, best_split = gains.max(), (
                    name,
                    float(cut_points[name][gains.argmax()]),
                )
        if best_split is None:
            scores[rows] += (
                LEARNING_RATE * row_stats[0].sum() / (row_stats[1].sum() + 1)
            )
            return
        for condition in (
            SplitCondition(best_split[0], above, best_split[1])
            for above in (False, True)
        ):
            yield tuple(sorted((*path, condition)))
            yield from grow_tree(
                rows[condition.holds(features)[rows]], (*path, condition), feature_names
            )

    for _ in range(n_trees):
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        yield from grow_tree(np.arange(len(labels)), (), feature_names)


def _compute_cut_points(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values, at evenly spaced quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, N_CUT_POINTS))
    )
    cut_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct))[-N_CUT_POINTS:]
    )
    cut_indices = cut_indices[cut_indices < len(distinct) - 1]
    return (distinct[cut_indices] + distinct[cut_indices + 1]) / 2


def _fit_lasso_logistic(
    activations: np.ndarray, labels: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus an L1 penalty on all weights but the first (the intercept).

    Each Newton step solves its penalised quadratic by coordinate descent, as glmnet does.
    """
    patterns, pattern_indices = np.unique(
        np.packbits(activations, axis=1), axis=0, return_inverse=True
    )
    design = np.unpackbits(patterns, axis=1, count=activations.shape[1]).astype(float)
    freqs = np.bincount(pattern_indices) / len(labels)
    positive_freqs = np.bincount(pattern_indices, labels) / len(labels)
    penalties = np.append(0, np.full(design.shape[1] - 1, l1_penalty))

    def loss(weights: np.ndarray) -> float:
        scores = design @ weights
        return (
            freqs @ np.logaddexp(0, scores)
            - positive_freqs @ scores
            + penalties @ abs(weights)
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = expit(design @ weights)
        gradient = design.T @ (freqs * probs - positive_freqs)
        hessian = (design.T * freqs * (probs * (1 - probs) + TOLERANCE)) @ design
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while loss(weights + step) > loss(weights):
            step /= 2
        improvement, weights = loss(weights) - loss(weights + step), weights + step
        if improvement < TOLERANCE:
            return weights


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = weights.copy()
    gradient = gradient.copy()
    total_change = np.inf
    while total_change > TOLERANCE / 100:
        total_change = 0
        for j in np.flatnonzero((weights != 0) | (abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                np.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
            )
            gradient += hessian[j] * (new_weight - weights[j])
            total_change += hessian[j, j] * (new_weight - weights[j]) ** 2
            weights[j] = new_weight
    return weights
