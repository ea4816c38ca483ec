"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules, one per root-to-node path. Lasso logistic regression
selects a sparse subset. The result is a short, interpretable rule list that Spark can evaluate.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

SHRINKAGE = 0.3
ROW_SHARE = 0.7
FEATURE_SHARE = 0.6
MIN_LEAF_ROWS = 2
NEWTON_STEPS, SWEEPS, TOLERANCE = 12, 30, 1e-3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a single expression over a struct of features."""
        terms = [
            when(_evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        return 1 / (1 + exp(-_sum_columns_pairwise([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit to 0/1 labels. If either class is missing, the model predicts the smoothed prior."""
    n_positive = labels.sum()
    prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return RuleEnsemble(prior, {})
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        set(_generate_candidate_rules(features, labels, prior, n_trees, max_depth)),
        key=_rule_sort_key,
    ):
        by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(by_coverage.values())
    design = np.array(
        [np.ones(len(labels), bool), *[_evaluate_rule(r, features) for r in rules]],
        "f4",
    )
    intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def augment_with_jitter(
    features: Mapping[str, np.ndarray], labels: np.ndarray, target_rows: int = 1500
) -> tuple[Mapping[str, np.ndarray], np.ndarray]:
    """Oversample a small dataset, adding Gaussian noise scaled to each feature's IQR.

    Many rules separate a small sample by a narrow margin. Only wide-margin rules survive the noise.
    """
    if not 0 < len(labels) < target_rows:
        return features, labels
    rng = np.random.default_rng(0)
    sampled_indices = rng.integers(0, len(labels), target_rows - len(labels))
    augmented = {}
    for name, values in features.items():
        noise = rng.normal(
            0, np.ptp(np.quantile(values, [0.25, 0.75])), len(sampled_indices)
        )
        augmented[name] = np.concatenate([values, values[sampled_indices] + noise])
    return augmented, np.concatenate([labels, labels[sampled_indices]])


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus ``penalty`` times the L1 norm of the weights.

    ``design`` has a row per weight; the first is the intercept, which is not penalised. Each Newton
    step solves its quadratic approximation by coordinate descent.
    """
    weights = np.zeros(len(design))
    penalties = np.r_[0.0, np.full(len(design) - 1, penalty)]
    for _ in range(NEWTON_STEPS):
        fitted = _sigmoid(weights.astype(design.dtype) @ design)
        gradient = (design @ (fitted - labels).astype(design.dtype)).astype(
            float
        ) / len(labels)
        hessian = (
            (design * np.maximum(fitted * (1 - fitted), 1e-4)) @ design.T / len(labels)
        )
        for _ in range(SWEEPS):
            previous_weights = weights.copy()
            for index, row in enumerate(hessian):
                rho = weights[index] * row[index] - gradient[index]
                weight = np.sign(rho) * max(abs(rho) - penalties[index], 0) / row[index]
                if weight != weights[index]:
                    gradient += (weight - weights[index]) * row
                    weights[index] = weight
            if np.abs(weights - previous_weights).max() < TOLERANCE:
                break
    return weights


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees and yield the path to every non-root node as a rule."""
    rng = np.random.default_rng(0)
    names = sorted(features)
    sort_orders = {name: np.argsort(features[name], kind="stable") for name in names}
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        fitted = _sigmoid(log_odds)
        residual = labels - fitted
        variance = fitted * (1 - fitted)
        sample_mask = rng.random(len(labels)) < ROW_SHARE
        feature_subset = rng.permutation(names)[
            : int(np.ceil(FEATURE_SHARE * len(names)))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            row_mask, splits = node_mask & sample_mask, []
            for name in feature_subset if len(path) < max_depth else ():
                order = sort_orders[name][row_mask[sort_orders[name]]]
                splits.append(
                    (*_find_best_split(features[name][order], residual[order]), name)
                )
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 1e-9:
                log_odds[node_mask] += (
                    SHRINKAGE
                    * residual[row_mask].sum()
                    / (variance[row_mask].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(name, above, threshold)
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield tuple(sorted((*path, condition)))


def _find_best_split(values: np.ndarray, residual: np.ndarray) -> tuple[float, float]:
    """Return the squared-error reduction and threshold of the best split of sorted ``values``."""
    n_left = np.arange(MIN_LEAF_ROWS, len(values) - MIN_LEAF_ROWS + 1)
    n_left = n_left[values[n_left - 1] < values[n_left]]
    if not len(n_left):
        return 0.0, 0.0
    left_sums = np.cumsum(residual - residual.mean())[n_left - 1]
    gains = left_sums**2 * len(values) / (n_left * (len(values) - n_left))
    split_index = n_left[gains.argmax()]
    return float(gains.max()), float(
        (values[split_index - 1] + values[split_index]) / 2
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, [condition.holds(features) for condition in rule])


def _rule_sort_key(rule: Rule) -> tuple[int, Rule]:
    return len(rule), rule


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _sum_columns_pairwise(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return (
        _sum_columns_pairwise(terms[:mid]) + _sum_columns_pairwise(terms[mid:])
        if mid
        else terms[0]
    )
