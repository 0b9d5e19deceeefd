"""A sparse ensemble of conjunctive rules (RuleFit; Friedman and Popescu, 2008).

Boosted trees generate one candidate rule per root-to-node path. Logistic regression with a lasso
penalty then selects a small subset. The resulting model is human-readable and compiles to a single
Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tideline.functions.columns import all_of

Statistics = Mapping[str, np.ndarray]

_MIN_LEAF_SIZE = 5
_LEARNING_RATE = 0.5


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Statistics | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a Spark expression over a struct of features."""
        terms = [
            when(_matches_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Statistics,
    labels: np.ndarray,
    n_trees: int = 30,
    depth: int = 3,
    sparsity: float = 0.1,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, falling back to the smoothed prior if a class is missing.

    The lasso penalty is ``sparsity`` times the expected magnitude of spurious correlations, given
    the number of rules and rows.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rules = _generate_boosted_rules(
        features, labels, prior, n_trees, depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {
        np.packbits(_matches_rule(rule, features)).tobytes(): rule
        for rule in sorted(rules, key=len, reverse=True)
    }
    if not rules_by_mask:
        return RuleEnsemble(prior, {})
    rules = list(rules_by_mask.values())
    indicators = [
        np.ones(len(labels), bool),
        *(_matches_rule(rule, features) for rule in rules),
    ]
    penalty = sparsity * np.sqrt(np.log(len(indicators)) / len(labels))
    intercept, *weights = _fit_lasso_logistic(
        np.array(indicators, np.float32), labels, penalty
    ).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def _matches_rule(rule: Rule, features: Statistics | Column) -> np.ndarray | Column:
    return all_of(condition.holds(features) for condition in rule)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _generate_boosted_rules(
    features: Statistics,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield all node paths of gradient-boosted trees grown with row and feature subsampling."""
    logits = np.full(len(labels), prior)
    for _ in range(n_trees):
        residuals = labels - _sigmoid(logits)
        feature_names = rng.permutation(list(features))[
            : len(features) // 2 + 1
        ].tolist()
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.7))]
        while nodes:
            path, rows = nodes.pop()
            node_features = {name: features[name][rows] for name in feature_names}
            split = (
                _find_best_split(node_features, residuals[rows])
                if len(path) < depth
                else None
            )
            if split:
                for condition in (split, split._replace(above=False)):
                    nodes.append(
                        ((*path, condition), rows[condition.holds(node_features)])
                    )
                    yield (*path, condition)
            elif path:
                logits[_matches_rule(path, features)] += (
                    _LEARNING_RATE * residuals[rows].mean()
                )


def _find_best_split(features: Statistics, residuals: np.ndarray) -> Condition | None:
    """Return the split that most reduces squared error, or None if no split reduces it."""
    n_rows = len(residuals)
    best_split = None
    best_gain = 1e-6
    if n_rows < 2 * _MIN_LEAF_SIZE:
        return None
    left_sizes = np.arange(_MIN_LEAF_SIZE, n_rows - _MIN_LEAF_SIZE + 1)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        lower = values[order[left_sizes - 1]]
        upper = values[order[left_sizes]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[left_sizes - 1]
        gains = (
            (lower < upper)
            * left_sums**2
            * n_rows
            / (left_sizes * (n_rows - left_sizes))
        )
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best_split = Condition(name, True, float(lower[idx] + upper[idx]) / 2)
            best_gain = gains[idx]
    return best_split


def _fit_lasso_logistic(
    terms: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``terms`` using coordinate descent within Newton steps.

    The first row is the intercept term, which is not penalised.
    """
    weights = np.zeros(len(terms))
    for _ in range(15):
        probs = _sigmoid(weights.astype(np.float32) @ terms)
        gradient = (terms @ (labels - probs).astype(np.float32)).astype(
            np.float64
        ) / len(labels)
        hessian = (
            (terms * np.maximum(probs * (1 - probs), 1e-3)) @ terms.T / len(labels)
        )
        for j in list(range(len(terms))) * 30:
            rho = gradient[j] + hessian[j, j] * weights[j]
            new_weight = (
                np.copysign(max(abs(rho) - penalty * (j > 0), 0), rho) / hessian[j, j]
            )
            if new_weight != weights[j]:
                gradient -= hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
    return weights
