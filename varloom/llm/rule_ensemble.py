"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit, Friedman and Popescu 2008).

Shallow gradient-boosted trees are trained on text statistics, and the path to each node becomes a conjunctive rule.
Lasso logistic regression selects a small subset of the rules, which is compiled into one Spark column expression.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from varloom.llm.logistic import fit_logistic, sigmoid
from varloom.llm.tables import collect_bounded_sample
from varloom.llm.text_statistics import RATIO_EXPRESSIONS, with_statistics

STATISTICS = ("n_words", *RATIO_EXPRESSIONS)
_LEARNING_RATE = 0.3
_LEAF_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Rule:
    """A conjunction of range conditions, each of the form ``low < statistic <= high``."""

    bounds: tuple[tuple[str, float, float], ...] = ()

    def narrowed(
        self, statistic: str, low: float = -math.inf, high: float = math.inf
    ) -> "Rule":
        bounds = {name: limits for name, *limits in self.bounds}
        old_low, old_high = bounds.get(statistic, (low, high))
        bounds[statistic] = (max(low, old_low), min(high, old_high))
        return Rule(tuple((name, *bounds[name]) for name in sorted(bounds)))

    def holds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        return np.all(
            [
                (low < features[name]) & (features[name] <= high)
                for name, low, high in self.bounds
            ],
            axis=0,
        )

    @property
    def sql(self) -> str:
        conditions = (
            (name, *comparison)
            for name, low, high in self.bounds
            for comparison in ((">", low), ("<=", high))
        )
        return " AND ".join(
            f"{name} {op} {limit!r}D"
            for name, op, limit in conditions
            if math.isfinite(limit)
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A trained model. ``weights`` maps each rule to its term in the log-odds of good quality, largest magnitude first."""

    bias: float
    weights: dict[Rule, float]

    @property
    def probability(self) -> Column:
        """The predicted probability, as an expression over the columns of ``with_statistics``."""
        terms = [
            f"{self.bias!r}D",
            *(
                f"IF({rule.sql}, {weight!r}D, 0D)"
                for rule, weight in self.weights.items()
            ),
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for each input row, including duplicates and null ids. Null text scores as empty."""
        return with_statistics(docs).select(
            "document.doc_id", self.probability.alias("score")
        )

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, preserving all columns. Requires no shuffle."""
        return (
            with_statistics(docs)
            .where(self.probability >= threshold)
            .select("document.*")
        )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the log-likelihood gain of the best split and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values)
    values = values[order]
    cum_residual = np.cumsum(residuals[order])
    cum_hessian = np.cumsum(hessians[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    splits = splits[
        (splits + 1 >= _MIN_LEAF_ROWS) & (len(values) - splits > _MIN_LEAF_ROWS)
    ]
    if not len(splits):
        return 0.0, 0.0

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_PENALTY)

    gains = score_leaf(cum_residual[splits], cum_hessian[splits]) + score_leaf(
        cum_residual[-1] - cum_residual[splits], cum_hessian[-1] - cum_hessian[splits]
    )
    best = splits[gains.argmax()]
    return (
        gains.max() - score_leaf(cum_residual[-1], cum_hessian[-1]),
        float(values[best] + values[best + 1]) / 2,
    )


def _iter_tree_paths(
    features: Mapping[str, np.ndarray], labels: np.ndarray, n_trees: int, depth: int
) -> Iterator[Rule]:
    """Train gradient-boosted trees and yield the path to each non-root node as a rule.

    Each tree subsamples rows and features to diversify the rules.
    """
    rng = np.random.default_rng(0)
    margins = np.full(
        len(labels), math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        nodes = [(Rule(), np.flatnonzero(rng.random(len(labels)) < 0.7), depth)]
        while nodes:
            rule, rows, remaining_depth = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        features[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in feature_names
                if remaining_depth
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 0:
                margins[rows] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (hessians[rows].sum() + _LEAF_PENALTY)
                )
                continue
            left_rule = rule.narrowed(name, high=threshold)
            right_rule = rule.narrowed(name, low=threshold)
            is_left = features[name][rows] <= threshold
            nodes += [
                (left_rule, rows[is_left], remaining_depth - 1),
                (right_rule, rows[~is_left], remaining_depth - 1),
            ]
            yield from (left_rule, right_rule)


def train_rule_ensemble(
    labelled: DataFrame,
    n_trees: int = 40,
    depth: int = 3,
    max_rows: int = 20_000,
    l1: float = 1e-3,
) -> RuleEnsemble:
    """Train on a sample of at most ``max_rows`` ``doc_id, text, label`` rows from ``tables.build_labelled_examples``.

    Duplicate rows count as separate examples. Rules that match the same examples are deduplicated, keeping the
    shortest. Unless both labels are present, the model has no rules and scores every text as the smoothed fraction of
    positive examples, which is 0.5 for empty input.
    """

    def extract_features(df: DataFrame) -> DataFrame:
        return with_statistics(df).select(
            "document.doc_id", "document.label", *STATISTICS
        )

    sample = collect_bounded_sample(
        labelled, labelled.count(), max_rows, extract_features
    )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    labels = sample["label"].to_numpy()
    longest_first = sorted(
        _iter_tree_paths(features, labels, n_trees, depth),
        key=lambda rule: -len(rule.bounds),
    )
    rules = list(
        {
            np.packbits(rule.holds(features)).tobytes(): rule for rule in longest_first
        }.values()
    )
    design_matrix = (
        np.array([rule.holds(features) for rule in rules], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    bias, weights = fit_logistic(design_matrix, labels, l1)
    return RuleEnsemble(
        bias,
        {
            rules[i]: float(weights[i])
            for i in np.argsort(-np.abs(weights))
            if weights[i]
        },
    )
