"""Learn decision lists of threshold rules by sequential covering and compile them to SQL.

The learner uses incremental reduced-error pruning (Fürnkranz and Widmer, 1994), with false positives
weighted according to the required rule precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the predicate on NumPy arrays or Spark columns keyed by feature name."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules evaluated in order. The first match classifies a row as positive; unmatched rows are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_covered: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that cover the positive examples. The examples must be in random order.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
    held-out third. Learning stops at the first rule that covers fewer than `min_covered` positive
    examples, has precision below `min_precision`, or has more false than true positives on its
    holdout set. The list is empty unless both classes are present.
    """
    rules = []
    while labels.any() and not labels.all():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        held_out = rank_in_class % 3 == 0
        conditions = _grow_rule(
            _select_examples(examples, ~held_out), labels[~held_out]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions,
            _select_examples(examples, held_out),
            labels[held_out],
            min_precision,
        )
        covered = rule.holds(examples)
        below_minimum = (
            labels[covered].sum() < min_covered
            or labels[covered].mean() < min_precision
        )
        if below_minimum or _excess_positives(labels[covered & held_out], 0.5) < 0:
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no split has positive gain."""
    conditions = []
    while not labels.all():
        splits = [
            _find_best_split(name, above, examples[name], labels)
            for name in examples
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, over all splits between adjacent distinct values."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    n_covered, n_positive = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    if above:
        n_covered = len(labels) - n_covered
        n_positive = labels.sum() - n_positive
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best = int(gains.argmax())
    return float(gains[best]), Condition(
        feature,
        above,
        _pick_round_threshold(float(uniques[best]), float(uniques[best + 1])),
    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick the value with the fewest digits in the interval's middle half, for readability and a margin on both sides."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: Sequence[Condition],
    examples: Examples,
    labels: np.ndarray,
    precision: float,
) -> Rule:
    """Return the prefix of `conditions` that scores best on held-out examples, preferring the shortest on ties."""
    prefixes = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return max(
        prefixes,
        key=lambda rule: _excess_positives(labels[rule.holds(examples)], precision),
    )


def _excess_positives(labels: np.ndarray, precision: float) -> float:
    """Return the number of positive labels minus the number needed to reach `precision`."""
    return labels.sum() - precision * len(labels)


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
