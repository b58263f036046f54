"""Learn an ordered list of threshold rules by sequential covering, based on IREP.

Each rule is grown on two thirds of the uncovered examples by adding the condition with the highest
FOIL gain until it covers no negatives, and is then pruned on the remaining third. The examples it
covers are removed, and the next rule is learned from the rest. (Fürnkranz and Widmer, ICML 1994;
Cohen, ICML 1995.)
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

GROW_SET_FRACTION = 2 / 3

# Stop training after this many consecutive grow/prune splits yield no acceptable rule.
MAX_ATTEMPTS = 3

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the positives and negatives it covered first."""

    conditions: tuple[Condition, ...]
    positives: int = 0
    negatives: int = 0

    def holds(self, features: Features) -> np.ndarray | Column:
        """Return whether all conditions hold."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def fit_rules(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_positives: int = 2,
    seed: int = 0,
) -> list[Rule]:
    """Fit rules covering the positive examples. Return no rules unless both classes are present."""
    rng = np.random.default_rng(seed)
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    failures = 0
    while failures < MAX_ATTEMPTS and (uncovered & is_positive).any():
        grow_mask = uncovered & (rng.random(len(is_positive)) < GROW_SET_FRACTION)
        unpruned = _grow_rule(features, is_positive, grow_mask)
        conditions = _prune_rule(
            unpruned, features, is_positive, uncovered & ~grow_mask
        )
        covered = uncovered & (
            Rule(conditions).holds(features) if conditions else False
        )
        true_positives = int((covered & is_positive).sum())
        false_positives = int((covered & ~is_positive).sum())
        if true_positives >= max(
            min_positives, min_precision * (true_positives + false_positives), 1
        ):
            rules.append(Rule(conditions, true_positives, false_positives))
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    conditions = ()
    while is_positive[covered].any() and not is_positive[covered].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _best_splits(name, values[covered], is_positive[covered])
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=operator.itemgetter(0))
        conditions, covered = (*conditions, condition), covered & condition.holds(
            features
        )
    return conditions


def _best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return a feature's best condition in each direction, scored by gain, then split margin."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    is_positive = is_positive[order]
    split_indices = np.flatnonzero(np.diff(values) > 0)
    if not len(split_indices):
        return []
    left_counts = np.cumsum(is_positive)[split_indices], split_indices + 1
    right_counts = is_positive.sum() - left_counts[0], len(values) - left_counts[1]
    candidates = []
    for above, (true_positives, num_covered) in (
        (False, left_counts),
        (True, right_counts),
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / is_positive.mean()
        )
        low, high = values[split_indices[gains.argmax()] :][:2].tolist()
        if gains.max() > 1e-9:
            score = round(float(gains.max()), 9), (high - low) / float(values.std())
            candidates.append(
                (score, Condition(name, above, _choose_threshold(low, high)))
            )
    return candidates


def _choose_threshold(low: float, high: float) -> float:
    """Choose a threshold in the middle half of the interval, with few digits for readability."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) < (high - low) / 4 and x < high), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    holdout_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix with the best smoothed precision on the holdout set."""

    def smoothed_precision(prefix: tuple[Condition, ...]) -> float:
        covered_labels = is_positive[holdout_mask & Rule(prefix).holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = [conditions[:size] for size in range(1, len(conditions) + 1)]
    return max(prefixes, key=smoothed_precision, default=())
