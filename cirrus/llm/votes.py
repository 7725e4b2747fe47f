"""Weak supervision: combine rules that vote or abstain into one probability.

Every rule votes 1 (for), -1 (against) or 0 (abstain). When a rule votes, it is right with an unknown
probability under either true class; an abstention says nothing. Expectation-maximisation estimates
these probabilities and the share of the positive class from how the rules agree, without labels. It
needs only how often each combination of votes occurs, and Spark counts those, so what reaches the
driver is bounded by the number of rules and not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES = (-1, 0, 1)
MAX_RULES = 12


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of the positive class: `bias` plus `weights[rule][vote]` for each rule."""

    bias: float
    weights: dict[str, dict[int, float]]

    def probability(self) -> Column:
        """Posterior probability of the positive class, from the vote columns."""
        odds = reduce(add, (self._weight(name) for name in self.weights), F.lit(self.bias))
        return 1 / (1 + F.exp(-odds))

    def _weight(self, name: str) -> Column:
        w = self.weights[name]
        return F.when(F.col(name) > 0, w[1]).when(F.col(name) < 0, w[-1]).otherwise(w[0])


def fit(votes: DataFrame, names: Sequence[str], rounds: int = 60) -> VoteModel:
    """Estimate a model from the vote columns `names`.

    The start takes an item to be negative when any rule votes against it. That fixes which class is
    which. With no rows at all the model gives every item a probability of one half.
    """
    if len(names) > MAX_RULES:
        raise ValueError(f"{len(names)} rules; at most {MAX_RULES} can be combined")
    patterns = [(tuple(r[:-1]), r[-1]) for r in votes.groupBy(*names).count().collect()]
    if not patterns:
        return VoteModel(0.0, {n: dict.fromkeys(VALUES, 0.0) for n in names})
    total = sum(n for _, n in patterns)
    belief = [0.05 if min(v) < 0 else 0.95 for v, _ in patterns]
    for _ in range(rounds):
        positive = sum(q * n for q, (_, n) in zip(belief, patterns))
        share = (positive + 1) / (total + 2)
        bias = math.log(share / (1 - share))
        weights = []
        for j in range(len(names)):
            # votes of this rule by true class; the start counts stand for a rule that is mostly right
            good, bad = {1: 4.0, -1: 1.0}, {1: 1.0, -1: 4.0}
            for q, (v, n) in zip(belief, patterns):
                if v[j]:
                    good[v[j]] += q * n
                    bad[v[j]] += (1 - q) * n
            weights.append(
                {0: 0.0} | {x: math.log(good[x] / sum(good.values()) * sum(bad.values()) / bad[x]) for x in (1, -1)}
            )
        odds = [bias + sum(w[x] for w, x in zip(weights, v)) for v, _ in patterns]
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return VoteModel(bias, dict(zip(names, weights)))
