"""Weak supervision: estimate the accuracy of voting rules without labels (Dawid and Skene, 1979)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 14

# Priors, weighted by a pseudo-count of documents: most documents are good, a rule rarely rejects a good
# one, and each rule detects only some kinds of bad ones. The priors also fix which latent class is "good".
_PRIOR_DOCUMENTS = 20
_GOOD_SHARE = 0.8
_RIGHT_ON_GOOD = 0.995
_RIGHT_ON_BAD = 0.25
_MAX_STEPS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """The fraction of good documents, and each rule's accuracy on good and bad ones, excluding abstentions."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's positive and negative vote weights.

        Weights are log-likelihood ratios. A rule that does worse than chance is ignored rather than inverted.
        """
        positive_weights = np.maximum(
            np.log(self.right_on_good / (1 - self.right_on_bad)), 0
        )
        negative_weights = np.minimum(
            np.log((1 - self.right_on_good) / self.right_on_bad), 0
        )
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            positive_weights,
            negative_weights,
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good given its votes (1, -1, or 0 to abstain)."""
        prior, positive_weights, negative_weights = self.evidence()
        terms = [
            F.element_at(F.lit([negative_weight, 0.0, positive_weight]), vote + 2)
            for vote, positive_weight, negative_weight in zip(
                votes, positive_weights.tolist(), negative_weights.tolist(), strict=True
            )
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior))))


def _run_em_step(
    model: LabelModel,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
    counts: np.ndarray,
) -> LabelModel:
    """Run one expectation-maximisation step over the distinct vote patterns."""

    def estimate_rate(successes, trials, prior_rate: float):
        return (successes + prior_rate * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

    prior, positive_weights, negative_weights = model.evidence()
    good_counts = counts / (
        1
        + np.exp(
            -(prior + is_positive @ positive_weights + is_negative @ negative_weights)
        )
    )
    bad_counts = counts - good_counts
    has_vote = is_positive | is_negative
    return LabelModel(
        estimate_rate(good_counts.sum(), counts.sum(), _GOOD_SHARE),
        estimate_rate(
            good_counts @ is_positive, good_counts @ has_vote, _RIGHT_ON_GOOD
        ),
        estimate_rate(bad_counts @ is_negative, bad_counts @ has_vote, _RIGHT_ON_BAD),
    )


def fit_label_model(df: DataFrame, votes: Sequence[Column]) -> LabelModel:
    """Estimate the rules' accuracies from the agreement between their votes across all rows.

    Spark counts the rows for each vote pattern. These counts are sufficient statistics for the likelihood,
    and there are at most `3 ** len(votes)` of them, regardless of corpus size.
    """
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"A label model takes 1 to {MAX_RULES} rules.")
    vote_columns = [
        vote.cast("tinyint").alias(f"vote_{i}") for i, vote in enumerate(votes)
    ]
    pattern_counts = (
        df.select(vote_columns)
        .groupBy([f"vote_{i}" for i in range(len(votes))])
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [(name, "ascending") for name in pattern_counts.column_names]
    )
    *patterns, counts = (column.to_numpy() for column in pattern_counts.columns)
    is_positive = np.column_stack(patterns) > 0
    is_negative = np.column_stack(patterns) < 0
    model = LabelModel(
        _GOOD_SHARE,
        np.full(len(votes), _RIGHT_ON_GOOD),
        np.full(len(votes), _RIGHT_ON_BAD),
    )
    for _ in range(_MAX_STEPS):
        previous_model = model
        model = _run_em_step(model, is_positive, is_negative, counts)
        if np.abs(np.hstack(model) - np.hstack(previous_model)).max() < _TOLERANCE:
            break
    return model
