"""Quality filtering by weak supervision: labeling rules vote or abstain, and are weighted by their mutual agreement.

Requiring every rule to pass would reject a good text for a single failed check. Instead, true quality is modelled as a
latent variable, expectation-maximisation estimates each rule's vote distribution on good and bad texts (Dawid and Skene
1979; Ratner et al. 2016), and each text is scored by its posterior probability of being good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from varloom.frames import with_columns
from varloom.llm.arrays import from_lists
from varloom.llm.logistic import sigmoid
from varloom.llm.scratch import checkpoint_table
from varloom.llm.text_statistics import COUNT_FIELDS, with_statistics

BAD, ABSTAIN, GOOD = -1, 0, 1
# Vote pattern counts are collected to the driver; this caps them at 3 ** MAX_RULES rows.
MAX_RULES = 12
# Pseudocounts (bad, abstain, good) for bad and good texts, encoding the prior that rules are better than chance.
_PRIOR_VOTE_COUNTS = np.array([[2.0, 1.0, 1.0], [0.5, 1.0, 2.5]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by two SQL predicates on ``with_statistics`` columns. Abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"

    @property
    def sql(self) -> str:
        return f"CASE WHEN {self.bad} THEN {BAD}Y WHEN {self.good} THEN {GOOD}Y ELSE {ABSTAIN}Y END"


RULES = (
    LabelingRule("length", bad="n_words < 20", good="n_words >= 50"),
    LabelingRule("word_length", bad="mean_word_length NOT BETWEEN 3 AND 10"),
    LabelingRule(
        "symbols", bad="symbols_per_word > 0.1", good="symbols_per_word < 0.02"
    ),
    LabelingRule("letters", bad="letter_share < 0.8", good="letter_share > 0.9"),
    LabelingRule("capitals", bad="capital_share > 0.3"),
    LabelingRule("digits", bad="digit_share > 0.2"),
    LabelingRule("repeated_lines", bad="dup_line_share > 0.3"),
    LabelingRule(
        "repeated_phrases",
        bad="repeat_word_share > 0.2",
        good="repeat_word_share < 0.05",
    ),
    LabelingRule(
        "variety", bad="distinct_word_share < 0.2", good="distinct_word_share > 0.5"
    ),
    LabelingRule(
        "dominant_word", bad="top_word_share > 0.2", good="top_word_share < 0.15"
    ),
    LabelingRule(
        "function_words",
        bad="short_word_share < 0.05",
        good="short_word_share BETWEEN 0.15 AND 0.6",
    ),
    LabelingRule(
        "sentences",
        bad="sentence_end_share NOT BETWEEN 0.01 AND 0.5",
        good="sentence_end_share < 0.25",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``vote_rates[rule, quality, vote - BAD]`` is P(vote | quality), with 0 = bad, 1 = good."""

    rules: Sequence[LabelingRule]
    good_share: float
    vote_rates: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = (
            self.vote_rates * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        correct = joint[:, 0, 0] + joint[:, 1, -1]
        incorrect = joint[:, 0, -1] + joint[:, 1, 0]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def _log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of a good text and the log-likelihood ratio for each rule and vote."""
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        prior, log_ratios = self._log_odds()
        return sigmoid(
            prior + log_ratios[np.arange(len(self.rules)), votes - BAD].sum(axis=1)
        )

    @property
    def posterior_sql(self) -> str:
        """The SQL equivalent of ``posterior``, evaluated on the array column ``votes``."""
        prior, log_ratios = self._log_odds()
        weight_lists = (
            ", ".join(f"{weight!r}D" for weight in weights)
            for weights in log_ratios.tolist()
        )
        terms = [
            f"{prior!r}D",
            *(
                f"array({weight_list})[votes[{i}] - {BAD}]"
                for i, weight_list in enumerate(weight_lists)
            ),
        ]
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows. Only the count of each distinct vote pattern is collected."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"need 1 to {MAX_RULES} rules")
    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    patterns, counts = (
        from_lists(pattern_counts["votes"])[0].reshape(-1, len(rules)),
        pattern_counts["count"].to_numpy(),
    )
    order = np.lexsort(patterns.T)
    patterns, counts = patterns[order], counts[order]

    # Initialize from the "all rules must pass" heuristic to fix which of the two latent classes is the good one.
    p_good = np.where((patterns == BAD).any(axis=1), 0.1, 0.99)
    for _ in range(_MAX_ITERATIONS):
        class_counts = (counts * (1 - p_good), counts * p_good)
        vote_counts = _PRIOR_VOTE_COUNTS + [
            [np.bincount(votes - BAD, weights, 3) for weights in class_counts]
            for votes in patterns.T
        ]
        model = LabelModel(
            rules,
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def compute_quality_posteriors(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Return ``doc_id``, the ``COUNT_FIELDS``, ``votes`` and ``posterior`` for each input row, and the fitted model.

    The texts are scanned once. Null text is treated as empty, and duplicate rows and null ids are processed like any
    other row. Empty input returns an empty DataFrame and a prior-only model.
    """
    votes_sql = f"array({', '.join(rule.sql for rule in rules)}) AS votes"
    votes_df = checkpoint_table(
        with_statistics(docs).selectExpr("document.doc_id", *COUNT_FIELDS, votes_sql)
    )
    model = fit_label_model(votes_df, rules)
    return with_columns(votes_df, posterior=model.posterior_sql), model
