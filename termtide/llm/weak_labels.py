"""Weak supervision: label texts with heuristics whose accuracies are estimated from their agreement.

Each labelling function votes good or bad, or abstains. The model assumes votes are conditionally independent
given the true class, with one accuracy per class for each function (Dawid and Skene, 1979), estimated by
expectation-maximisation. Spark counts the vote patterns over the whole corpus; ``n`` functions produce
at most ``3 ** n`` patterns, so the estimation itself is cheap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    length,
    lit,
    log,
    regexp_count,
    size,
    transform,
    when,
    xxhash64,
)

from termtide.functions.terms import bind_once
from termtide.llm.columns import (
    has_word,
    split_lines,
    matched_length,
    repeats_in,
    split_words,
)
from termtide.llm.quality_rules import SYMBOLS

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELLERS = 12
MIN_WORDS_TO_VOTE = 10

# Without these lower bounds, a single-class corpus would be split in two along unrelated correlations in the votes.
_LEAST_ACCURACY_ON_GOOD = 0.97
_LEAST_ACCURACY_ON_BAD = 0.1
# Pseudo-counts of (correct, incorrect) votes for smoothing small corpora: good texts are rarely labelled bad.
_PRIOR_VOTES = {GOOD: (200, 0.2), BAD: (1, 1)}
_TOLERANCE, _MAX_STEPS = 1e-9, 1000


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on one defect metric of a text and its words; abstains if it is null or between the two thresholds."""

    name: str
    flaw: Callable[[Column, Column], Column]
    good_below: float
    bad_above: float

    def vote(self, text: Column, words: Column) -> Column:
        def apply_thresholds(score: Column) -> Column:
            return (
                when(score < self.good_below, GOOD)
                .when(score > self.bad_above, BAD)
                .otherwise(ABSTAIN)
            )

        return when(
            size(words) >= MIN_WORDS_TO_VOTE,
            bind_once(self.flaw(text, words), apply_thresholds),
        ).otherwise(ABSTAIN)


def _make_match_ratio(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: matched_length(text, pattern) / length(text)


def _stray_punctuation_ratio(text: Column, words: Column) -> Column:
    return regexp_count(
        text, lit(r"\p{Punct}(?:(?<=[!?])[!?]+|\p{Punct}{2,}|(?<= .)(?= ))")
    ) / size(words)


def _adjacent_repeat_ratio(_: Column, words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i + 1))) / size(
        words
    )


def _repeated_phrase_ratio(_: Column, words: Column) -> Column:
    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    return bind_once(trigram_hashes, repeats_in) / size(words)


def _low_lexical_diversity_score(_: Column, words: Column) -> Column:
    """Return one minus the log type-token ratio. The log scale avoids penalizing long texts."""
    return 1 - log(size(array_distinct(words))) / log(size(words))


def _repeated_line_ratio(text: Column, _: Column) -> Column:
    lines = F.filter(split_lines(text), has_word)
    return bind_once(
        lines, lambda lines: when(size(lines) > 3, repeats_in(lines) / size(lines))
    )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", _make_match_ratio(SYMBOLS), good_below=0.01, bad_above=0.05
    ),
    LabellingFunction(
        "punctuation", _make_match_ratio(r"\p{Punct}+"), good_below=0.06, bad_above=0.12
    ),
    LabellingFunction(
        "stray_marks", _stray_punctuation_ratio, good_below=0.05, bad_above=0.25
    ),
    LabellingFunction(
        "capitals", _make_match_ratio(r"\p{Lu}{2,}"), good_below=0.05, bad_above=0.3
    ),
    LabellingFunction(
        "stutter", _adjacent_repeat_ratio, good_below=0.05, bad_above=0.3
    ),
    LabellingFunction(
        "repeated_phrases", _repeated_phrase_ratio, good_below=0.2, bad_above=0.45
    ),
    LabellingFunction(
        "poor_vocabulary", _low_lexical_diversity_score, good_below=0.15, bad_above=0.3
    ),
    LabellingFunction(
        "repeated_lines", _repeated_line_ratio, good_below=0.25, bad_above=0.45
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of votes. Abstentions are ignored."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_votes(
    text: Column, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> Column:
    """Return an array with each labelling function's vote. All abstain on null or very short texts."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give between 1 and {MAX_LABELLERS} labellers")
    return bind_once(
        split_words(text),
        lambda words: array(*(labeller.vote(text, words) for labeller in labellers)),
    )


def fit_label_model(
    texts: DataFrame, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Estimate the labelling functions' accuracies from their votes on the ``text`` column."""
    votes = texts.select(
        explode(array(compute_votes(col("text"), labellers))).alias("votes")
    )
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), len(labellers)
    )
    return estimate_label_model(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def estimate_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on vote pattern counts, initially labelling any pattern with a bad vote as bad."""

    def estimate_accuracy(
        weights: np.ndarray, label: int, min_accuracy: float
    ) -> np.ndarray:
        correct = weights @ (patterns == label)
        incorrect = weights @ (patterns == -label)
        return np.maximum(
            min_accuracy,
            (correct + _PRIOR_VOTES[label][0])
            / (correct + incorrect + sum(_PRIOR_VOTES[label])),
        )

    p_good = (patterns != BAD).all(axis=1).astype(float)
    for _ in range(_MAX_STEPS):
        model = LabelModel(
            (counts @ p_good + 2) / (counts.sum() + 3),
            estimate_accuracy(counts * p_good, GOOD, _LEAST_ACCURACY_ON_GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD, _LEAST_ACCURACY_ON_BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model
