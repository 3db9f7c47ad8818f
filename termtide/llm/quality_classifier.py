"""A weakly supervised quality classifier that needs no manual labels.

The label model in ``weak_labels`` turns the heuristics' votes into a probability for each training text,
and those soft labels train a linear classifier on hashed features. The classifier uses words and word shapes
instead of the heuristics' metrics, so it can also score texts on which they abstain or disagree.
Training runs in independent shards whose weights are averaged; scoring is a single pass with no shuffle.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from termtide.functions.terms import bind_once
from termtide.llm.columns import has_word, null_to_empty, unpack_row, with_struct_fields
from termtide.llm.weak_labels import (
    ABSTAIN,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    fit_label_model,
    sigmoid,
    compute_votes,
)
from termtide.partitioning import repartition_if_small

TRAINING_ROWS = 20_000
FEATURE_BITS = 18

_ROWS_PER_SHARD = 2_500
_STEPS, _STEP_SIZE, _DECAY = 150, 2.0, 1e-5
_MAX_CLASS_WEIGHT = 30
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _char_class(character: str) -> int:
    """Return the bit flag for a character's class, or 0 for a space.

    The classes are lowercase or caseless letters and combining marks, uppercase letters, digits, full stops,
    commas and colons, exclamation and question marks, brackets (including quotes and dashes), and other symbols.
    """
    category = unicodedata.category(character)
    class_matches = (
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        category[0] == "L",
        category[0] == "N",
        character in ".。…",
        character in ",;:，、",
        character in "!?！？",
        category in ("Ps", "Pe", "Pi", "Pf", "Pd") or character in "'\"",
        True,
    )
    return 0 if character == " " else 1 << class_matches.index(True)


_CHAR_CLASSES = np.array(
    [_char_class(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


@dataclass(frozen=True)
class QualityModel:
    """The label model and the classifier trained on its labels: one weight per hashed feature, followed by the bias."""

    labels: LabelModel
    weights: np.ndarray

    def quality(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. A text without words scores 0."""
        weights = self.weights

        def log_odds(text: str) -> float:
            features = hashed_features(text)
            return (
                weights[features].sum() / features.shape[1] + weights[-1]
                if features.size
                else -np.inf
            )

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    sigmoid(
                        np.fromiter(
                            (log_odds(text.as_py()) for text in texts),
                            float,
                            len(texts),
                        )
                    )
                )

        return score(make_valid_utf8(null_to_empty(text)))


def hashed_features(text: str) -> np.ndarray:
    """Return four rows of feature indices with one column per word; a text's features are averaged over its words.

    The rows encode the word, its shape, the shape bigram, and repetition (of the previous word, or of an earlier
    word bigram). A word's shape consists of the character classes it contains and those of its first and last characters.
    """
    words = text.split()
    if not words:
        return np.empty((4, 0), np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    char_classes = _CHAR_CLASSES.take(
        np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32),
        mode="clip",
    )
    space_indices = np.flatnonzero(char_classes == 0)
    class_masks = np.bitwise_or.reduceat(char_classes, space_indices[:-1]).astype(
        np.uint64
    )
    shapes = (
        class_masks << 8 | char_classes[space_indices[:-1] + 1]
    ) << 8 | char_classes[space_indices[1:] - 1]

    features = np.zeros((4, len(words)), np.uint64)
    features[0], features[1], features[2] = (
        word_hashes,
        shapes + (1 << 56),
        shapes + (2 << 56),
    )
    features[2, 1:] += shapes[:-1] << 24
    bigrams = np.sort(word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:])
    features[3, 1:] = word_hashes[1:] == word_hashes[:-1]
    features[3, 2:] += (bigrams[1:] == bigrams[:-1]) * np.uint64(2)
    return ((features ^ features >> 29) * _HASH_MULTIPLIER >> 64 - FEATURE_BITS).view(
        np.int64
    )


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    training_rows: int = TRAINING_ROWS,
    text: str = "text",
) -> QualityModel:
    """Fit the label model on all documents, and train the classifier on a sample of about ``training_rows``.

    Sampling uses a hash of the text, so it doesn't depend on how the rows are stored, and duplicate texts count
    once. Texts on which every labelling function abstains are skipped; if none remain, the classifier predicts 0.5.
    """
    texts = documents.select(col(text).alias("text"))
    label_model = fit_label_model(repartition_if_small(texts), labellers)
    row_count = texts.count()
    num_shards = max(1, math.ceil(min(row_count, training_rows) / _ROWS_PER_SHARD))
    sample_key = pmod(xxhash64("text"), lit(max(1, row_count)))
    sampled = texts.filter(
        (sample_key < training_rows) & has_word(col("text"))
    ).distinct()
    sharded = sampled.withColumn(
        "shard", (sample_key % num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    examples = sharded.select(
        "shard", make_valid_utf8("text"), compute_votes(col("text"), labellers)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text")
        votes = np.array(shard["votes"].to_pylist())
        has_label = (votes != ABSTAIN).any(axis=1)
        labelled_features = (
            hashed_features(text.as_py()) for text in shard["text"].filter(has_label)
        )
        weights = _fit_logistic_regression(
            labelled_features, label_model.posterior(votes[has_label])
        )
        features = np.flatnonzero(np.append(weights[:-1], 1))
        return pa.table({"feature": features, "weight": weights[features]})

    by_shard = examples.toDF("shard", "text", "votes").groupBy("shard")
    shard_weights = by_shard.applyInArrow(train_shard, "feature bigint, weight double")
    sums = (
        shard_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"), count("*").alias("shards"))
        .toArrow()
    )
    weights = np.zeros(2**FEATURE_BITS + 1, np.float32)
    weights[sums["feature"].to_numpy()] = sums["weight"].to_numpy() / sums[
        "shards"
    ].to_numpy().max(initial=1)
    return QualityModel(label_model, weights)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``quality`` score to every row, and a ``kept`` flag that is true if the score is at least ``threshold``.

    A null text or one without words scores 0, and long texts are not truncated. Rows are scored independently,
    so this also works on streaming DataFrames, and duplicate rows get the same score.
    """

    def apply_threshold(quality: Column) -> Column:
        return struct(quality.alias("quality"), (quality >= threshold).alias("kept"))

    return with_struct_fields(
        documents, bind_once(model.quality(text), apply_threshold)
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with their original columns."""
    scored = score_quality(
        documents.select(struct("*").alias("row"), col(text).alias("text")), model
    )
    return unpack_row(scored.filter("kept"))


def _fit_logistic_regression(
    examples: Iterator[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft targets with Nesterov accelerated gradient descent.

    The minority class is upweighted, because low-quality texts may be rare.
    """
    weights = lookahead = np.zeros(2**FEATURE_BITS + 1)
    if not len(targets):
        return weights
    features, values = [], []
    for example in examples:
        unique_features, counts = np.unique(example, return_counts=True)
        features.append(np.append(unique_features, 2**FEATURE_BITS))
        values.append(np.append(counts / max(1, example.shape[1]), 1))
    sizes = np.array([len(row) for row in features])
    features, values, starts = (
        np.concatenate(features),
        np.concatenate(values),
        sizes.cumsum() - sizes,
    )

    is_positive = targets >= 0.5
    class_frequency = np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    sample_weights = np.minimum(1 / class_frequency, _MAX_CLASS_WEIGHT)
    sample_weights /= sample_weights.sum()

    for step in range(_STEPS):
        errors = (
            sigmoid(np.add.reduceat(lookahead[features] * values, starts)) - targets
        ) * sample_weights
        gradient = (
            np.bincount(features, errors.repeat(sizes) * values) + _DECAY * lookahead
        )
        previous_weights = weights
        weights = lookahead - _STEP_SIZE * gradient
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
