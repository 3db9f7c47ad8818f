"""Language models for ``ModelLemmatizer``: spaCy, if installed, and a suffix model trained on a lexicon."""

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    struct,
    substr,
)

from termtide.functions.text import TOKEN_PATTERN
from termtide.operators.lemmatizer import Model

MAX_SUFFIX_LENGTH = 6
MIN_STEM_LENGTH = 2
MIN_EXAMPLES = 3

_WORD_CACHE_SIZE = 1 << 17


def spacy_model(name: str = "en_core_web_sm") -> Callable[[], Model]:
    """Return a loader for a spaCy pipeline, which must be installed on the executors."""

    def load() -> Model:
        import spacy

        nlp = spacy.load(name, disable=["parser", "ner"])
        return lambda texts: [
            [
                token.lemma_.lower()
                for token in doc
                if token.is_alpha and not token.is_stop
            ]
            for doc in nlp.pipe(texts)
        ]

    return load


def strict_model() -> Model:
    """Return a model that uses lowercased words as lemmas and raises on a replacement character or byte order mark."""

    def extract_lemmas(text: str) -> list[str]:
        if invalid_match := re.search("[\ufffd\ufeff]", text):
            raise ValueError(f"bad character at {invalid_match.start() + 1}")
        return text.lower().split()

    return lambda texts: map(extract_lemmas, texts)


def learn_suffix_rules(lexicon: DataFrame) -> DataFrame:
    """Learn suffix rewrite rules: for a given ``ending``, strip ``cut`` characters and append ``addition``.

    Each word form, and each lemma as its own form, votes for the edit that produces its lemma. A suffix gets a
    rule if one edit has a strict majority and at least ``MIN_EXAMPLES`` votes. ``examples`` is that edit's vote count.
    """
    pairs = (
        lexicon.select("word_form", "lemma")
        .union(lexicon.select("lemma", "lemma"))
        .distinct()
    )
    form, lemma = col("word_form"), col("lemma")
    common_prefix_lengths = F.filter(
        sequence(lit(0), length(form)), lambda n: left(form, n) == left(lemma, n)
    )
    edits = pairs.withColumn("stem", array_max(common_prefix_lengths)).select(
        form,
        (length(form) - col("stem")).alias("cut"),
        substr(lemma, col("stem") + 1).alias("addition"),
        explode(sequence(lit(1), lit(MAX_SUFFIX_LENGTH))).alias("size"),
    )
    edit_counts = (
        edits.filter(col("size").between(col("cut"), length(form) - MIN_STEM_LENGTH))
        .groupBy(right(form, col("size")).alias("ending"), "cut", "addition")
        .agg(count("*").alias("examples"))
    )
    top_edits = edit_counts.groupBy("ending").agg(
        F.max(struct("examples", "cut", "addition")).alias("winner"),
        F.sum("examples").alias("votes"),
    )
    meets_thresholds = (col("winner.examples") >= MIN_EXAMPLES) & (
        col("winner.examples") * 2 > col("votes")
    )
    return top_edits.filter(meets_thresholds).select("ending", "winner.*")


def train_suffix_model(
    lexicon: DataFrame, stop_words: DataFrame
) -> Callable[[], Model]:
    """Train a statistical model that also lemmatizes out-of-vocabulary words, and return its loader.

    The model applies the suffix rules learned from the lexicon, using the longest matching suffix.
    """
    rules = {
        rule.ending: (rule.cut, rule.addition)
        for rule in learn_suffix_rules(lexicon).collect()
    }
    stop_word_set = {row.word for row in stop_words.select("word").distinct().collect()}

    def load() -> Model:
        import regex

        tokenize = regex.compile(TOKEN_PATTERN).findall

        @lru_cache(_WORD_CACHE_SIZE)
        def lemmatize_token(token: str) -> str | None:
            if not token.isalpha() or (word := token.lower()) in stop_word_set:
                return None
            suffixes = (
                word[-n:]
                for n in range(
                    min(MAX_SUFFIX_LENGTH, len(word) - MIN_STEM_LENGTH), 0, -1
                )
            )
            strip_length, replacement = next(
                (rules[suffix] for suffix in suffixes if suffix in rules), (0, "")
            )
            return word[: len(word) - strip_length] + replacement

        return lambda texts: [
            list(filter(None, map(lemmatize_token, tokenize(text)))) for text in texts
        ]

    return load
