"""Reports for maintaining the stop word list and the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    lower,
    right,
    sequence,
    struct,
    to_json,
)

from termtide.functions.terms import idf
from termtide.functions.text import words
from termtide.operators.joins import lookup_join
from termtide.operators.language_models import (
    MAX_SUFFIX_LENGTH,
    MIN_STEM_LENGTH,
    learn_suffix_rules,
)
from termtide.operators.lemmatizer import LexiconLemmatizer
from termtide.operators.ordering import get_latest_rows
from termtide.operators.scoring import compute_group_document_frequencies
from termtide.operators.validation import filter_valid
from termtide.sources.scratch import materialize


def count_token_outcomes(
    validated: DataFrame, lemmatizer: LexiconLemmatizer, *group_cols: str
) -> DataFrame:
    """Count the tokens that each rule discards, keeps or replaces, per group of validated texts."""
    document_totals = validated.groupBy(*group_cols).agg(
        count("*").alias("documents"), count("reason").alias("dead_letters")
    )
    annotated = lemmatizer.annotate(
        filter_valid(validated).select(*group_cols, "seq", "content")
    )
    token_totals = annotated.groupBy(*group_cols).agg(
        count("*").alias("tokens"),
        count_if(~col("is_alpha")).alias("non_alphabetic"),
        count_if(col("is_alpha") & col("is_stop")).alias("stopped"),
        count("lemma").alias("kept"),
        count_if(col("lemma") != lower("token")).alias("replaced"),
    )
    combined = document_totals.unionByName(token_totals, allowMissingColumns=True)
    metric_cols = [column for column in combined.columns if column not in group_cols]
    return combined.groupBy(*group_cols).agg(
        *[coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metric_cols]
    )


def find_unknown_words(
    texts: DataFrame, lemmatizer: LexiconLemmatizer, min_keys: int
) -> DataFrame:
    """Return the out-of-vocabulary words that occur under at least ``min_keys`` document keys."""
    occurrences = texts.select(
        "seq", "doc_key", explode(words("content")).alias("word")
    )
    word_stats = occurrences.groupBy("word").agg(
        count_distinct("doc_key").alias("key_count"),
        count("*").alias("occurrences"),
        F.min("seq").alias("first_seq"),
    )
    return word_stats.filter(col("key_count") >= min_keys).join(
        lemmatizer.known_words(), "word", "left_anti"
    )


def suggest_lexicon_entries(unknown_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Suggest a ``lemma`` for unknown words using suffix rules learned from the lexicon.

    A suggestion must be an existing lemma or another unknown word. If several rules match, the one with
    the longest ``ending`` is used.
    """
    unknown_words = materialize(unknown_words)
    word = col("word")
    suffix_lengths = sequence(lit(1), lit(MAX_SUFFIX_LENGTH))
    suffixes = unknown_words.withColumn("size", explode(suffix_lengths)).filter(
        col("size") <= length(word) - MIN_STEM_LENGTH
    )
    rules = materialize(learn_suffix_rules(lexicon))
    rule_matches = lookup_join(
        suffixes.withColumn("ending", right(word, col("size"))),
        rules,
        "ending",
        salt_by="word",
    )
    candidates = rule_matches.withColumn(
        "lemma", concat(left(word, length(word) - col("cut")), "addition")
    )
    base_forms = lexicon.select("lemma").union(unknown_words.select(word)).distinct()
    valid_candidates = candidates.filter(col("lemma") != word).join(
        base_forms, "lemma", "left_semi"
    )
    return get_latest_rows(valid_candidates, ["word"], "size").select(
        "word", "lemma", "ending", "examples", "occurrences"
    )


def find_common_terms(
    records: DataFrame, group_col: str, min_percent: int
) -> DataFrame:
    """Return the terms found in at least ``min_percent`` of a group's records. Null keys form their own group."""
    counts = materialize(
        compute_group_document_frequencies(records, group_col).withColumn(
            "group", to_json(struct(group_col))
        )
    )
    group_sizes = counts.filter(col("term").isNull()).select(
        "group", col("df").alias("document_count")
    )
    joined = lookup_join(
        counts.filter(col("term").isNotNull()), group_sizes, "group", salt_by="term"
    )
    common_terms = joined.filter(col("df") * 100 >= col("document_count") * min_percent)
    return common_terms.select(
        group_col,
        "term",
        "df",
        "document_count",
        idf(col("document_count"), col("df")).alias("idf"),
    )
