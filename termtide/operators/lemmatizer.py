"""Lemmatize texts using word lists or a language model."""

import traceback
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    map_contains_key,
    pmod,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from termtide.functions.terms import bind_once
from termtide.functions.text import is_alphabetic, tokens, words
from termtide.operators.joins import lookup_join
from termtide.operators.validation import MAX_CHARS, MODEL_ERROR, validate_texts
from termtide.sources.scratch import materialize

MODEL_BATCH_SIZE = 64

# Maps a batch of texts to one lemma sequence per text.
Model = Callable[[list[str]], Iterable[Sequence[str]]]
WordRule = Callable[[Column], Column]


class Lemmatizer(Protocol):
    def lemmatize(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add ``lemmas``, or ``model_error`` if the text can't be analysed. Both are null for a null text."""


class LexiconLemmatizer:
    """Lowercases alphabetic tokens, drops stop words and maps each remaining word with a single lexicon lookup.

    Stop words are matched on the word, not its lemma. Out-of-vocabulary words are left unchanged unless
    ``unlisted`` provides a fallback rule. The word lists don't grow with the corpus, so they are shipped with
    the tasks and no text is shuffled.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lexicon: DataFrame,
        unlisted: WordRule = lambda word: word,
    ):
        self._unlisted = unlisted
        self._lexicon = lexicon
        self._entries = stop_words.select(
            "word", lit(None).cast("string").alias("lemma")
        ).unionByName(lexicon.select(col("word_form").alias("word"), "lemma"))

    def lemmatize(self, rows: DataFrame, text: Column) -> DataFrame:
        return self._look_up(rows, text).withColumn(
            "model_error", lit(None).cast(MODEL_ERROR)
        )

    def annotate(self, texts: DataFrame) -> DataFrame:
        """Explode ``content`` into one row per token: ``token_no``, ``token``, ``is_alpha``, ``is_stop``, ``lemma``."""
        passthrough_cols = [column for column in texts.columns if column != "content"]
        exploded = texts.select(
            *passthrough_cols, posexplode(tokens("content")).alias("position", "token")
        )
        joined = lookup_join(
            exploded.withColumn("word", lower("token")),
            self._dictionary,
            "word",
            "left",
            salt_by="seq",
        )
        is_alpha = is_alphabetic("token")
        is_stop = coalesce("is_stop", lit(False))
        return joined.select(
            *passthrough_cols,
            (col("position") + 1).cast("bigint").alias("token_no"),
            "token",
            is_alpha.alias("is_alpha"),
            is_stop.alias("is_stop"),
            when(
                is_alpha & ~is_stop, coalesce("lemma", self._unlisted(col("word")))
            ).alias("lemma"),
        )

    def known_words(self) -> DataFrame:
        """Return every distinct ``word`` among the stop words and the lexicon's word forms and lemmas."""
        return (
            self._entries.select("word").union(self._lexicon.select("lemma")).distinct()
        )

    @cached_property
    def _dictionary(self) -> DataFrame:
        is_stop = bool_or(col("lemma").isNull()).alias("is_stop")
        return materialize(
            self._entries.groupBy("word").agg(is_stop, F.max("lemma").alias("lemma"))
        )

    @cached_property
    def _hash_table(self) -> DataFrame:
        """A single-row lookup table that maps each word to its lemma and each stop word to null.

        Spark map lookups are linear scans, so the words are hash-bucketed into an array of small maps.
        """
        entries = self._entries.select("word", "lemma", F.hash("word")).collect()
        buckets = [{} for _ in range(len(entries) + 1)]
        for word, lemma, word_hash in entries:
            bucket = buckets[word_hash % len(buckets)]
            if lemma is None or word not in bucket:
                bucket[word] = lemma
        bucket_array = pa.array([buckets], pa.list_(pa.map_(pa.string(), pa.string())))
        return self._entries.sparkSession.createDataFrame(
            pa.table({"buckets": bucket_array})
        )

    def _look_up(self, rows: DataFrame, text: Column) -> DataFrame:
        def look_up_lemmas(buckets: Column) -> Column:
            def look_up_lemma(word: Column) -> Column:
                bucket = get(buckets, pmod(F.hash(word), size(buckets)))
                return when(map_contains_key(bucket, word), bucket[word]).otherwise(
                    self._unlisted(word)
                )

            return array_compact(transform(words("_text"), look_up_lemma))

        # A lambda can't contain a subquery, so pass the lookup table as a column. Each column is referenced only
        # once, which lets Spark collapse the two projections instead of copying the table into every row.
        with_table = rows.withColumns(
            {"_text": text, "_buckets": self._hash_table.scalar()}
        )
        return with_table.withColumn(
            "lemmas", bind_once(col("_buckets"), look_up_lemmas)
        ).drop("_text", "_buckets")


class ModelLemmatizer:
    """Runs a Python language model. ``load_model`` is called once per task and returns the ``Model``.

    If a batch fails, its texts are retried individually, and any that still fail get a ``model_error`` with the
    exception's type, message and stack trace. A failure to load the model fails the job.
    """

    def __init__(self, load_model: Callable[[], Model]):
        self._load_model = load_model

    def lemmatize(self, rows: DataFrame, text: Column) -> DataFrame:
        load_model = self._load_model
        schema = StructType.fromDDL(f"lemmas array<string>, model_error {MODEL_ERROR}")
        arrow_type = to_arrow_type(schema)

        @arrow_udf(schema)
        def analyse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for batch in batches:
                for start in range(0, len(batch), MODEL_BATCH_SIZE):
                    texts = batch.slice(start, MODEL_BATCH_SIZE).to_pylist()
                    results = iter(
                        _run_model(
                            model, [content for content in texts if content is not None]
                        )
                    )
                    yield pa.array(
                        [{} if content is None else next(results) for content in texts],
                        arrow_type,
                    )

        # Mark the UDF non-deterministic so that a downstream filter on the result doesn't run the model twice.
        return rows.withColumn("analysis", analyse.asNondeterministic()(text)).select(
            *rows.columns, "analysis.*"
        )


def lemmatize_texts(
    texts: DataFrame, lemmatizer: Lemmatizer, max_chars: int = MAX_CHARS
) -> DataFrame:
    """Validate and lemmatize each text, setting ``lemmas`` on success or ``reason`` and ``cause`` on failure."""
    validated = validate_texts(texts, max_chars)
    lemmatized = lemmatizer.lemmatize(
        validated.drop("model_error"), when(col("reason").isNull(), col("content"))
    )
    error_cols = {
        "reason": coalesce(
            "reason", when(col("model_error").isNotNull(), "model_error")
        ),
        "cause": coalesce(
            "cause", concat("model_error.error_type", lit(": "), "model_error.message")
        ),
    }
    return lemmatized.withColumns(error_cols)


def _run_model(model: Model, texts: list[str]) -> list[dict]:
    try:
        outputs = list(model(texts)) if texts else []
        has_valid_types = all(
            isinstance(lemmas, list | tuple) and set(map(type, lemmas)) <= {str}
            for lemmas in outputs
        )
        if len(outputs) != len(texts) or not has_valid_types:
            raise TypeError("The model's answer isn't a list of strings for each text")
        return [{"lemmas": lemmas} for lemmas in outputs]
    except Exception as error:
        details = {
            "error_type": type(error).__name__,
            "message": str(error),
            "stack_trace": traceback.format_exc(),
        }
    return (
        [{"model_error": details}]
        if len(texts) == 1
        else [_run_model(model, [text])[0] for text in texts]
    )
