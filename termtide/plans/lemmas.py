"""Queries for tokenization, lemmatization and word list maintenance."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide.functions.terms import lemma_count
from termtide.jobs import lemmas
from termtide.jobs.logs import MESSAGES
from termtide.operators import word_lists
from termtide.operators.english import english_lemmatizer
from termtide.operators.language_models import train_suffix_model, strict_model
from termtide.operators.lemmatizer import (
    Lemmatizer,
    Model,
    ModelLemmatizer,
    lemmatize_texts,
)
from termtide.operators.payloads import decode_payloads
from termtide.operators.validation import (
    documents_as_texts,
    filter_valid,
    validate_texts,
)
from termtide.partitioning import repartition_if_small
from termtide.plans import inputs
from termtide.plans.inputs import (
    load_lexicon_lemmatizer,
    load_table_store,
    read_resolved_texts,
    run_on_replay,
    format_lemmas,
)
from termtide.sources.journal import Journal
from termtide.sources.scratch import create_scratch_folder
from termtide.sources.tables import read_table
from termtide.streaming.lemmatizer import (
    DEAD_LETTER_MESSAGES,
    start_lemmatizer,
    start_message_lemmatizer,
)

STRICT_MAX_CHARS = 8192
MIN_GAP_KEYS = 3
MIN_STOP_WORD_PERCENT = 30


def lemmatize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize every valid document using the lexicon."""
    return _document_lemmas(spark, data_dir, load_lexicon_lemmatizer(spark, data_dir))


def lemmatize_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize documents using the built-in English rules, which need no word lists."""
    return _document_lemmas(spark, data_dir, english_lemmatizer(spark))


def lemmatize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming lemmatizer and return each text record's lemmas or dead-letter description."""
    error_dir = create_scratch_folder(spark)
    journal = run_on_replay(
        read_table(spark, data_dir, "text_records"),
        start_lemmatizer,
        store=inputs.build_live_store(spark, data_dir),
        lemmatizer=load_lexicon_lemmatizer(spark, data_dir),
        error_output=error_dir,
    )
    return _union_outcomes(
        journal.read(lemmas.LEMMAS), Journal(spark, error_dir).read(lemmas.DEAD_LETTERS)
    )


def lemmatize_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize raw messages and return the lemmas decoded from the offloaded output, plus the dead letters."""
    error_dir = create_scratch_folder(spark)
    offload = inputs.create_scratch_offload(spark, max_bytes=0)
    journal = run_on_replay(
        inputs.read_stage_messages(spark, data_dir, "texts"),
        start_message_lemmatizer,
        store=inputs.build_live_store(spark, data_dir),
        lemmatizer=load_lexicon_lemmatizer(spark, data_dir),
        error_output=error_dir,
        offload=offload,
    )
    return _union_outcomes(
        decode_payloads(journal.read(MESSAGES), offload.store),
        Journal(spark, error_dir).read(DEAD_LETTER_MESSAGES),
    )


def lemmatize_with_model(
    spark: SparkSession, data_dir: str, load_model: Callable[[], Model] | None = None
) -> DataFrame:
    """Return each text record's lemmas or dead letter using the given model. Trains a suffix model by default."""
    model_loader = load_model or train_suffix_model(
        *(read_table(spark, data_dir, name) for name in ("lemma_lexicon", "stop_words"))
    )
    records = read_table(spark, data_dir, "text_records")
    output_dir = create_scratch_folder(spark)
    error_dir = create_scratch_folder(spark)
    lemmas.lemmatize_log(
        records,
        load_table_store(spark, data_dir),
        ModelLemmatizer(model_loader),
        output_dir,
        error_dir,
    )
    dead_letters = Journal(spark, error_dir).read(lemmas.DEAD_LETTERS)
    return _union_outcomes(
        Journal(spark, output_dir).read(lemmas.LEMMAS), dead_letters, "cause"
    )


def model_errors_stream(
    spark: SparkSession, data_dir: str, load_model: Callable[[], Model] = strict_model
) -> DataFrame:
    """Return the texts the streaming lemmatizer's model fails on, with the exception type, message and traceback."""
    records = read_table(spark, data_dir, "text_records")
    error_dir = create_scratch_folder(spark)
    store = inputs.build_live_store(spark, data_dir)
    lemmatizer = ModelLemmatizer(load_model)
    run_on_replay(
        records,
        start_lemmatizer,
        store=store,
        lemmatizer=lemmatizer,
        error_output=error_dir,
    )
    dead_letters = (
        Journal(spark, error_dir)
        .read(lemmas.DEAD_LETTERS)
        .filter(col("reason") == "model_error")
    )
    return dead_letters.select(
        "seq", "doc_key", "description", "input_value", "model_error.*"
    )


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every text record that fails validation, with its input and failure cause."""
    records = read_table(spark, data_dir, "text_records")
    journal = lemmas.validate_and_route_texts(
        records, load_table_store(spark, data_dir), create_scratch_folder(spark)
    )
    return journal.read_latest(lemmas.DEAD_LETTERS).drop(
        "sent_at", "attempt", "model_error"
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with a strict size limit, replay the dead letters with the default limit and report which are recovered."""
    store = load_table_store(spark, data_dir)
    lemmatizer = load_lexicon_lemmatizer(spark, data_dir)
    records = read_table(spark, data_dir, "text_records")
    output_dir = create_scratch_folder(spark)
    error_dir = create_scratch_folder(spark)
    lemmas.lemmatize_log(
        records, store, lemmatizer, output_dir, error_dir, STRICT_MAX_CHARS
    )
    dead_letters = Journal(spark, error_dir).read(lemmas.DEAD_LETTERS)
    lemmas.replay_errors(spark, store, lemmatizer, output_dir, error_dir)
    replayed_df = dead_letters.join(
        Journal(spark, output_dir).read(lemmas.LEMMAS, after=1).select("seq", "lemmas"),
        "seq",
        "left",
    )
    return replayed_df.select(
        "seq", "doc_key", col("lemmas").isNotNull().alias("recovered"), format_lemmas()
    )


def annotate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every token of each valid text record with its alphabetic flag, stop word flag and lemma."""
    texts = filter_valid(validate_texts(read_resolved_texts(spark, data_dir)))
    return load_lexicon_lemmatizer(spark, data_dir).annotate(
        texts.select("seq", "content")
    )


def token_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that the English-only rules drop or replace, by language and source."""
    validated_df = validate_texts(_documents(spark, data_dir))
    return word_lists.count_token_outcomes(
        validated_df, load_lexicon_lemmatizer(spark, data_dir), "lang", "source"
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring words that are missing from the lexicon."""
    texts = filter_valid(validate_texts(read_resolved_texts(spark, data_dir)))
    return word_lists.find_unknown_words(
        texts, load_lexicon_lemmatizer(spark, data_dir), MIN_GAP_KEYS
    )


def lexicon_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lexicon entries for missing words, based on the inflection patterns of existing entries."""
    return word_lists.suggest_lexicon_entries(
        lexicon_gaps(spark, data_dir), read_table(spark, data_dir, "lemma_lexicon")
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates for each language: lemmas with a high document frequency."""
    records = filter_valid(
        lemmatize_texts(
            _documents(spark, data_dir), load_lexicon_lemmatizer(spark, data_dir)
        )
    )
    return word_lists.find_common_terms(records, "lang", MIN_STOP_WORD_PERCENT)


def _document_lemmas(
    spark: SparkSession, data_dir: str, lemmatizer: Lemmatizer
) -> DataFrame:
    journal = lemmas.lemmatize_table(
        read_table(spark, data_dir, "documents"),
        lemmatizer,
        create_scratch_folder(spark),
    )
    lemma_lists = journal.read_latest(lemmas.DOCUMENT_LEMMAS)
    return lemma_lists.select(
        "doc_id", format_lemmas(), lemma_count("lemmas").alias("lemma_count")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents_as_texts(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def _union_outcomes(
    lemma_lists: DataFrame, dead_letters: DataFrame, *details: str
) -> DataFrame:
    outcomes = lemma_lists.unionByName(dead_letters, allowMissingColumns=True)
    return outcomes.select("seq", "doc_key", format_lemmas(), "description", *details)
