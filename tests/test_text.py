"""Tests for text decoding, tokenization and lemmatization."""

import random
import time
from functools import partial

import pytest
import regex
from pyspark.errors import PythonException
from pyspark.sql.functions import col, size

from termtide import schemas
from termtide.functions.text import (
    TOKEN_PATTERN,
    decode_utf8,
    tokens,
    truncate_text,
    words,
)
from termtide.operators.english import english_lemmatizer
from termtide.operators.language_models import train_suffix_model, strict_model
from termtide.operators.lemmatizer import (
    LexiconLemmatizer,
    ModelLemmatizer,
    lemmatize_texts,
)
from termtide.operators.word_lists import suggest_lexicon_entries
from termtide.plans import lemmas
from termtide.plans.common_sql import RESOLVED_TEXTS
from termtide.plans.lemmas_sql import RECORD_OUTCOMES
from termtide.sources.tables import read_topics
from tests.support import (
    assert_same_rows,
    append_to_topic,
    make_df,
    get_executed_plan,
    collect_rows,
)


def lemmatize_and_collect(spark, lemmatizer, texts, *columns, **options):
    texts_df = make_df(
        spark, enumerate(texts), "seq bigint, content string, payload_uri string"
    )
    return collect_rows(
        lemmatize_texts(texts_df, lemmatizer, **options).orderBy("seq"), *columns
    )


def test_malformed_bytes_are_replaced_as_unicode_recommends(spark):
    rng = random.Random(0)
    # Random byte strings, most of them deliberately invalid UTF-8.
    boundary_bytes = b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xff"
    bodies = [bytes(rng.choices(boundary_bytes, k=i % 7)) for i in range(3000)]
    decoded_df = make_df(spark, zip(bodies), "body binary").select(
        "body", decode_utf8(col("body"))
    )
    assert dict(collect_rows(decoded_df)) == {
        body: body.decode(errors="replace") for body in bodies
    }


def test_truncation_counts_code_points(spark):
    bodies_df = make_df(
        spark, [("😀ab".encode(),), (b"\xffab",), (b"a",)], "body binary"
    )
    assert [
        truncated.decode()
        for (truncated,) in collect_rows(
            bodies_df.select(truncate_text(col("body"), 2))
        )
    ] == ["😀a", "�a", "a"]


def test_tokens_and_words_match_reference_regex(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "B",
        "é",
        "𐐀",
        "1",
        "_",
        ".",
        "+",
        "-",
        "@",
        "@",
        " ",
        "́",
        "http://",
        "https:/",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 14)) for i in range(20_000)]
    tokenized_df = make_df(spark, zip(texts), "text string").select(
        "text", tokens("text"), words("text")
    )
    for text, actual_tokens, actual_words in collect_rows(tokenized_df):
        assert actual_tokens == regex.findall(TOKEN_PATTERN, text)
        assert actual_words == [
            token.lower() for token in actual_tokens if token.isalpha()
        ]


def test_tokenizing_long_run_of_dots_and_dashes_takes_linear_time(spark):
    start_time = time.monotonic()
    assert collect_rows(
        make_df(spark, [("a.b-" * 100_000,)], "text string").select(size(words("text")))
    ) == [(200_000,)]
    assert time.monotonic() - start_time < 30


def test_english_lemmatization_rules(spark):
    texts = [
        "One morning, when Gregor Samsa woke from troubled dreams",
        "abc123 x_y 42 a@b.org https://e.org/p Cities, boxes; glass CAFÉ the",
        "when from didn't",
    ]
    assert lemmatize_and_collect(spark, english_lemmatizer(spark), texts, "lemmas") == [
        (["morning", "gregor", "samsa", "wake", "troubled", "dream"],),
        (["city", "box", "glass", "café"],),
        ([],),
    ]


def test_english_query_covers_every_processable_document(spark, data_dir, sql):
    result = {
        doc_id: (lemma_text, count)
        for doc_id, lemma_text, count in collect_rows(
            lemmas.lemmatize_english(spark, data_dir)
        )
    }
    assert set(zip(result)) == set(
        sql("SELECT doc_id FROM documents WHERE text IS NOT NULL").fetchall()
    )
    assert result[-1] == ("i̇stanbul οδος cafe goose wasp 𐐨𐐩", 6)


def test_lemmatizes_exceptions_to_plural_rule(spark):
    plurals = "series species news movies knives wolves buses heroes lens lenses shoes houses crises caches valves"
    singulars = "series species news movie knife wolf bus hero lens lens shoe house crisis cache valve"
    assert lemmatize_and_collect(
        spark, english_lemmatizer(spark), [plurals], "lemmas"
    ) == [(singulars.split(),)]


def test_stop_words_are_filtered_before_single_lexicon_lookup(spark):
    lexicon = [
        ("is", "be"),
        ("went", "goes"),
        ("goes", "go"),
        ("thee", "the"),
        ("blank", ""),
    ]
    lemmatizer = LexiconLemmatizer(
        make_df(spark, [("the",), ("is",), ("the",)], schemas.STOP_WORD),
        make_df(spark, lexicon, schemas.LEXICON_ENTRY),
    )
    actual = lemmatize_and_collect(
        spark,
        lemmatizer,
        ["THE Went is thee went other blank", "the 42", "", None],
        "lemmas",
    )
    assert actual == [(["goes", "the", "goes", "other", ""],), ([],), ([],), (None,)]


def test_small_word_lists_avoid_shuffles_python_udfs_and_per_row_copies(spark):
    texts_df = spark.range(3).selectExpr(
        "id AS seq", "make_valid_utf8(string(id)) AS content", "'' AS payload_uri"
    )
    plan = get_executed_plan(
        lemmatize_texts(texts_df, english_lemmatizer(spark)).select(
            "reason", size("lemmas")
        )
    )
    assert "Exchange" not in plan and "Python" not in plan and "AS _buckets" not in plan


def test_large_lexicon_works_on_streaming_dataframe(spark, tmp_path):
    entries = [("mice", "mouse")] + [(f"form{i}", "lemma") for i in range(200_000)]
    stop_words_df = make_df(spark, [("the",)], schemas.STOP_WORD)
    lemmatizer = LexiconLemmatizer(
        stop_words_df, make_df(spark, entries, schemas.LEXICON_ENTRY)
    )
    topics = append_to_topic(
        tmp_path / "topic", [(1, "key", "The mice", None)], schemas.TEXT
    )
    lemmatized_df = lemmatize_texts(
        read_topics(spark, topics, schemas.TEXT, streaming=True), lemmatizer
    )
    writer = lemmatized_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.start(f"{tmp_path}/out").awaitTermination()
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "lemmas") == [
        (["mouse"],)
    ]


def test_size_limit_counts_code_points(spark):
    actual = lemmatize_and_collect(
        spark,
        english_lemmatizer(spark),
        ["ééé", "éééé"],
        "lemmas",
        "reason",
        max_chars=3,
    )
    assert actual == [(["ééé"], None), (None, "too_long")]


def test_model_errors_are_isolated_per_record(spark):
    def model(text):
        if text == "poison":
            raise RuntimeError("cannot tag this")
        return {"nothing": None, "numbers": [1], "string": "abc"}.get(
            text, text.split()
        )

    texts = ["a b", "poison", "nothing", "numbers", "string", "c"]
    actual = lemmatize_and_collect(
        spark,
        ModelLemmatizer(lambda: partial(map, model)),
        texts,
        "lemmas",
        "reason",
        "cause",
    )
    assert [row[:2] for row in actual] == [
        (["a", "b"], None),
        *[(None, "model_error")] * 4,
        (["c"], None),
    ]
    assert actual[1][2] == "RuntimeError: cannot tag this"


def test_model_error_dead_letters_include_exception(spark, data_dir, sql):
    texts = sql(
        f"WITH {RESOLVED_TEXTS} SELECT seq, doc_key, content FROM texts WHERE length(content) <= 1000000"
    )
    expected = [
        (
            seq,
            key,
            "Could not process text",
            text,
            "ValueError",
            f"bad character at {bad_char_match.start() + 1}",
        )
        for seq, key, text in texts.fetchall()
        if (bad_char_match := regex.search("[\ufffd\ufeff]", text))
    ]
    dead_letters = collect_rows(lemmas.model_errors_stream(spark, data_dir))
    assert_same_rows([row[:-1] for row in dead_letters], expected)
    assert dead_letters and all(
        "in lemmas_of" in stack_trace for *_, stack_trace in dead_letters
    )
    batch_df = lemmas.lemmatize_with_model(spark, data_dir, strict_model)
    assert batch_df.filter(col("cause").startswith("ValueError")).count() == len(
        expected
    )


def test_model_load_error_fails_job(spark):
    def load_model():
        raise OSError("no such model")

    with pytest.raises(PythonException, match="no such model"):
        lemmatize_and_collect(spark, ModelLemmatizer(load_model), ["text"])


def test_suffix_model_generalizes_to_unseen_words(spark, sql):
    entries = sql(
        "SELECT word_form, lemma FROM lemma_lexicon ORDER BY lemma, word_form"
    ).fetchall()
    held_out_lemmas = set(sorted({lemma for _, lemma in entries})[::5])
    training = [entry for entry in entries if entry[1] not in held_out_lemmas]
    held_out = [entry for entry in entries if entry[1] in held_out_lemmas]
    model = train_suffix_model(
        make_df(spark, training, schemas.LEXICON_ENTRY),
        make_df(spark, [("the",)], schemas.STOP_WORD),
    )()
    assert sum(
        model([f"The {form}"]) == [[lemma]] for form, lemma in held_out
    ) >= 0.8 * len(held_out)
    assert sum(model([lemma]) == [[lemma]] for lemma in held_out_lemmas) >= 0.8 * len(
        held_out_lemmas
    )


def test_model_query_matches_lexicon_word_counts_and_dead_letters(spark, data_dir, sql):
    def summarize_outcomes(rows):
        return [
            (seq, key, lemma_text and len(lemma_text.split()), description)
            for seq, key, lemma_text, description, *_ in rows
        ]

    model_rows = collect_rows(lemmas.lemmatize_with_model(spark, data_dir))
    assert_same_rows(
        summarize_outcomes(model_rows),
        summarize_outcomes(sql(RECORD_OUTCOMES).fetchall()),
    )


def test_suggestions_require_suffix_rule_and_known_lemma(spark):
    lexicon = [(stem + "ies", stem + "y") for stem in ("cit", "bod", "lad", "pon")] + [
        ("ferried", "ferry")
    ]
    unknown_word_counts = [
        ("ferries", 4),
        ("parties", 3),
        ("party", 9),
        ("series", 5),
        ("table", 7),
    ]
    suggestions_df = suggest_lexicon_entries(
        make_df(spark, unknown_word_counts, "word string, occurrences bigint"),
        make_df(spark, lexicon, schemas.LEXICON_ENTRY),
    )
    assert sorted(collect_rows(suggestions_df)) == [
        ("ferries", "ferry", "ies", 4, 4),
        ("parties", "party", "ies", 4, 3),
    ]


def test_suggestions_on_sample_data_are_unique_and_valid(spark, samples):
    suggestions = collect_rows(
        lemmas.lexicon_suggestions(spark, str(samples / "sf0.01"))
    )
    assert len({word for word, *_ in suggestions}) == len(suggestions) > 0
    assert all(
        word != lemma and word.endswith(suffix)
        for word, lemma, suffix, *_ in suggestions
    )


def test_dead_letters_preserve_full_input(spark, data_dir, sql):
    texts = sql(
        f"WITH {RESOLVED_TEXTS} SELECT seq, topic, doc_key, payload_uri, content, origin FROM texts"
    ).fetchall()
    reason_by_origin = {"none": "no_value", "missing": "missing_object"}
    expected = [
        (
            seq,
            topic,
            key,
            reason_by_origin.get(origin, "too_long"),
            "Could not process text",
            content or uri,
        )
        for seq, topic, key, uri, content, origin in texts
        if content is None or len(content) > 1_000_000
    ]
    dead_letters = collect_rows(lemmas.dead_letter_table(spark, data_dir))
    assert_same_rows([row[:-1] for row in dead_letters], expected)
    assert all(cause for *_, cause in dead_letters)
