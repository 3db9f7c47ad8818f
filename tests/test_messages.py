"""Tests for the message format and the queries that read, write and offload messages."""

import random
from hashlib import sha256

import pytest
from termtide.operators.payloads import decode_payloads
from termtide.plans import lemmas, streams
from termtide.sources.stores import TableStore
from tests import plain
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def messages(sql):
    """Return ``(seq, topic, doc_key, payload, status, value)`` for each distinct message, ordered by ``seq``."""
    objects = dict(
        sql("SELECT encode(object_uri), body FROM stored_objects").fetchall()
    )
    rows = sql(
        "SELECT DISTINCT seq, topic, doc_key, payload FROM wire_messages ORDER BY seq"
    ).fetchall()
    return [(*row, *plain.decode_message(row[-1], objects)) for row in rows]


def get_size_and_digest(data):
    return (None, None) if data is None else (len(data), sha256(data).hexdigest())


def test_decoding_corrupt_payloads_does_not_raise(spark):
    # Fuzz synthetic messages by overwriting, inserting or removing a few bytes in each.
    rng = random.Random(0)
    payloads = []
    for _ in range(5000):
        payload = bytearray(
            b"\x00"
            + rng.choice(
                [
                    plain.encode_text_message("né"),
                    plain.encode_lemmas_message(["a", "", "é"]),
                ]
            )
        )
        offset = rng.randrange(len(payload) + 1)
        payload[offset : offset + rng.randrange(3)] = rng.choices(
            b"\x00\x01\x02\x03\x80\xff", k=rng.randrange(3)
        )
        payloads.append(bytes(payload))
    store = TableStore(make_df(spark, [], "object_uri string, body binary"))
    decoded_df = decode_payloads(
        make_df(spark, enumerate(payloads), "seq bigint, payload binary"), store
    )
    for payload, status, content, lemma_list in collect_rows(
        decoded_df, "payload", "status", "content", "lemmas"
    ):
        assert (
            status,
            lemma_list if content is None else content,
        ) == plain.decode_message(payload, {})


def test_message_lemmatizer(spark, data_dir, sql, messages):
    stop_words = {word for (word,) in sql("FROM stop_words").fetchall()}
    lexicon = dict(sql("FROM lemma_lexicon").fetchall())
    expected = [
        (
            (seq, key, " ".join(plain.extract_lemmas(value, stop_words, lexicon)), None)
            if status == "text" and len(value) <= 1_000_000
            else (seq, key, None, "Could not process text")
        )
        for seq, topic, key, _, status, value in messages
        if topic.startswith("texts-")
    ]
    assert_same_rows(
        collect_rows(lemmas.lemmatize_messages_stream(spark, data_dir)), expected
    )


def test_message_scorer(spark, data_dir, messages):
    records = [
        (seq, key, value)
        for seq, topic, key, _, status, value in messages
        if topic.startswith("lemmas-") and status == "lemmas"
    ]
    assert_same_rows(
        collect_rows(streams.score_offloaded_stream(spark, data_dir)),
        plain.compute_sequential_scores(records),
    )
