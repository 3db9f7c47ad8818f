"""Check audit and report queries on a small synthetic dataset against hand-computed results."""

from datetime import date
from math import log

import pytest

from termtide.plans import audits, corpus, scores, vocabulary
from tests.support import (
    START_TIME,
    assert_same_rows,
    write_tables,
    to_log_rows,
    add_sequence_numbers,
    collect_rows,
)

HOURS_PER_DAY = 24
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
DOCUMENTS = "s3://corpus.example/input_data/"
PAYLOADS = "s3://payloads.example/"

# The final state has four documents: a and b (unchanged), c (updated) and e (empty). The terms
# "red", "fox" and "den" each appear in two of them, and "owl" appears in one.
LOG_RECORDS = [
    (1, "a", ["red", "fox", "red", "fox", "red", "fox"]),
    (2, "c", ["old"]),
    (3, "d", ["owl"]),
    (HOURS_PER_DAY + 1, "b", ["red", "fox", None, "den", "red", "fox"]),
    (HOURS_PER_DAY + 2, "c", ["den"]),
    (HOURS_PER_DAY + 3, "c", ["owl", "den", "den"]),
    (HOURS_PER_DAY + 4, "d", None),
    (HOURS_PER_DAY + 5, "e", []),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {
        "same.txt": b"The cats",
        "changed.txt": b"new",
        "new.txt": b"",
        ".hidden.txt": b"",
        "sub/deep.txt": b"",
    }
    documents = {
        "same.txt": b"The cats",
        "changed.txt": b"the",
        "gone.txt": b"dogs bark",
    }
    payloads = {
        "texts/values/text": b"1",
        "texts/values/message": b"22",
        "lemmas/values/unused": b"333",
    }
    objects = {DOCUMENTS + key: body for key, body in documents.items()}
    objects |= {PAYLOADS + key: body for key, body in payloads.items()}
    uris = [
        f"{DOCUMENTS}same.txt",
        f"{DOCUMENTS}changed.txt",
        f"{DOCUMENTS}new.txt",
        "no uri",
        None,
    ]
    pointers = add_sequence_numbers(*zip("aabcd", uris))
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        source_files=[(path, START_TIME, body) for path, body in files.items()],
        stored_objects=[(uri, START_TIME, body) for uri, body in objects.items()],
        pointer_records=to_log_rows(pointers + pointers[:1]),
        text_records=to_log_rows([(1, "a", None, f"{PAYLOADS}texts/values/text")]),
        wire_messages=to_log_rows(
            [(1, "a", f"\x01{PAYLOADS}texts/values/message".encode())]
        ),
        lemma_records=to_log_rows(LOG_RECORDS),
        subject_labels=[
            ("a", "foxes"),
            ("a", "foxes"),
            ("b", "foxes"),
            ("c", None),
            ("d", "birds"),
        ],
        saved_searches=[
            (1, ["red", "fox"]),
            (2, ["fox", "den"]),
            (3, ["old"]),
            (4, None),
        ],
        stop_words=[("the",)],
        lemma_lexicon=[("cats", "cat")],
    )


@pytest.fixture
def expect(spark, folder):
    return lambda query, columns, *expected_rows: assert_same_rows(
        collect_rows(query(spark, folder), *columns.split()), expected_rows
    )


def test_pointer_audit(expect):
    expect(
        audits.pointer_audit,
        "seq object_key status size_bytes deliveries send_no",
        (1, "input_data/same.txt", "ok", 8, 2, 1),
        (2, "input_data/changed.txt", "ok", 3, 1, 2),
        (3, "input_data/new.txt", "missing", None, 1, 1),
        (4, None, "malformed", None, 1, 1),
        (5, None, "null", None, 1, 1),
    )


def test_folder_store_diff(expect):
    expect(
        audits.folder_store_diff,
        "uri status file_bytes stored_bytes",
        (f"{DOCUMENTS}same.txt", "same", 8, 8),
        (f"{DOCUMENTS}changed.txt", "changed", 3, 3),
        (f"{DOCUMENTS}new.txt", "new", 0, None),
        (f"{DOCUMENTS}gone.txt", "stored_only", None, 9),
    )


def test_orphan_payloads(expect):
    expect(
        audits.orphan_payloads,
        "object_uri stage size_bytes",
        (f"{PAYLOADS}lemmas/values/unused", "lemmas", 3),
    )


def test_stage_accounting(expect):
    expect(
        audits.stage_accounting,
        "sent_date deliveries pointers unreadable dead_letters empty_lists scored score_rows",
        (FIRST, 6, 5, 3, 0, 1, 1, 1),
    )


def test_vocabulary_table(expect):
    expect(
        vocabulary.vocabulary_table,
        "term occurrences df key_count first_seq idf key_idf",
        ("red", 5, 2, 2, 1, log(7 / 2), log(5 / 2)),
        ("fox", 5, 2, 2, 1, log(7 / 2), log(5 / 2)),
        ("old", 1, 1, 1, 2, log(7), log(5)),
        ("owl", 2, 2, 2, 3, log(7 / 2), log(5 / 2)),
        ("den", 4, 3, 2, HOURS_PER_DAY + 1, log(7 / 3), log(5 / 2)),
    )


def test_idf_history(expect):
    expect(
        vocabulary.idf_history,
        "term sent_date day_df df document_count idf next_date",
        *[(term, FIRST, 1, 1, 3, log(3), SECOND) for term in ("red", "fox", "owl")],
        *[(term, SECOND, 1, 2, 7, log(7 / 2), None) for term in ("red", "fox", "owl")],
        ("old", FIRST, 1, 1, 3, log(3), None),
        ("den", SECOND, 3, 3, 7, log(7 / 3), None),
    )


def test_trending_terms(expect):
    expect(
        vocabulary.trending_terms,
        "sent_date place term day_df week_df lift",
        (SECOND, 1, "den", 3, 0, 3.0),
    )


def test_top_term_changelog(expect):
    expect(
        scores.top_term_changelog,
        "seq doc_key term tf_idf previous_term",
        (1, "a", "red", 0.0, None),
        (2, "c", "old", log(2), None),
        (3, "d", "owl", log(3), None),
        (HOURS_PER_DAY + 1, "b", "red", log(4 / 2), None),
        (HOURS_PER_DAY + 2, "c", "den", log(5 / 2), "old"),
    )


def test_corpus_tfidf(expect):
    expect(
        corpus.corpus_tfidf,
        "doc_key term tf_idf",
        *[(key, term, log(2)) for key in "ab" for term in ("red", "fox")],
        ("b", "den", log(2) / 2),
        ("c", "den", log(2)),
        ("c", "owl", log(4) / 2),
    )


def test_top_term_drift(expect):
    expect(
        corpus.top_term_drift,
        "doc_key published_term published_score current_term current_score still_present",
        ("a", "red", 0.0, "red", log(2), True),
        ("b", "red", log(2), "red", log(2), True),
        ("c", "den", log(5 / 2), "owl", log(2), True),
    )


def test_subject_keywords(expect):
    expect(
        corpus.subject_keywords,
        "subject place term mean_weight documents",
        ("foxes", 1, "red", log(2), 2),
        ("foxes", 2, "fox", log(2), 2),
        ("foxes", 3, "den", log(2) / 4, 2),
    )


def test_collocations(expect):
    expect(
        corpus.collocations,
        "first_term second_term pair_count documents pmi",
        ("red", "fox", 5, 2, log(11 / 5)),
    )


def test_related_terms(expect):
    expect(corpus.related_terms, "term_a term_b shared overlap", ("fox", "red", 2, 1.0))


def test_keyword_groups(expect):
    expect(
        corpus.keyword_groups,
        "doc_key group_key group_size",
        *zip("abce", "aace", (2, 2, 1, 1)),
    )


def test_inverted_index(expect):
    expect(
        corpus.inverted_index,
        "term posting_no doc_key df positions",
        ("den", 1, "b", 2, "3"),
        ("den", 2, "c", 2, "2,3"),
        ("fox", 1, "a", 2, "2,4,6"),
        ("fox", 2, "b", 2, "2,5"),
        ("owl", 1, "c", 1, "1"),
        ("red", 1, "a", 2, "1,3,5"),
        ("red", 2, "b", 2, "1,4"),
    )


def test_search_documents(expect):
    expect(
        corpus.search_documents,
        "search_id place doc_key matched score",
        (1, 1, "a", 2, 2 * log(2)),
        (1, 2, "b", 2, 2 * log(2)),
        (2, 1, "b", 2, 1.5 * log(2)),
        (2, 2, "a", 1, log(2)),
        (2, 3, "c", 1, log(2)),
    )


def test_phrase_search(expect):
    expected_hits = (1, "a", 3, 1), (1, "b", 2, 1), (2, "b", 1, 2)
    expect(
        corpus.phrase_search, "search_id doc_key hits first_position", *expected_hits
    )
