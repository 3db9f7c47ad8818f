"""Edge-case rows for every table. All data, including the corrupt bytes, is synthetic."""

from datetime import datetime, timedelta
from itertools import count

from tests.plain import encode_lemmas_message, encode_text_message

CORPUS_URI = "s3://corpus.example/input_data/"
PAYLOADS_URI = "s3://payloads.example/"
# This local time doesn't exist in the test session's time zone (DST gap).
BASE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)

EDGE_CASE_TEXT = "﻿İstanbul ΟΔΟΣ café x_y abc123 a.b+c@d.org_e@f https://e.example/p?q=1 THE Geese wasps\r\n𐐀𐐁"
INVALID_UTF8 = b"bro\xffken \xe2\x82 \xed\xa0\x80 tail \xf0\x9f\x98"

_seq = count(2**60)


def _make_log_rows(stage: str, *entries: tuple) -> list[tuple]:
    """Build log rows, each timestamped 36 hours earlier than the previous row."""
    return [
        (
            next(_seq),
            f"{stage}-odd",
            BASE_TIMESTAMP - timedelta(hours=36 * index),
            CORPUS_URI + name,
            *values,
        )
        for index, (name, *values) in enumerate(entries)
    ]


_POINTERS = _make_log_rows(
    "pointers",
    ("tricky.txt", CORPUS_URI + "tricky.txt"),
    ("bad.txt", CORPUS_URI + "bad.txt"),
    ("bad.txt", CORPUS_URI + "bad.txt"),
    ("void.txt", CORPUS_URI + "void.txt"),
    ("folder", CORPUS_URI.rstrip("/")),
    ("detour", CORPUS_URI + "../input_data/bad.txt"),
    ("doubled", CORPUS_URI + "/bad.txt"),
    ("below a file", CORPUS_URI + "bad.txt/more"),
    ("endless", CORPUS_URI + "x" * 5000),
    ("line break", CORPUS_URI + "bad.txt\n"),
    ("no bucket", "s3:///bad.txt"),
    ("nothing", None),
)
_MESSAGES = _make_log_rows(
    "texts",
    ("tricky.txt", b"\x00" + encode_text_message(EDGE_CASE_TEXT)),
    ("void.txt", b"\x00" + encode_text_message("")),
    ("long.txt", b"\x00" + encode_text_message("a " * 500_001)),
    ("list.txt", b"\x00" + encode_lemmas_message(["misplaced"])),
    ("bare.txt", b"just a string"),
    ("lost.txt", b"\x01s3://payloads.example/lost"),
    ("garbled.txt", b"\x01\xff\xfe"),
    ("nothing", None),
) + _make_log_rows(
    "lemmas",
    (
        "blocks.txt",
        b"\x00\x00\x00\x00\x00\x02" + b"\x02\x02a" + b"\x03\x7e\x02b\x02a" + b"\x00",
    ),
    ("stored.txt", b"\x01s3://payloads.example/lemmas-odd/values/list"),
    ("void.txt", b"\x00" + encode_lemmas_message([])),
    ("text.txt", b"\x00" + encode_text_message("misplaced")),
    ("surplus.txt", b"\x00" + encode_lemmas_message(["a"]) + b"\x00"),
    ("empty.txt", b""),
)

EDGE_CASE_ROWS = {
    "source_files": [
        ("_under score [1] %20#,+.txt", BASE_TIMESTAMP, EDGE_CASE_TEXT.encode()),
        ("empty.txt", datetime(1999, 1, 1), b""),
        ("emoji.txt", BASE_TIMESTAMP, "😀".encode() * 150 + INVALID_UTF8 * 9),
        ("bad.txt", BASE_TIMESTAMP, INVALID_UTF8[::-1]),
        ("colon:star*.txt", BASE_TIMESTAMP, b"ride rode"),
        (".hidden.txt", BASE_TIMESTAMP, b"hidden"),
        ("UPPER.TXT", BASE_TIMESTAMP, b"upper"),
        ("folder.txt/inner.txt", BASE_TIMESTAMP, b"inner"),
    ],
    "stored_objects": [
        (CORPUS_URI + "tricky.txt", BASE_TIMESTAMP, EDGE_CASE_TEXT.encode()),
        (CORPUS_URI + "bad.txt", BASE_TIMESTAMP, INVALID_UTF8),
        (CORPUS_URI + "void.txt", BASE_TIMESTAMP, b""),
        (
            PAYLOADS_URI + "lemmas-odd/values/list",
            BASE_TIMESTAMP,
            encode_lemmas_message(["b", "𐐨", "b"]),
        ),
        (PAYLOADS_URI + "beside-inline", BASE_TIMESTAMP, b"ignored"),
        (PAYLOADS_URI + "stageless", BASE_TIMESTAMP, b""),
    ],
    "pointer_records": _POINTERS + _POINTERS[:2],
    "text_records": _make_log_rows(
        "texts",
        ("tricky.txt", EDGE_CASE_TEXT, None),
        ("tricky 2.txt", EDGE_CASE_TEXT, None),
        ("tricky 3.txt", None, CORPUS_URI + "tricky.txt"),
        ("bad.txt", None, CORPUS_URI + "bad.txt"),
        ("both.txt", "", PAYLOADS_URI + "beside-inline"),
        ("at the limit.txt", "é" * 999_999 + " ", None),
        ("over the limit.txt", "!" * 1_000_001, None),
        ("lost.txt", None, PAYLOADS_URI + "lost"),
        ("nothing", None, None),
    ),
    "wire_messages": _MESSAGES + _MESSAGES[::4],
    "lemma_records": [
        (
            -5,
            "lemmas-odd",
            datetime(1969, 12, 31, 23, 59, 59, 5),
            CORPUS_URI + "first",
            ["tie", "ｔie", "𐐨"],
        )
    ]
    + _make_log_rows(
        "lemmas",
        ("gaps", ["echo", None, "echo", "echo", "", "two words"]),
        ("gaps", ["echo", "echo", None, "echo", "", "two words"]),
        ("gaps", ["echo", "echo", "echo", "", "two", "words"]),
        ("only nulls", [None, None]),
        ("never there", None),
        ("returns", ["tie", "𐐨", "Echo"]),
        ("returns", None),
        ("returns", ["tie", "𐐨", "Echo"]),
        ("twin", ["tie", "𐐨", "Echo"]),
        ("emptied", ["fleeting", "island"]),
        ("emptied", []),
        ("alone", ["isle", "atoll"]),
    ),
    "term_frequency_records": [
        (next(_seq), 9, BASE_TIMESTAMP, term, CORPUS_URI + "notice", 0.5, stamp)
        for term, stamp in [("x", 0), ("x", -3), ("", 1), ("z", 5), ("", 2)]
    ],
    "documents": [
        (-1, EDGE_CASE_TEXT, None, None),
        (9001, None, "xx", "odd"),
        (9002, "", "EN", None),
        (9003, "the", None, "odd"),
    ],
    "subject_labels": [
        (CORPUS_URI + "twin", "one"),
        (CORPUS_URI + "twin", "other"),
        (CORPUS_URI + "gaps", "one"),
        (CORPUS_URI + "gaps", "one"),
        (CORPUS_URI + "gaps", None),
        (CORPUS_URI + "emptied", "void"),
        (CORPUS_URI + "unknown", "one"),
    ],
    "stop_words": [("the",), ("x_y",)],
    "lemma_lexicon": [("geese", "wasps"), ("wasps", "the"), ("οδος", "οδος")],
    "saved_searches": [
        (1, ["echo", None, "echo"]),
        (2, [None]),
        (3, ["tie", "𐐨", "Echo"]),
        (4, ["tie", "𐐨", "Echo"]),
        (5, [""]),
        (6, ["echo", "unheard"]),
    ],
}
