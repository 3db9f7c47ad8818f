"""Record-at-a-time Python reference implementations used to verify the Spark jobs."""

import math
from collections import Counter
from collections.abc import Iterable
from io import BytesIO

import numpy as np
import regex

from termtide.functions.text import TOKEN_PATTERN


def extract_lemmas(
    text: str, stop_words: set[str], lexicon: dict[str, str]
) -> list[str]:
    words = [
        token.lower() for token in regex.findall(TOKEN_PATTERN, text) if token.isalpha()
    ]
    return [lexicon.get(word, word) for word in words if word not in stop_words]


def compute_sequential_scores(records: Iterable[tuple]) -> list[tuple]:
    """Score ``(seq, doc_key, lemmas)`` records in input order, returning ``(seq, doc_key, term, tf_idf)`` rows."""
    doc_count, doc_freqs, scores = 0, Counter(), []
    for seq, key, lemmas in records:
        if lemmas is not None:
            term_counts = Counter(lemma for lemma in lemmas if lemma is not None)
            doc_count += 1
            doc_freqs.update(term_counts.keys())
            max_count = max(term_counts.values(), default=0)
            scores += [
                (seq, key, term, n / max_count * math.log(doc_count / doc_freqs[term]))
                for term, n in term_counts.items()
            ]
    return scores


def top_terms(scores: Iterable[tuple]) -> list[tuple]:
    """Return ``(doc_key, term, tf_idf)`` for the highest-scoring term of each document key."""
    sorted_scores = sorted(scores, key=lambda score: (round(score[3], 9), score[2]))
    return list(
        {key: (key, term, tf_idf) for _, key, term, tf_idf in sorted_scores}.values()
    )


def compute_unit_vectors(
    documents: dict[str, list[str]],
) -> tuple[list[str], np.ndarray]:
    """Return document keys and their dense L2-normalized TF-IDF vectors, skipping zero vectors."""
    term_index = {
        term: column
        for column, term in enumerate(sorted(set().union(*documents.values())))
    }
    term_counts = np.zeros((len(documents), len(term_index)))
    for row, lemmas in enumerate(documents.values()):
        for lemma in lemmas:
            term_counts[row, term_index[lemma]] += 1
    weights = term_counts * np.log(len(documents) / (term_counts > 0).sum(axis=0))
    norms = np.linalg.norm(weights, axis=1)
    return [key for key, norm in zip(documents, norms) if norm], weights[
        norms > 0
    ] / norms[norms > 0, None]


def encode_text_message(text: str) -> bytes:
    return b"\x00\x00\x00\x00\x01" + _encode_string(text)


def encode_lemmas_message(lemmas: list[str]) -> bytes:
    block = (
        _number(len(lemmas)) + b"".join(map(_encode_string, lemmas)) if lemmas else b""
    )
    return b"\x00\x00\x00\x00\x02" + block + b"\x00"


def decode_message(
    payload: bytes | None, stored_objects: dict[bytes, bytes]
) -> tuple[str, str | list[str] | None]:
    """Decode an inline or externally stored message and return ``(status, value)``."""
    if payload is None:
        return "null", None
    if payload[:1] == b"\x01" and payload[1:] not in stored_objects:
        return "missing", None
    stream = BytesIO(
        {b"\x00": payload[1:], b"\x01": stored_objects.get(payload[1:])}.get(
            payload[:1], b""
        )
    )

    def read_bytes(size: int) -> bytes:
        if size < 0 or len(data := stream.read(min(size, 2**31))) < size:
            raise ValueError
        return data

    def read_zigzag_varint() -> int:
        encoded = read_bytes(1)
        while encoded[-1] >= 128:
            encoded += read_bytes(1)
        zigzag = sum(byte % 128 * 128**index for index, byte in enumerate(encoded))
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    try:
        status = {1: "text", 2: "lemmas"}[int.from_bytes(read_bytes(5))]
        content = read_bytes(read_zigzag_varint()).decode() if status == "text" else []
        while status == "lemmas" and (count := read_zigzag_varint()):
            if count < 0:
                read_zigzag_varint()
            content += [
                read_bytes(read_zigzag_varint()).decode() for _ in range(abs(count))
            ]
    except (KeyError, ValueError):
        return "malformed", None
    return ("malformed", None) if stream.read() else (status, content)


def _encode_string(text: str) -> bytes:
    return _number(len(text.encode())) + text.encode()


def _number(value: int) -> bytes:
    remaining, encoded = 2 * value, b""
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([remaining])
