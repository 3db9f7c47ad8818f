"""Tests for encoding, decoding and sequence packing against the tokenizers library and naive best-fit packing."""

import hashlib
import random
import zlib
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from termtide import partitioning
from termtide.llm import queries
from termtide.llm.bpe import decode_ids, encode_texts
from termtide.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
)
from termtide.llm.tokenizer import WordTokenizer
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

# Fragments that exercise interactions between casing, Unicode normalization, special tokens and word boundaries.
FRAGMENTS = [
    *"aZéÉßÿµ×.,;:!?'\"-_19 \t\n\r\x0b\x1c\x85\xa0\u2003\u2019\u0301\u030cJΣİÅ가ᅡ漢😀\x00",
    *(
        "'s",
        "'LL",
        "it",
        "The ",
        "...",
        "  ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
    ),
]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 9))) for _ in range(2000)
    ]
    latin_texts = [
        f"{chr(codepoint)}. a{chr(codepoint)}, {chr(codepoint)}b"
        for codepoint in (*range(256), *range(0x2010, 0x2028))
    ]
    texts = [
        None,
        "",
        " \n",
        make_prose(2500, 1),
        "z" * 3000,
        *random_texts,
        *latin_texts,
    ]
    return [
        *enumerate(texts),
        (7, "Another text."),
        (-1, "Twice over."),
        (-1, "Twice over."),
        (None, "Nameless."),
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_library_for_common_and_rare_words(
    spark, tokenizer_dir, file
):
    reference = Tokenizer.from_file(str(tokenizer_dir / file))
    tokenizer = WordTokenizer(spark, str(tokenizer_dir / file))
    rows = make_edge_case_rows()
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    with patch.object(partitioning, "BROADCAST_BYTES", 100_000):
        encoded_df = encode_texts(
            with_conflicting_columns(documents(spark, rows), "ids"), tokenizer
        )
    decoded_df = decode_ids(encoded_df.withColumn("given", col("ids")), tokenizer)
    actual = collect_rows(decoded_df, "doc_id", "given", "text")
    assert_same_rows(
        actual,
        [
            (i, ids, reference.decode(ids, skip_special_tokens=False))
            for i, ids in expected
        ],
    )
    assert_conflicting_columns_preserved(decoded_df)


def test_decoding_skips_unknown_ids_without_shuffle(spark):
    ids_df = make_df(
        spark,
        [(1, None), (2, []), (3, [0, None, 999_999, 1])],
        "doc_id bigint, ids array<int>",
    )
    decoded_df = decode_ids(ids_df, queries.load_default_tokenizer(spark))
    assert_same_rows(collect_rows(decoded_df), [(1, ""), (2, ""), (3, '! "')])
    assert "hashpartitioning" not in get_executed_plan(decoded_df)


def test_encode_and_decode_handle_empty_input(spark):
    tokenizer = queries.load_default_tokenizer(spark)
    assert (
        collect_rows(
            decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer)
        )
        == []
    )


def test_rejects_tokenizer_with_unknown_word_boundaries(spark, tmp_path):
    Tokenizer(models.BPE()).save(str(tmp_path / "bare.json"))
    with pytest.raises(ValueError, match="cut into words"):
        WordTokenizer(spark, str(tmp_path / "bare.json"))


def test_round_trip_query_hashes_ids_and_text(spark, samples, tokenizer_dir, plain_ids):
    decode = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE)).decode
    rows = collect_rows(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), decode(ids, False).encode())
            ),
        )
        for doc_id, text in rows
        for ids in [plain_ids(text)]
    ]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, f"{samples}/sf0.001")), expected
    )


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_segment_tree_selects_best_fit_bin(case):
    capacity, lengths = case
    bins, offsets = best_fit_decreasing(np.array(lengths, int), capacity)
    free_space = {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit_space = min(
            (space for space in free_space.values() if space >= lengths[item]),
            default=capacity,
        )
        assert (
            free_space.get(bins[item], capacity)
            == best_fit_space
            == capacity - offsets[item]
        )
        free_space[bins[item]] = best_fit_space - lengths[item]


def test_sharded_sequences_contain_every_token_once(spark, plain_ids):
    rows = [*make_edge_case_rows(), (-2, "a " * 15), (-3, "a " * 16)]
    pieces_df = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        queries.load_default_tokenizer(spark),
        capacity=16,
        end_id=1,
    )
    packed_df = pack_pieces(pieces_df, capacity=16, pieces_per_shard=4000)
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = [
        (doc_id, piece, start, sequences[sequence_id][offset : offset + length])
        for doc_id, piece, start, length, _, sequence_id, offset in collect_rows(
            packed_df
        )
    ]
    tokenized_docs = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (i, start // 16, start, ids[start : start + 16])
            for i, ids in tokenized_docs
            for start in range(0, len(ids), 16)
        ],
    )
    assert max(map(len, sequences.values())) == 16
    assert sum(map(len, sequences.values())) == sum(
        len(ids) for _, ids in tokenized_docs
    )


def test_packed_pieces_are_assembled_byte_for_byte(spark):
    rows = [(7, 2, 1, pack_token_ids([255])), (7, 0, 2, pack_token_ids([49_407, 128]))]
    packed_df = make_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert collect_rows(assemble_sequences(packed_df)) == [
        (7, pack_token_ids([49_407, 128, 255]), [2, 1])
    ]


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    lengths_df = make_df(spark, [(None,), (0,), (9,), (4,), (4,)], "length bigint")
    packed_df = pack_pieces(with_conflicting_columns(lengths_df, "offset"), capacity=8)
    assert_same_rows(
        collect_rows(packed_df, "length", "offset"),
        [(None, None), (0, None), (9, None), (4, 0), (4, 4)],
    )
    assert_conflicting_columns_preserved(packed_df)


def test_packing_query_builds_contiguous_nearly_full_sequences(
    spark, corpus_dir, corpus_sql, plain_ids
):
    rows = collect_rows(queries.packed_pieces(spark, corpus_dir))
    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 + 2
    )

    tokenized_docs = [
        (doc_id, [*plain_ids(text), 1])
        for doc_id, text in corpus_sql("SELECT doc_id, text FROM documents")
    ]
    pieces = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4096)
    ]
    expected = [
        (doc_id, start // 4096, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in pieces
    ]
    assert_same_rows([row[:5] for row in rows], expected)
