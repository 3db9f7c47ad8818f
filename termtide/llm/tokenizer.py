"""Column expressions backed by a BPE tokenizer file.

BPE never merges across pre-tokenizer boundaries, so a text can be split into words at those boundaries
and encoded by concatenating the words' token ids. Reusing the ids of repeated words saves most of the work.
"""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    exists,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    split,
    when,
)
from tokenizers import Tokenizer

from termtide.functions.terms import bind_once
from termtide.llm.batches import to_list_array
from termtide.llm.columns import null_to_empty, split_words

WORD_CACHE_SIZE = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32

# Normalizer and pre-tokenizer steps of the two tokenizer types with known word boundaries.
_WORD_END_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_BYTE_LEVEL_STEPS = ["ByteLevel"]

# For Latin-1 and common typographic punctuation, lowercasing is independent of context and Unicode normalization.
_NON_LATIN = r"[^\x00-\xFF‐-‧]"
_PUNCTUATION_AFTER_LETTER = r"[.,;:!?](?<=[a-zß-öø-ÿ].)"
_BEFORE_SPACE = r"(?= )(?<=[!-~¡-ÿ])"


class WordTokenizer:
    """Wrapper for a ``tokenizers`` file: either lowercasing BPE with end-of-word markers, or byte-level BPE.

    The file is read on the driver and broadcast; its size is proportional to the vocabulary. Encoding does not add
    special tokens, truncate or pad. A special token that appears literally in a text is encoded as its id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        steps = _step_names(config["normalizer"]) + _step_names(config["pre_tokenizer"])
        self._has_word_ends = steps == _WORD_END_STEPS and config["decoder"] is None
        is_byte_level = (
            steps == _BYTE_LEVEL_STEPS
            and not config["pre_tokenizer"]["add_prefix_space"]
        )
        if not (self._has_word_ends or is_byte_level):
            raise ValueError(
                f"Can't tell where {path} allows a text to be cut into words"
            )
        # Python workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((self._tokenizer, {}))

    @property
    def separator(self) -> bytes:
        """The bytes inserted between tokens when decoding."""
        return b" " if self._has_word_ends else b""

    def words(self, text: Column | str) -> Column:
        """Split the text into words that can be encoded independently, treating null as empty.

        To reduce distinct words, lowercase and split off trailing punctuation where this provably preserves the ids.
        """
        content = make_valid_utf8(null_to_empty(text))
        if not self._has_word_ends:
            return array_remove(split(content, _BEFORE_SPACE), "")
        special_tokens = [
            token.content.lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

        def lowercase_if_safe(lowered: Column) -> Column:
            has_special = exists(
                lit(special_tokens).cast("array<string>"),
                lambda token: lowered.contains(token),
            )
            return when(has_special | content.rlike(_NON_LATIN), content).otherwise(
                lowered
            )

        return split_words(
            regexp_replace(
                bind_once(lower(content), lowercase_if_safe),
                _PUNCTUATION_AFTER_LETTER,
                " $0",
            )
        )

    def encode_word(self, word: Column | str) -> Column:
        """Encode a non-null string as token ids, bypassing the word cache."""
        broadcast_state = self._shared

        @arrow_udf("array<int>")
        def encode(words: pa.Array) -> pa.Array:
            return _encode_words(broadcast_state.value[0], words.to_pylist())

        return encode(word)

    def batch_encoder(self) -> Callable[[pa.ListArray], pa.ListArray]:
        """Return an executor-side function that maps lists of ``words`` to token ids using a per-worker cache."""
        broadcast_state = self._shared

        def encode(texts: pa.ListArray) -> pa.ListArray:
            tokenizer, cache = broadcast_state.value
            if len(cache) > WORD_CACHE_SIZE:
                cache.clear()
            dict_encoded = texts.flatten().dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            uncached = [word for word in distinct_words if word not in cache]
            cache.update(
                zip(
                    uncached,
                    pack_ids(_encode_words(tokenizer, uncached)).to_numpy(
                        zero_copy_only=False
                    ),
                )
            )
            packed_ids = pa.array(
                [cache[word] for word in distinct_words], pa.binary()
            ).take(dict_encoded.indices)
            for word in uncached:
                if len(word) > _MAX_CACHED_WORD_LENGTH:
                    del cache[word]
            _, byte_offsets, values = packed_ids.buffers()
            word_offsets = (
                np.frombuffer(byte_offsets, np.int32, len(packed_ids) + 1) // 4
            )
            text_offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
            return pa.ListArray.from_arrays(
                word_offsets[text_offsets],
                np.frombuffer(values, "<i4", word_offsets[-1]),
            )

        return encode

    def pieces(self) -> DataFrame:
        """Return the vocabulary as ``id`` and ``piece`` (the separator followed by the token's decoded bytes)."""
        vocabulary = self._tokenizer.get_vocab()
        char_to_byte = {} if self._has_word_ends else _byte_alphabet()
        pieces = [
            b"".join(char_to_byte.get(char) or char.encode() for char in token)
            for token in vocabulary
        ]
        columns = {
            "id": list(vocabulary.values()),
            "piece": [self.separator + piece for piece in pieces],
        }
        return self.spark.createDataFrame(pa.table(columns), "id int, piece binary")


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian uint32 values, the training shard format."""
    offsets = np.concatenate(
        [[0], ids.value_lengths().fill_null(0).to_numpy().cumsum() * 4]
    ).astype(np.int32)
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Deserialize the output of ``pack_ids``, treating null as an empty list."""
    return to_list_array(
        [np.frombuffer(value.as_buffer() or b"", "<i4") for value in packed], np.int32
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    # Each task has one core, so the library's thread pool would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (words[start : start + 1000] for start in range(0, len(words), 1000))
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _step_names(step: dict | None) -> list[str]:
    if step is None:
        return []
    return [
        substep["type"]
        for substep in step.get("normalizers") or step.get("pretokenizers") or [step]
    ]


def _byte_alphabet() -> dict[str, bytes]:
    """Map byte-level BPE characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    chars = [*map(chr, printable), *(chr(256 + i) for i in range(len(non_printable)))]
    return {char: bytes([byte]) for char, byte in zip(chars, printable + non_printable)}
