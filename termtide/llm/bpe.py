"""BPE encoding using a lookup table of distinct words, and decoding using a lookup table of subword pieces.

Spark splits the texts into words, each distinct word in the corpus is tokenized once, and the token ids
are joined back by position. Shuffling every word and id would move several times the corpus size, so
the table is split by frequency and only rare words go through a shuffle join. The most frequent words,
up to the broadcast limit, cover nearly all positions and every hot key. Like the pieces, they are joined
map-side to the flattened lists of each Arrow batch, which preserves positions and needs no regrouping.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    size,
    struct,
    substr,
)
from pyspark.sql.types import DataType, StructField, StructType

from termtide import partitioning
from termtide.llm.batches import split_ranges_by_weight
from termtide.llm.columns import pack_and_left_join, row_key, unpack_row
from termtide.llm.tokenizer import WordTokenizer, pack_ids, unpack_ids
from termtide.operators.joins import salted_join
from termtide.sources.scratch import Workspace, store

_POSITIONS_PER_BATCH = 2_000_000
_ENTRY_OVERHEAD_BYTES = 48
_TIERS_PER_DOUBLING = 8


def build_word_table(
    documents: DataFrame, tokenizer: WordTokenizer, *, text: str = "text"
) -> DataFrame:
    """Return each distinct ``word`` in the documents, with its ``count`` and token ``ids``."""
    words = _explode_words(
        partitioning.repartition_if_small(documents.select(col(text).alias("text"))),
        tokenizer,
    )
    return (
        words.groupBy("word").count().withColumn("ids", tokenizer.encode_word("word"))
    )


def encode_texts(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    *,
    packed: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace each row's text with token ``ids``, identical to those from tokenizing the whole text.

    The ids are an array or, if ``packed``, little-endian 32-bit integers, which are far cheaper to transfer and store.
    Null or empty text produces no ids, and long text is not truncated. Rows are never merged or dropped,
    even if their document ids are null or duplicated, and all other columns pass through.
    """
    join_key = row_key(doc_id, text)
    with Workspace(documents.sparkSession) as workspace:
        word_table = workspace.store(build_word_table(documents, tokenizer, text=text))
        is_common = _fits_broadcast(word_table)
        texts = partitioning.repartition_if_small(
            documents.select(join_key.alias("key"), col(text).alias("text"))
        )
        rare_word_ids = store(
            _lookup_rare_word_ids(
                texts,
                tokenizer,
                word_table.filter(is_common),
                word_table.filter(~is_common),
            )
        )
        broadcast_words = _broadcast_table(
            word_table.filter(is_common).select("word", "ids")
        )

    def encode_batch(batch: pa.RecordBatch) -> pa.Array:
        words, ids = _load_broadcast_columns(broadcast_words)
        lookup_indices = (
            pc.index_in(batch["places"].flatten(), words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        rare_entries = batch["patches"].flatten()
        doc_indices = np.arange(len(batch)).repeat(np.diff(_borders(batch["patches"])))
        doc_offsets = _borders(batch["places"])
        lookup_indices[
            doc_offsets[doc_indices] + rare_entries.field("position").to_numpy()
        ] = len(ids) + np.arange(len(rare_entries))
        ids_per_word = pa.concat_arrays(
            [ids, rare_entries.field("ids").cast(ids.type)]
        ).take(lookup_indices)
        ids_per_doc = pa.ListArray.from_arrays(
            _borders(ids_per_word)[doc_offsets], ids_per_word.flatten()
        )
        return pack_ids(ids_per_doc) if packed else ids_per_doc

    # Force a sort-merge join: the rare word ids grow with the corpus, so they must not be broadcast.
    joined = pack_and_left_join(documents, join_key, rare_word_ids.hint("merge"))
    pretokenized = _clear_field(
        joined.select(
            "row", tokenizer.words(col("row")[text]).alias("places"), "patches"
        ),
        text,
    )
    encoded = _map_in_batches(
        pretokenized, encode_batch, "binary" if packed else "array<int>"
    )
    return unpack_row(encoded, ids=col("result")).drop(text)


def decode_ids(
    encoded: DataFrame, tokenizer: WordTokenizer, *, ids: str = "ids"
) -> DataFrame:
    """Replace each row's token ids with ``text``, matching the tokenizer's decoding with special tokens kept.

    The ids may be packed. Rows without ids give empty text, and null or unknown ids are skipped. Requires no shuffle.
    """
    broadcast_vocab = _broadcast_table(tokenizer.pieces())
    is_packed = (ids, "binary") in encoded.dtypes

    def decode_batch(batch: pa.RecordBatch) -> pa.Array:
        vocab_ids, pieces = _load_broadcast_columns(broadcast_vocab)
        ids_per_doc = unpack_ids(batch["places"]) if is_packed else batch["places"]
        decoded_pieces = pieces.take(
            pc.index_in(ids_per_doc.flatten(), vocab_ids)
        ).fill_null(b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(_borders(ids_per_doc), decoded_pieces),
            pa.scalar(b"", decoded_pieces.type),
        )

    token_ids = col(ids) if is_packed else col(ids).cast("array<int>")
    input_df = _clear_field(
        encoded.select(struct("*").alias("row"), token_ids.alias("places")), ids
    )
    decoded = substr(col("result"), lit(len(tokenizer.separator) + 1)).cast("string")
    return unpack_row(
        _map_in_batches(input_df, decode_batch, "binary"), text=make_valid_utf8(decoded)
    ).drop(ids)


def _explode_words(texts: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return one row per ``word`` and ``position``.

    An outer explode of a precomputed column supports codegen and splits each text only once.
    """
    with_words = texts.withColumn("words", tokenizer.words("text"))
    exploded = with_words.select(
        *texts.drop("text").columns, posexplode_outer("words").alias("position", "word")
    )
    return exploded.filter(col("word").isNotNull())


def _fits_broadcast(word_table: DataFrame) -> Column:
    """Return a predicate selecting the most frequent words, in whole frequency tiers, up to the broadcast limit."""
    tier = floor(log2("count") * _TIERS_PER_DOUBLING)
    entry_bytes = octet_length("word") + 4 * size("ids") + _ENTRY_OVERHEAD_BYTES
    total_bytes = 0
    for tier_index, tier_bytes in sorted(
        word_table.groupBy(tier).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        total_bytes += tier_bytes
        if total_bytes > partitioning.BROADCAST_BYTES:
            return tier > tier_index
    return lit(True)


def _lookup_rare_word_ids(
    texts: DataFrame,
    tokenizer: WordTokenizer,
    common_words: DataFrame,
    rare_words: DataFrame,
) -> DataFrame:
    """Collect the position and token ids of every rare word into a ``patches`` array per document ``key``."""
    rare_occurrences = _explode_words(texts, tokenizer).join(
        F.broadcast(common_words.select("word")), "word", "left_anti"
    )
    matched = salted_join(
        rare_occurrences,
        rare_words.drop("count"),
        "word",
        salt_by=struct("key", "position"),
        row_counts=rare_words,
    )
    return matched.groupBy("key").agg(
        collect_set(struct("position", "ids")).alias("patches")
    )


def _broadcast_table(lookup_df: DataFrame) -> Broadcast:
    """Broadcast a small table as Parquet, sorted and compressed because every executor keeps a copy on disk."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        lookup_df.toArrow().sort_by(lookup_df.columns[0]),
        sink,
        compression="zstd",
        use_dictionary=False,
    )
    return lookup_df.sparkSession.sparkContext.broadcast({"file": sink.getvalue()})


def _load_broadcast_columns(broadcast: Broadcast) -> list[pa.Array]:
    """Return the columns of a broadcast table, deserializing them once per worker."""
    payload = broadcast.value
    if "columns" not in payload:
        columns = (
            pq.ParquetFile(pa.BufferReader(payload["file"]))
            .read(use_threads=False)
            .columns
        )
        payload["columns"] = [column.combine_chunks() for column in columns]
    return payload["columns"]


def _clear_field(df: DataFrame, field: str) -> DataFrame:
    """Null out a large field of the ``row`` struct; dropping it could leave the struct with no fields."""
    return df.withColumn("row", col("row").withField(field, lit(None).cast("boolean")))


def _borders(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the end offset of the last list."""
    return np.concatenate([[0], lists.value_lengths().fill_null(0).to_numpy().cumsum()])


def _map_in_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.Array], result_type: str
) -> DataFrame:
    """Return each ``row`` with its ``result``, applying ``batch_fn`` to batches bounded by total ``places`` length."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(batch["places"].type)
                else pc.binary_length
            )
            for start, stop in split_ranges_by_weight(
                length_fn(batch["places"]).fill_null(0).to_numpy(), _POSITIONS_PER_BATCH
            ):
                yield pa.record_batch(
                    [batch["row"][start:stop], batch_fn(batch[start:stop])],
                    ["row", "result"],
                )
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_partition,
        StructType(
            [df.schema["row"], StructField("result", DataType.fromDDL(result_type))]
        ),
    )
