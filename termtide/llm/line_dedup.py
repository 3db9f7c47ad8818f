"""Removing repeated lines from a corpus, including those that come back with small changes.

Every line gets a MinHash signature of its character shingles. Lines that agree on a band of the
signature are candidates, a candidate becomes a link if its exact Jaccard similarity reaches the
threshold, and union-find joins the links into components. Only the first line of each component stays.

Until verification only hashes are shuffled, and then only the lines that have a candidate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termtide.functions.terms import bind_once
from termtide.llm.batches import (
    coalesce_batches,
    split_ranges_by_weight,
    group_start_mask,
    align_batches_to_groups,
)
from termtide.llm.buckets import SimilarityVerifier, find_connected_components
from termtide.llm.columns import (
    pack_and_left_join,
    digest,
    has_word,
    split_lines,
    row_key,
    unpack_row,
    with_struct_fields,
)
from termtide.operators.joins import lookup_join
from termtide.partitioning import repartition_if_small
from termtide.sources.scratch import Workspace, store

_CHARACTERS_AT_ONCE = 1 << 16
_BAND_ROWS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LineMinHash(SimilarityVerifier):
    """Lines link if their sets of ``width``-character shingles have a Jaccard similarity of ``threshold`` or more.

    Case and surrounding white space are ignored, and a line of fewer characters is one shingle. The default
    bands find a pair on the threshold with a probability of 99.8%, and one at 0.9 all but once in a million.
    With shingles much shorter than eight characters, unrelated lines of one language become candidates.
    """

    threshold: float = 0.8
    width: int = 8
    bands: int = 16
    rows_per_band: int = 5

    def recall(self, similarity: float) -> float:
        """The probability that two lines of this similarity become candidates."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands

    def band_keys(self, lines: list[str]) -> np.ndarray:
        """A matrix with one key for each line and band."""
        signatures = (
            self._signatures(lines).astype(np.uint64) * self._multipliers["bands"]
        )
        return (
            signatures.reshape(len(lines), self.bands, self.rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def shingles(self, tile: pa.RecordBatch) -> list[np.ndarray]:
        hashed = (
            np.sort(self._hashes(self._normal(line)))
            for line in tile["line"].to_pylist()
        )
        return [
            hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
            for hashes in hashed
        ]

    def _normal(self, line: str) -> str:
        return line.strip().lower().ljust(self.width, "\n")

    def _hashes(self, text: str) -> np.ndarray:
        """A 64-bit hash of the shingle at each place."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        return np.correlate(points, self._multipliers["characters"])

    def _signatures(self, lines: list[str]) -> np.ndarray:
        """Lines are hashed a cacheful at a time; a longer one is cut into overlapping pieces, whose minima combine."""
        pieces, first_pieces = [], []
        for line in map(self._normal, lines):
            first_pieces.append(len(pieces))
            starts = range(0, len(line) - self.width + 1, _CHARACTERS_AT_ONCE)
            pieces += [
                line[start : start + _CHARACTERS_AT_ONCE + self.width - 1]
                for start in starts
            ]
        lengths = np.fromiter(map(len, pieces), np.int64)
        spans = split_ranges_by_weight(lengths, _CHARACTERS_AT_ONCE)
        minima = np.concatenate(
            [
                self._minima(pieces[start:stop], lengths[start:stop])
                for start, stop in spans
            ]
        )
        return (
            minima
            if len(pieces) == len(lines)
            else np.minimum.reduceat(minima, first_pieces)
        )

    def _minima(self, pieces: list[str], lengths: np.ndarray) -> np.ndarray:
        hashes = (self._hashes("".join(pieces)) >> 32).astype(np.uint32)
        hashes = np.delete(
            hashes, (lengths.cumsum()[:-1, None] - np.arange(1, self.width)).ravel()
        )
        hashes ^= hashes >> 15
        counts = lengths - self.width + 1
        starts = counts.cumsum() - counts
        permuted = np.empty_like(hashes)
        permutations = self._multipliers["permutations"].astype(np.uint32)
        return np.array(
            [
                np.minimum.reduceat(np.multiply(hashes, by, out=permuted), starts)
                for by in permutations
            ]
        ).T

    @cached_property
    def _multipliers(self) -> dict[str, np.ndarray]:
        """Fixed odd numbers that look random, for each of their three uses."""
        hashes = self.bands * self.rows_per_band
        return {
            use: np.array(
                [
                    xxhash.xxh3_64_intdigest(use.encode(), seed) | 1
                    for seed in range(count)
                ],
                np.uint64,
            )
            for use, count in (
                ("characters", self.width),
                ("permutations", hashes),
                ("bands", hashes),
            )
        }


def dedup_lines(
    documents: DataFrame,
    similarity: LineMinHash = LineMinHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Every row with its repeated lines removed, the ``n_lines`` with a word that it had and ``n_removed_lines``.

    Of each component, the line that stays is the first in the document of the smallest id; null ids come last.
    Blank lines are layout and stay, unless no other line does: then the text becomes empty. A null text stays
    null, and long texts and lines are read whole. Rows that agree in id and text are one document and all get
    its result, while different texts under one id are different documents.
    """
    key = row_key(doc_id, text)
    texts = repartition_if_small(
        documents.select(key.alias("key"), make_valid_utf8(text).alias("text"))
    )
    lines = texts.select(
        "key", posexplode(split_lines(col("text"))).alias("number", "line")
    )
    lines = lines.filter(has_word(col("line"))).withColumn("handle", xxhash64("line"))
    with Workspace(documents.sparkSession) as work:
        keepers = store(
            _select_lines_to_keep(lines, _find_line_components(lines, similarity, work))
        )
    marked = pack_and_left_join(documents, key, keepers)
    rewritten = with_struct_fields(
        marked, _rebuild_text(col("row")[text], coalesce("kept", array()))
    )
    return unpack_row(
        rewritten,
        **{text: col("rest")},
        n_lines=col("lines"),
        n_removed_lines=col("removed")
    )


def _find_line_components(
    lines: DataFrame, similarity: LineMinHash, work: Workspace
) -> DataFrame:
    """The ``root`` of each distinct line that has a candidate, by the line's ``digest``.

    A handle is a short hash that only selects lines for verification, so it does no harm if two collide.
    """
    buckets = work.store(_find_shared_buckets(lines, similarity))
    chosen = lookup_join(lines, buckets, "handle", salt_by=struct("key", "number"))
    described = (
        chosen.select("line", "buckets")
        .distinct()
        .withColumns(
            {
                # The numbers are written before anything reads them, so a retried task can't change them.
                "node": monotonically_increasing_id(),
                "group": xxhash64("buckets"),
                "size": length("line"),
            }
        )
    )
    items = work.store(described)
    rooted = items.join(
        find_connected_components(items, similarity, work), "node", "left"
    )
    return work.store(
        rooted.select(
            digest(col("line")).alias("digest"), coalesce("root", "node").alias("root")
        )
    )


def _find_shared_buckets(lines: DataFrame, similarity: LineMinHash) -> DataFrame:
    """The ``buckets`` that each handle shares with another one, for the handles that have any.

    A task sends one member of each bucket to meet those from other tasks. Any further member is known to
    have company and salts its bucket with its handle, so a bucket of countless near copies is spread evenly.
    """

    def banded(batch: pa.RecordBatch) -> pa.RecordBatch:
        handles, firsts = np.unique(batch["handle"].to_numpy(), return_index=True)
        keys = similarity.band_keys(batch["line"].take(firsts).to_pylist())
        return pa.record_batch(
            [keys.ravel(), handles.repeat(similarity.bands)], ["bucket", "handle"]
        )

    def salted_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            map(banded, coalesce_batches(batches, 1)), _BAND_ROWS_AT_ONCE
        ):
            order = batch["bucket"].to_numpy().argsort()
            buckets = batch["bucket"].to_numpy()[order]
            handles = batch["handle"].to_numpy()[order]
            is_envoy = group_start_mask(buckets)
            number = is_envoy.cumsum() - 1
            is_further = handles != handles[is_envoy][number]
            has_company = np.bincount(number, is_further)[number] > 0
            columns = [buckets ^ handles * is_further, handles, is_further, has_company]
            sent = pa.record_batch(
                columns, ["meeting", "handle", "is_salted", "has_company"]
            )
            yield sent.filter(is_envoy | is_further)

    def in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, borders in align_batches_to_groups(
            batches, lambda batch: group_start_mask(batch["meeting"].to_numpy())
        ):
            meetings, handles, is_salted, has_company = map(np.asarray, batch.columns)
            are_several = np.minimum.reduceat(
                handles, borders[:-1]
            ) < np.maximum.reduceat(handles, borders[:-1])
            members = pa.record_batch(
                [meetings ^ handles * is_salted, handles], ["bucket", "handle"]
            )
            yield members.filter(has_company | are_several.repeat(np.diff(borders)))

    schema = "meeting bigint, handle bigint, is_salted boolean, has_company boolean"
    bands = lines.select("handle", "line").mapInArrow(salted_bands, schema)
    # Nearly every meeting has one row, which is the costliest case for a window. One numeric key sorts by radix.
    met = bands.repartition("meeting").sortWithinPartitions("meeting")
    shared = met.mapInArrow(in_company, "bucket bigint, handle bigint")
    return shared.groupBy("handle").agg(
        sort_array(collect_set("bucket")).alias("buckets")
    )


def _select_lines_to_keep(lines: DataFrame, components: DataFrame) -> DataFrame:
    """The numbers of the ``kept`` lines of each document ``key``. A line without candidates is its own component."""
    place = struct(col("key.id").isNull().alias("unnamed"), "key", "number")
    occurrences = lines.select(
        digest(col("line")).alias("digest"), place.alias("place")
    )
    rooted = lookup_join(occurrences, components, "digest", "left", salt_by="place")
    alone = when(col("root").isNull(), col("digest"))
    firsts = rooted.groupBy(alone, "root").agg(F.min("place").alias("place"))
    return firsts.groupBy("place.key").agg(collect_list("place.number").alias("kept"))


def _rebuild_text(text: Column, kept: Column) -> Column:
    def rewrite(lines: Column) -> Column:
        blanks = array_compact(
            transform(lines, lambda line, number: when(~has_word(line), number))
        )

        def summary(blanks: Column) -> Column:
            count = coalesce(array_size(lines) - array_size(blanks), lit(0)).cast(
                "bigint"
            )
            staying = transform(
                sort_array(concat(kept, blanks)), lambda number: get(lines, number)
            )
            rest = (
                when(size(kept) == count, text)
                .when(size(kept) > 0, array_join(staying, "\n"))
                .otherwise("")
            )
            return struct(
                rest.alias("rest"),
                count.alias("lines"),
                (count - size(kept)).alias("removed"),
            )

        return bind_once(blanks, summary)

    return bind_once(split_lines(text), rewrite)
