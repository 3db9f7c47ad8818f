"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np

from termtide.llm import buckets, line_dedup
from termtide.llm.line_dedup import LineMinHash, dedup_lines
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    mutate_text,
    make_sentence,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def shingle_set(line: str) -> set[str]:
    normalized = line.strip().lower()
    return {
        normalized[start : start + 8] for start in range(max(1, len(normalized) - 7))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(0)
    base_line = make_sentence(60, 0)
    all_lines = [mutate_text(base_line, seed % 7, seed) for seed in range(150)] + [
        "Read more."
    ] * 100
    all_lines += [
        mutate_text(make_sentence(40, 1 + seed // 3), seed % 5, seed)
        for seed in range(150)
    ]
    rng.shuffle(all_lines)
    lines_by_position = {
        (index // 4, index % 4): line for index, line in enumerate(all_lines)
    }
    shingle_sets = {
        position: shingle_set(line) for position, line in lines_by_position.items()
    }
    roots = find_connected_components(
        lines_by_position,
        [
            (a, b)
            for a, b in combinations(lines_by_position, 2)
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ],
    )
    expected_lines = [
        [lines_by_position[i, n] for n in range(4) if roots[i, n] == (i, n)]
        for i in range(100)
    ]

    rows = [(i, "\n".join(all_lines[4 * i : 4 * i + 4])) for i in range(100)]
    with patch.multiple(buckets, FIRST_ROUND_BLOCK=3, FULL_BLOCK=7):
        actual = collect_rows(dedup_lines(documents(spark, rows)))
    assert_same_rows(
        actual,
        [
            (i, "\n".join(lines), 4, 4 - len(lines))
            for i, lines in enumerate(expected_lines)
        ],
    )


def test_dedup_lines_handles_edge_cases(spark):
    long_line = make_sentence(40_000, 5)
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        ((3, " \n\n"), (" \n\n", 0, 0)),
        ((4, "Hi\n\nA first line.\r\nHi\n"), ("Hi\n\nA first line.\r\n", 3, 1)),
        ((5, "a FIRST line.\n\nhi"), ("", 2, 2)),
        ((6, long_line), (long_line, 1, 0)),
        ((7, mutate_text(long_line, 200, 0) + "\nHo"), ("Ho", 2, 1)),
        ((8, "Sent twice. 😀"), ("Sent twice. 😀", 1, 0)),
        ((8, "Sent twice. 😀"), ("Sent twice. 😀", 1, 0)),
        ((8, "Ho\nRevised since."), ("Revised since.", 2, 1)),
        ((None, "Ho\nNameless."), ("Nameless.", 2, 1)),
    ]
    result_df = dedup_lines(
        with_conflicting_columns(documents(spark, [row for row, _ in cases]), "N_Lines")
    )
    actual = collect_rows(result_df, "doc_id", "text", "n_lines", "n_removed_lines")
    assert_same_rows(actual, [(row[0], *expected) for row, expected in cases])
    assert_conflicting_columns_preserved(result_df)


def test_removes_near_duplicates_across_tasks_and_arrow_batches(spark):
    base_line = make_sentence(80, 0)
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = [
        (seed, f"{mutate_text(base_line, 1, seed)}\n{make_sentence(30, seed + 1)}")
        for seed in range(40)
    ]
    spark.conf.set(batch_size_key, "2")
    try:
        with patch.object(line_dedup, "_BAND_ROWS_AT_ONCE", 1):
            actual = collect_rows(dedup_lines(documents(spark, rows)), "doc_id", "text")
    finally:
        spark.conf.unset(batch_size_key)
    assert_same_rows(
        actual,
        [rows[0], *((seed, make_sentence(30, seed + 1)) for seed in range(1, 40))],
    )


def test_lsh_bands_have_high_recall_at_threshold_and_no_unrelated_collisions():
    minhash = LineMinHash()
    pairs = [
        (make_sentence(40, seed), mutate_text(make_sentence(40, seed), 2, seed))
        for seed in range(2500)
    ]
    near_threshold_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingle_set, pair)) < 0.84
    ]
    left_keys, right_keys = (
        minhash.band_keys(list(lines)) for lines in zip(*near_threshold_pairs)
    )
    assert len(near_threshold_pairs) > 1000 and minhash.recall(0.8) > 0.998
    assert (left_keys == right_keys).any(axis=1).mean() > 0.995
    assert len(np.unique(left_keys)) == left_keys.size


def test_band_keys_are_independent_of_batching():
    lines = ["x", make_sentence(300, 1), "exactly8", make_sentence(20, 2)]
    single_batch_keys = LineMinHash().band_keys(lines)
    with patch.object(line_dedup, "_CHARACTERS_AT_ONCE", 50):
        assert (
            np.concatenate([LineMinHash().band_keys([line]) for line in lines])
            == single_batch_keys
        ).all()
