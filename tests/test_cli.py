"""Tests for the CLI, including running the four pipeline stages as separate jobs."""

import pyarrow.parquet as pq
import pytest

from termtide import schemas
from termtide.cli import COMMANDS, main
from termtide.jobs.scoring import TOP_TERMS
from termtide.sources.journal import Journal
from tests import plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_to_topic,
    add_sequence_numbers,
    collect_rows,
    write_files,
)


def run(command):
    main(command.split())


def test_four_stage_pipeline_with_offloaded_messages(spark, tmp_path):
    (tmp_path / "store" / "bucket").mkdir(parents=True)
    write_files(
        tmp_path / "folder",
        {"a.txt": b"The cats and dogs", "b.txt": b"Dogs, dogs and two birds"},
    )
    store_args = f"--store {tmp_path}/store"
    offload_args = "--offload-bucket bucket"

    for _ in range(2):
        run(
            f"ingest --folder {tmp_path}/folder {store_args} --bucket bucket --prefix in --output {tmp_path}/1"
        )
        run(
            f"load --topics {tmp_path}/1/batch-*/pointers {store_args} --form records {offload_args} --output {tmp_path}/2"
        )
        output_args = f"--output {tmp_path}/3 --error-output {tmp_path}/errors"
        run(
            f"lemmatize --topics {tmp_path}/2/batch-*/messages --messages {store_args} {offload_args} {output_args}"
        )
        run(
            f"score --topics {tmp_path}/3/batch-*/messages --messages {store_args} --output {tmp_path}/4"
        )

    lemma_lists = [
        ("s3://bucket/in/a.txt", ["cat", "dog"]),
        ("s3://bucket/in/b.txt", ["dog", "dog", "two", "bird"]),
    ]
    actual = collect_rows(
        Journal(spark, f"{tmp_path}/4").read_state(TOP_TERMS),
        "doc_key",
        "term",
        "tf_idf",
    )
    assert_same_rows(
        actual,
        plain.top_terms(
            plain.compute_sequential_scores(add_sequence_numbers(*lemma_lists * 2))
        ),
    )
    assert (
        sorted(path.parts[-3] for path in tmp_path.glob("store/bucket/*/values/*"))
        == ["lemmas"] * 2 + ["texts"] * 2
    )


def test_query_result_is_published_under_query_name(spark, tmp_path, data_dir):
    run(f"query --name orphan_payloads --data {data_dir} --output {tmp_path}")
    assert ("stageless",) in collect_rows(
        spark.read.parquet(f"{tmp_path}/batch-00000001/orphan_payloads"), "stage"
    )


@pytest.mark.parametrize(
    ("command", "table", "row_count"),
    [
        (
            "analyse-folder --folder {in}/b --store {in} --bucket b --prefix stored",
            "top_terms",
            1,
        ),
        ("analyse-table --table {in}/documents {word_lists}", "top_terms", 1),
        ("watch --folder {in}/b", "lemmas", 1),
        (
            "flow --topics {in}/pointers --store {in} --quarantine",
            "unreadable_pointers",
            1,
        ),
        ("decode --topics {in}/messages --store {in}", "texts", 1),
        ("backfill --topics {in}/lemmas", "scores", 3),
        ("increment --topics {in}/lemmas --state {in}/state", "scores", 3),
        ("merge --topics {in}/lemmas", "lemmas", 2),
        ("build --product dictionary --topics {in}/lemmas", "dictionary", 2),
        ("build --product weights --topics {in}/lemmas", "weights", 3),
        (
            "classify --topics {in}/lemmas --labels {data}/subject_labels.parquet",
            "predictions",
            2,
        ),
        ("follow --view hourly-intake --topics {in}/lemmas", "hourly_intake", 2),
        (
            "alert --topics {in}/lemmas --searches {data}/saved_searches.parquet",
            "alerts",
            2,
        ),
    ],
)
def test_commands_publish_their_tables(
    spark, tmp_path, data_dir, command, table, row_count
):
    write_files(tmp_path, {"b/cats.txt": b"cats"})
    append_to_topic(
        tmp_path / "pointers",
        add_sequence_numbers(("a", "s3://b/cats.txt"), ("b", None)),
        schemas.POINTER,
    )
    append_to_topic(
        tmp_path / "messages",
        add_sequence_numbers(("a", b"\x00" + plain.encode_text_message("cats"))),
        schemas.MESSAGE,
    )
    append_to_topic(
        tmp_path / "lemmas",
        add_sequence_numbers(("a", ["echo"]), ("b", ["echo", "cave"])),
    )
    pq.write_table(
        make_arrow_table([(1, "cats"), (2, None)], schemas.DOCUMENT),
        tmp_path / "documents",
    )
    word_list_args = f"--stop-words {data_dir}/stop_words.parquet --lexicon {data_dir}/lemma_lexicon.parquet"

    run(
        f"{command} --output {tmp_path}/out".format_map(
            {"in": tmp_path, "data": data_dir, "word_lists": word_list_args}
        )
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/batch-00000001/{table}").count()
        == row_count
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command} --help")
    assert exc_info.value.code == 0
    assert f"termtide {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["flow --lexicon only", "score --messages --skip-resends"]
)
def test_rejects_invalid_option_combinations(command):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command} --topics in --output out")
    assert exc_info.value.code == 2
