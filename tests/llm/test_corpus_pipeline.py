"""End-to-end tests for the five-stage corpus pipeline, using a corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from termtide.sources.scratch import store
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    mutate_text,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOCUMENTS = {
    doc_id: make_prose(4 + doc_id % 5, doc_id + 1) for doc_id in range(60)
}


@pytest.fixture(scope="module")
def corpus(spark):
    dirty_docs = {
        100: None,
        101: "Too short.",
        102: f"Home | News\n{make_prose(3, 102)}",
        103: " ".join(
            f"{word} {word} {word} {word} {word}." for word in words(12, 103)
        ).upper(),
        104: CLEAN_DOCUMENTS[1],
        105: f"{make_prose(3, 105)}\n{mutate_text(CLEAN_DOCUMENTS[2].splitlines()[0], 1, 0)}",
        106: CLEAN_DOCUMENTS[3].replace("\n", " "),
    }
    return make_df(
        spark,
        [
            (doc_id, text, None, "web", None)
            for doc_id, text in (CLEAN_DOCUMENTS | dirty_docs).items()
        ],
        DOCUMENT_SCHEMA,
    )


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs = with_conflicting_columns(corpus)
    expected_dtypes = docs.dtypes
    remaining_ids = set(CLEAN_DOCUMENTS) | set(range(100, 107))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {103}, {104}, {106}]
    ):
        docs, remaining_ids = store(stage(spark, docs, "")), remaining_ids - removed_ids
        assert docs.dtypes == expected_dtypes
        assert sorted(doc_id for (doc_id,) in collect_rows(docs, "doc_id")) == sorted(
            remaining_ids
        )
    expected = CLEAN_DOCUMENTS | {102: make_prose(3, 102), 105: make_prose(3, 105)}
    assert sorted(collect_rows(docs, "doc_id", "text", "n_chars")) == [
        (i, text, len(text)) for i, text in expected.items()
    ]
    assert_conflicting_columns_preserved(docs)


def test_run_packs_remaining_documents(spark, corpus, tmp_path, plain_ids):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    texts = CLEAN_DOCUMENTS | {102: make_prose(3, 102), 105: make_prose(3, 105)}
    packed = collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length")
    assert sorted(packed) == [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text in texts.items()
    ]


def test_run_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
