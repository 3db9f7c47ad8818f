"""Fixtures for the training-data operators."""

import os
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

from termtide.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Yield a function that runs a DuckDB statement against the corpus tables and returns its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings", "conversations"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("Set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that converts a full text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
