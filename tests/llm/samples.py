"""Synthetic test data and brute-force reference implementations of shared operator logic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "line",
    "word",
    "size",
    "node",
    "number",
    "part",
    "best",
    "_salt",
    "odd.name",
)

_SYLLABLES = (
    "ba be bo da di fu ga ka ki lo lu ma mi ne no pa ra ri sa so ta tu ve wa zo".split()
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_sentence(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed)).capitalize() + "."


def make_prose(line_count: int, seed: int) -> str:
    seeds = range(100_000 * seed, 100_000 * seed + 2 * line_count, 2)
    return "\n".join(
        f"{make_sentence(14, line_seed)} {make_sentence(9, line_seed + 1)}"
        for line_seed in seeds
    )


def mutate_text(text: str, mutation_count: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), mutation_count):
        tokens[index] = rng.choice(_SYLLABLES) + "x"
    return " ".join(tokens)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert [set(table[name].to_pylist()) for name in CONFLICTING_COLUMNS] == [
        {name} for name in CONFLICTING_COLUMNS
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
