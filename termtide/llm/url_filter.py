"""URL allowlists and blocklists, matched using a broadcast trie.

A rule consists of a host and a path prefix. It matches URLs on that host or any subdomain whose path starts
with the prefix. The trie is keyed by host labels from right to left and then by path segments, so lookup
cost depends on the length of the URL rather than the number of rules. Input rows are never shuffled.
"""

import math
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    xxhash64,
)

from termtide.llm.columns import null_to_empty, unpack_row
from termtide.partitioning import measure_table_size
from termtide.sources.scratch import store

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Target size of the rules in one trie, measured as table data. The nested dictionaries are about ten times larger.
TRIE_BYTES = 16 * 1024 * 1024

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"

# Sentinel keys for a node's path subtrie and terminal rules. They can't collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1


def build_rule_table(
    spark: SparkSession, *, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame of rules from entries like ``example.org`` or ``example.org/docs/``."""
    entries = [(ALLOW, entry) for entry in allow] + [(BLOCK, entry) for entry in block]
    parts = [(verdict, *entry.partition("/")) for verdict, entry in entries]
    rules = [
        {"verdict": verdict, "host": host, "path": slash + rest}
        for verdict, host, slash, rest in parts
    ]
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema), RULE_SCHEMA)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    url: str = "url",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (if any) and ``verdict`` to every row.

    The longest rule takes precedence; ties go to the longer host, then to block rules. The host runs from the first
    ``://`` to the path, with ASCII letters lowercased; ``bare_hosts`` also strips userinfo, port and a trailing dot.
    A null URL, or one without ``://``, gets an empty host and path and the default verdict. Rows are evaluated
    independently. Rules without a host or a known verdict are ignored, and a null rule path matches every path.

    Rule sets too large for one trie are sharded across several, each requiring one pass over the rows.
    """
    host = _lower_ascii(
        regexp_extract(make_valid_utf8(null_to_empty(url)), _HOST_AND_PATH, 1)
    )
    if bare_hosts:
        host = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    path = regexp_extract(make_valid_utf8(null_to_empty(url)), _HOST_AND_PATH, 2)
    df = pages.select(struct("*").alias("row"), host.alias("host"), path.alias("path"))
    df = df.withColumn("best", lit(None).cast(f"struct<{_MATCH_SCHEMA}>"))

    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    valid_rules = valid_rules.select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    )
    valid_rules = valid_rules.distinct()
    num_shards = math.ceil(measure_table_size(valid_rules).bytes / TRIE_BYTES)
    for shard_id in range(num_shards):
        shard_rules = valid_rules.filter(
            pmod(xxhash64("host", "path"), lit(num_shards)) == shard_id
        )
        df = (store(df) if shard_id else df).withColumn(
            "best", greatest("best", _best_match(shard_rules))
        )
    verdict = coalesce("best.verdict", lit(default))
    return unpack_row(
        df, host=col("host"), path=col("path"), rule=col("best.rule"), verdict=verdict
    )


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie of nested dictionaries from ``(verdict, host, path)`` rules.

    The last path segment is matched as a prefix, so it is indexed by length rather than stored as an edge.
    """
    root: dict = {}
    for verdict, host, path in rules:
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        match = (len(host) + len(path), len(host), verdict, host + path)
        node[prefix] = max(match, node.get(prefix, match))
    return root


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield the matching rules as tuples that sort by precedence."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, prefixes in node.get(_ENDINGS, {}).items():
                if match := prefixes.get(segment[:length]):
                    yield match
            node = node.get(segment)


def _best_match(rules: DataFrame) -> Column:
    trie = rules.sparkSession.sparkContext.broadcast(build_trie(rules.collect()))
    fields = [
        ("length", pa.int32()),
        ("host_length", pa.int32()),
        ("verdict", pa.string()),
        ("rule", pa.string()),
    ]

    @arrow_udf(_MATCH_SCHEMA)
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        root = trie.value
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(find_matching_rules(root, *url), default=None) for url in urls],
            pa.struct(fields),
        )

    return match_urls("host", "path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
