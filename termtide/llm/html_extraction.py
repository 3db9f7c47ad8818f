"""Extract the main text of web pages using tag path text and punctuation ratios (based on Wu et al., 2013).

The paragraphs of an article share a tag path that contains long, punctuated text, while the paths of
menus and notices contain short labels or links. Each page's text nodes are processed in four steps:

1. Aggregate text length and punctuation count by path, both in total and per node.
2. Smooth by pooling the totals of all paths in a region, such as its paragraphs, lists and headings.
3. Combine the features into one score, boosted by content cues in the markup.
4. Apply a threshold relative to the page's top score. Each passing path selects the nodes in its region.

Python is only used to parse the markup into nodes. All four steps are array expressions within the page's
row, so there is no shuffle and no skew, even if one site accounts for a third of all pages.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    make_valid_utf8,
    regexp_count,
    size,
    sort_array,
    sqrt,
    startswith,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from termtide.functions.terms import bind_once
from termtide.llm.columns import null_to_empty, array_sum, with_struct_fields
from termtide.llm.html_nodes import NODE_SCHEMA, extract_text_nodes

THRESHOLD = 0.5
CUE_WEIGHT = 8.0
MAX_LINK_DENSITY = 0.6

_PUNCTUATION = r"[.,;:!?…。，、；：！？]"
_PAGES_PER_BATCH = 200


def extract_main_text(
    pages: DataFrame, *, threshold: float = THRESHOLD, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length, ``n_chars``.

    The text consists of the selected blocks in document order, with character references decoded and whitespace
    collapsed to single spaces. A path passes if it scores at least ``threshold`` times the page's top score, so
    ties all pass. Null and boilerplate-only pages yield an empty string. Malformed markup is parsed on a
    best-effort basis, and long or deeply nested pages are not truncated. Rows are processed independently, so
    streaming DataFrames are supported.
    """

    def build_result(text: Column) -> Column:
        return struct(
            text.alias("text"), F.length(text).cast("bigint").alias("n_chars")
        )

    def build_main_text(nodes: Column) -> Column:
        indexed_nodes = transform(
            nodes, lambda node, index: node.withField("number", index)
        )
        content_indices = bind_once(
            _score_paths(indexed_nodes),
            lambda paths: _select_content_nodes(paths, threshold),
        )
        return array_join(
            transform(
                _with_headline(content_indices, nodes),
                lambda index: nodes[index]["text"],
            ),
            " ",
        )

    nodes = F.filter(parse_text_nodes(html), lambda node: ~node["is_furniture"])
    return with_struct_fields(
        pages, bind_once(bind_once(nodes, build_main_text), build_result)
    )


def parse_text_nodes(html: Column | str) -> Column:
    """Parse HTML into an array of text nodes; see ``html_nodes.extract_text_nodes``."""
    return_type = ArrayType(StructType.fromDDL(NODE_SCHEMA))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for start in range(0, len(pages), _PAGES_PER_BATCH):
                yield pa.array(
                    [
                        extract_text_nodes(page.as_py())
                        for page in pages.slice(start, _PAGES_PER_BATCH)
                    ],
                    arrow_type,
                )

    return parse_batches(make_valid_utf8(null_to_empty(html)))


def _score_paths(nodes: Column) -> Column:
    """Return each path's ``region``, node indices (``numbers``) and ``score``, excluding link-heavy paths."""

    def compute_node_features(node: Column) -> Column:
        length = F.length(node["text"])
        return struct(
            concat(node["region"], lit(" "), node["path"]).alias("key"),
            *(node[name].alias(name) for name in ("number", "region", "path", "cues")),
            length.alias("length"),
            when(node["is_heading"], 0)
            .otherwise(node["link_length"])
            .alias("link_length"),
            regexp_count(node["text"], lit(_PUNCTUATION)).alias("marks"),
        )

    def aggregate_path(path_nodes: Column) -> Column:
        return struct(
            path_nodes[0]["region"].alias("key"),
            path_nodes[0]["path"].alias("path"),
            path_nodes["number"].alias("numbers"),
            array_max(path_nodes["cues"]).alias("cues"),
            *(
                array_sum(path_nodes[name]).alias(name)
                for name in ("length", "link_length", "marks")
            ),
        )

    def score_region_paths(region: Column) -> Column:
        length = array_sum(region["length"]) - array_sum(region["link_length"])
        region_score = sqrt(length * (array_sum(region["marks"]) + 1))
        return bind_once(
            region_score,
            lambda score: transform(region, lambda path: _combined_score(path, score)),
        )

    paths = _group_array_by_key(transform(nodes, compute_node_features), aggregate_path)
    text_paths = F.filter(
        paths, lambda path: path["link_length"] <= MAX_LINK_DENSITY * path["length"]
    )
    return flatten(_group_array_by_key(text_paths, score_region_paths))


def _combined_score(path: Column, region_score: Column) -> Column:
    """Score a path as the geometric mean of its region's score and its own ratios, weighted toward the region."""
    text_ratio = (path["length"] - path["link_length"]) / size(path["numbers"])
    punctuation_ratio = (path["marks"] + 1) / size(path["numbers"])
    score = (
        F.pow(region_score, 3 / 4)
        * F.pow(text_ratio * punctuation_ratio, 1 / 8)
        * F.pow(CUE_WEIGHT, path["cues"])
    )
    return struct(
        path["path"].alias("path"),
        path["key"].alias("region"),
        path["numbers"].alias("numbers"),
        score.alias("score"),
    )


def _select_content_nodes(paths: Column, threshold: float) -> Column:
    """Return the sorted indices of the nodes within the region of any path that meets the threshold."""
    max_score = array_max(paths["score"])
    top_paths = bind_once(
        threshold * max_score,
        lambda cutoff: F.filter(paths, lambda path: path["score"] >= cutoff),
    )

    def filter_by_regions(regions: Column) -> Column:
        return F.filter(
            paths,
            lambda path: exists(
                regions, lambda region: startswith(path["path"], region)
            ),
        )

    return sort_array(
        flatten(
            bind_once(array_distinct(top_paths["region"]), filter_by_regions)["numbers"]
        )
    )


def _with_headline(indices: Column, nodes: Column) -> Column:
    """Include the heading directly before the content, since it is often outside the paragraphs' container."""

    def prepend_heading(indices: Column) -> Column:
        prev_index = get(indices, 0) - 1
        return when(
            get(nodes, prev_index)["is_heading"], concat(array(prev_index), indices)
        ).otherwise(indices)

    return bind_once(indices, prepend_heading)


def _group_array_by_key(
    entries: Column, agg_func: Callable[[Column], Column]
) -> Column:
    """Group an array of structs by their first field, ``key``, and apply ``agg_func`` to each group."""

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["key"].eqNullSafe(get(sorted_entries, index - 1)["key"]), index
            )

        def aggregate_groups(starts: Column) -> Column:
            def aggregate_group(start: Column, index: Column) -> Column:
                stop = coalesce(get(starts, index + 1), size(sorted_entries))
                return bind_once(
                    F.slice(sorted_entries, start + 1, stop - start), agg_func
                )

            return transform(starts, aggregate_group)

        return bind_once(
            array_compact(transform(sorted_entries, mark_group_start)), aggregate_groups
        )

    return bind_once(sort_array(entries), aggregate_sorted)
