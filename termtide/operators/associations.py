"""Term associations: adjacent bigrams and keyword co-occurrence within documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
)

from termtide.operators.corpus import Corpus
from termtide.operators.graphs import connected_components
from termtide.operators.joins import lookup_join
from termtide.sources.scratch import materialize, store


def frequent_pairs(corpus: Corpus, min_count: int) -> DataFrame:
    """Return lemma bigrams that occur at least ``min_count`` times, with their pointwise mutual information."""
    bigrams = corpus.adjacent_pairs().toDF("seq", "first_term", "second_term")
    pair_counts = materialize(
        bigrams.groupBy("first_term", "second_term").agg(
            count("*").alias("pair_count"), count_distinct("seq").alias("documents")
        )
    )
    frequent = pair_counts.filter(col("pair_count") >= min_count)
    for term_col in ("first_term", "second_term"):
        totals = materialize(
            pair_counts.groupBy(term_col).agg(
                F.sum("pair_count").cast("double").alias(f"{term_col}_pairs")
            )
        )
        frequent = lookup_join(
            frequent, totals, term_col, salt_by=struct("first_term", "second_term")
        )
    total_pairs = pair_counts.agg(F.sum("pair_count").cast("double")).scalar()
    pmi = log(
        col("pair_count")
        * total_pairs
        / (col("first_term_pairs") * col("second_term_pairs"))
    )
    return frequent.select(
        "first_term", "second_term", "pair_count", "documents", pmi.alias("pmi")
    )


def find_keyword_cooccurrences(corpus: Corpus, min_shared: int) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_shared`` documents, with their Jaccard ``overlap``."""
    keywords = materialize(_build_keyword_lists(corpus, min_df=min_shared))
    keyword_counts = materialize(
        keywords.select(explode("keywords").alias("term")).groupBy("term").count()
    )
    pair_counts = (
        _explode_keyword_pairs(keywords).groupBy("pair").agg(count("*").alias("shared"))
    )
    frequent = pair_counts.filter(col("shared") >= min_shared).select(
        "pair", "pair.*", "shared"
    )
    for term_col in ("term_a", "term_b"):
        frequent = lookup_join(
            frequent,
            keyword_counts.toDF(term_col, f"{term_col}_documents"),
            term_col,
            salt_by="pair",
        )
    union_size = col("term_a_documents") + col("term_b_documents") - col("shared")
    return frequent.select(
        "term_a", "term_b", "shared", (col("shared") / union_size).alias("overlap")
    )


def cluster_documents_by_keywords(corpus: Corpus) -> DataFrame:
    """Cluster documents connected by two shared keywords and return each one's ``group_key`` and ``group_size``.

    Documents with the same keyword pair are all linked to the first of them. This gives the same
    connected components as linking all pairs of documents, with only one edge per document and keyword pair.
    """
    term_ids = transform("keywords", lambda term: corpus.term_id(term)).alias(
        "keywords"
    )
    doc_keyword_pairs = _explode_keyword_pairs(
        store(_build_keyword_lists(corpus, min_df=2).select("seq", term_ids))
    )
    pair_stats = doc_keyword_pairs.groupBy("pair").agg(
        F.min("seq").alias("hub"), count("*").alias("count")
    )
    with corpus.short_scans():
        hubs = store(pair_stats.filter(col("count") > 1))
    edges = lookup_join(
        doc_keyword_pairs, hubs.drop("count"), "pair", salt_by="seq", row_counts=hubs
    )
    components = connected_components(edges.select("seq", "hub")).toDF(
        "seq", "component"
    )

    doc_keys = corpus.documents.select("seq", "doc_key")
    doc_components = materialize(doc_keys.join(components.hint("merge"), "seq", "left"))
    connected = doc_components.filter(col("component").isNotNull())
    isolated = doc_components.filter(col("component").isNull())
    clusters = connected.groupBy("component").agg(
        F.min("doc_key").alias("group_key"), count("*").alias("group_size")
    )
    clustered = lookup_join(
        connected, materialize(clusters), "component", salt_by="seq"
    )
    singletons = isolated.select(
        "doc_key", col("doc_key").alias("group_key"), lit(1).alias("group_size")
    )
    return clustered.select(singletons.columns).unionByName(singletons)


def _build_keyword_lists(corpus: Corpus, min_df: int) -> DataFrame:
    """Return each document's sorted keywords, keeping those with a document frequency of at least ``min_df``."""
    frequent_keywords = corpus.keywords().filter(col("df") >= min_df)
    return frequent_keywords.groupBy("seq").agg(
        sort_array(collect_list("term")).alias("keywords")
    )


def _explode_keyword_pairs(keyword_lists: DataFrame) -> DataFrame:
    """Return one row per document and keyword ``pair``. Lists are short: five keywords give at most ten pairs."""
    keywords = col("keywords")
    pairs = transform(
        keywords,
        lambda first, i: transform(
            F.slice(keywords, i + 2, size(keywords)),
            lambda second: struct(first.alias("term_a"), second.alias("term_b")),
        ),
    )
    return keyword_lists.select("seq", explode(flatten(pairs)).alias("pair"))
