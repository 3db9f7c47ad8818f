"""Predefined queries that apply each operator to a full table in a data directory.

Queries return a digest in place of large outputs such as token ids. The tokenizer file is loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from termtide.llm.bpe import decode_ids, encode_texts
from termtide.llm.chat import format_chats
from termtide.llm.html_extraction import extract_main_text
from termtide.llm.jaccard_join import WordShingleConfig, find_similarity_components
from termtide.llm.line_dedup import dedup_lines
from termtide.llm.packing import split_into_pieces, pack_pieces
from termtide.llm.quality_classifier import fit_quality_model, score_quality
from termtide.llm.quality_rules import evaluate_documents
from termtide.llm.tokenizer import WordTokenizer
from termtide.llm.top_k import quantize, top_k_search
from termtide.llm.url_filter import evaluate_urls, build_rule_table
from termtide.partitioning import repartition_if_small

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its connected component at Jaccard similarity >= 0.85."""
    return find_similarity_components(
        _read_table(spark, data_dir, "documents"),
        WordShingleConfig(threshold=0.85, width=4),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on weakly labelled documents and return the same documents' scores and verdicts."""
    documents = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        repartition_if_small(documents), fit_quality_model(documents)
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching allow or block rule, and verdict."""
    rules = build_rule_table(spark, allow=ALLOWED_URLS, block=BLOCKED_URLS)
    return evaluate_urls(
        _read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    return packing_manifest(_read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the ``packed_pieces`` output for any DataFrame of documents."""
    tokenizer = load_default_tokenizer(documents.sparkSession, tokenizer_dir)
    pieces = split_into_pieces(
        documents, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, packed=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer(spark, tokenizer_dir)
    encoded = encode_texts(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer,
        packed=True,
    )
    digests = {
        "n_tokens": (length("ids") / 4).cast("bigint"),
        "ids_sha256": sha2("ids", 256),
    }
    decoded = decode_ids(encoded.withColumns(digests), tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans, dropping any that are a prefix of another."""
    return format_chats(_read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    return extract_main_text(
        repartition_if_small(
            _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
        )
    ).drop("html")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
        vectors,
        NUM_NEIGHBOURS,
        exclude_own_id=True,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, verdict, removed lines and cleaned text."""
    return evaluate_documents(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> WordTokenizer:
    return WordTokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
