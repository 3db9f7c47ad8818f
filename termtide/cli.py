"""Command-line interface with one subcommand per job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.jobs import current_lists, index, logs, models
from termtide.jobs.flow import analyse_folder, analyse_table
from termtide.jobs.ingest import IngestConfig, ingest_folder
from termtide.jobs.lemmas import replay_errors
from termtide.jobs.scoring import backfill, rescore_log, score_increment
from termtide.operators.corpus import Corpus
from termtide.operators.english import english_lemmatizer
from termtide.operators.language_models import spacy_model
from termtide.operators.lemmatizer import Lemmatizer, LexiconLemmatizer, ModelLemmatizer
from termtide.operators.payloads import OffloadConfig
from termtide.operators.validation import MAX_CHARS
from termtide.plans.catalog import QUERIES
from termtide.session import session_builder
from termtide.sources.files import TEXT_FILE_GLOB
from termtide.sources.journal import Table, publish
from termtide.sources.stores import FileStore
from termtide.sources.tables import read_topics
from termtide.streaming import kafka, monitors, publisher, scorer, stamped
from termtide.streaming.flow import start_flow
from termtide.streaming.lemmatizer import (
    start_folder_watcher,
    start_lemmatizer,
    start_message_lemmatizer,
)
from termtide.streaming.loader import TextFormat, start_loader
from termtide.streaming.vocabulary import (
    start_frequency_sketch,
    start_live_vocabulary,
    start_recent_scorer,
)

LOG_BUILDERS = {
    "scores": rescore_log,
    "dictionary": index.build_dictionary,
    "current-lists": current_lists.apply_changes,
    "messages": logs.encode_log,
    "archive": logs.archive_log,
}
CORPUS_BUILDERS = {
    "weights": index.rescore_corpus,
    "index": index.build_index,
    "features": models.export_features,
    "clusters": models.cluster_corpus,
    "themes": models.model_themes,
    "embeddings": models.train_embeddings,
}
VIEWS = {
    "document-count": scorer.start_document_counter,
    "top-terms": scorer.start_top_terms,
    "keyed-messages": publisher.start_score_publisher,
    "recent-top-terms": start_recent_scorer,
    "vocabulary": start_live_vocabulary,
    "frequency-sketch": start_frequency_sketch,
    "hourly-intake": monitors.start_intake_monitor,
    "daily-boards": monitors.start_daily_boards,
}

OPTIONS = {
    "folder": {"required": True, "help": "folder of source files"},
    "file-filter": {
        "default": TEXT_FILE_GLOB,
        "help": "shell pattern for the files to take (default: %(default)s)",
    },
    "shorten-to": {
        "type": int,
        "help": "store only this many characters of each new file",
    },
    "store": {
        "default": "s3://",
        "help": "object store: s3:// (default), or a folder with one sub-folder per bucket",
    },
    "bucket": {"required": True, "help": "existing bucket for the documents"},
    "prefix": {"required": True, "help": "folder for the documents within the bucket"},
    "topics": {
        "required": True,
        "nargs": "+",
        "help": "input locations, such as 'out/batch-*/pointers'",
    },
    "table": {"required": True, "help": "Parquet table of doc_id and text"},
    "output": {
        "required": True,
        "help": "folder in which the job publishes its batches",
    },
    "error-output": {"required": True, "help": "folder for the dead letters"},
    "state": {"required": True, "help": "folder for the saved counts"},
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: stop when the input is used up)"
    },
    "quarantine": {
        "action": "store_true",
        "help": "set unreadable pointers aside instead of stopping",
    },
    "form": {
        "choices": get_args(TextFormat),
        "default": "table",
        "help": "form of the texts (default: %(default)s)",
    },
    "messages": {
        "action": "store_true",
        "help": "the input holds raw messages instead of typed records",
    },
    "offload-bucket": {"help": "existing bucket for large output values"},
    "max-bytes": {
        "type": int,
        "default": 0,
        "help": "largest value that isn't offloaded (default: %(default)s)",
    },
    "stop-words": {
        "help": "Parquet table of word; goes with --lexicon (default: built-in English rules)"
    },
    "lexicon": {"help": "Parquet table of word_form and lemma"},
    "spacy-model": {"help": "lemmatize with this spaCy pipeline instead"},
    "max-chars": {
        "type": int,
        "default": MAX_CHARS,
        "help": "longest text to process (default: %(default)s)",
    },
    "skip-resends": {
        "action": "store_true",
        "help": "ignore a typed list that equals its key's previous one",
    },
    "product": {
        "required": True,
        "choices": LOG_BUILDERS | CORPUS_BUILDERS,
        "help": "what to build",
    },
    "labels": {"required": True, "help": "Parquet table of doc_key and subject"},
    "view": {"required": True, "choices": VIEWS, "help": "what to keep up to date"},
    "searches": {"required": True, "help": "Parquet table of search_id and terms"},
    "servers": {"required": True, "help": "Kafka bootstrap servers"},
    "subscribe": {"required": True, "nargs": "+", "help": "Kafka topics to read"},
    "values": {
        "required": True,
        "choices": get_args(kafka.ValueFormat),
        "help": "what the Kafka values hold",
    },
    "score-schema-id": {
        "type": int,
        "help": "the input holds scores; frame them under this Avro schema id",
    },
    "stage": {
        "required": True,
        "help": "location of keyed messages, such as 'out/batch-*/most-important-term'",
    },
    "send-to": {"required": True, "help": "Kafka topic to write"},
    "checkpoint": {"required": True, "help": "folder that remembers what was sent"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
}
_INGEST_OPTIONS = "folder file-filter shorten-to store bucket prefix"
_LEMMATIZER_OPTIONS = "stop-words lexicon spacy-model max-chars"
_OFFLOAD_OPTIONS = "offload-bucket max-bytes"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job to completion, or until it is stopped if it runs continuously."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    provided_options = {name for name, value in vars(args).items() if value}
    if len(provided_options & {"stop_words", "lexicon"}) == 1:
        parser.error("--stop-words and --lexicon go together")
    for option, conflicting_option in (
        ("lexicon", "spacy_model"),
        ("messages", "skip_resends"),
    ):
        if {option, conflicting_option} <= provided_options:
            parser.error(
                f"--{option} can't be combined with --{conflicting_option.replace('_', '-')}"
            )
    query = args.run(session_builder(f"termtide {args.command}").getOrCreate(), args)
    if query is not None:
        query.awaitTermination()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Upload a folder's new files and publish a pointer for every file."""
    ingest_folder(spark, _build_ingest_config(spark, args), args.output)


def _load(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Resolve pointers to the text of the objects they reference."""
    options = {
        "form": args.form,
        "offload": _build_offload_config(spark, args),
        "quarantine": args.quarantine,
        "every": args.every,
    }
    return start_loader(
        spark, args.topics, FileStore(spark, args.store), args.output, **options
    )


def _lemmatize(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Lemmatize texts and write failed records as dead letters."""
    common_args = (
        spark,
        args.topics,
        FileStore(spark, args.store),
        _build_lemmatizer(spark, args),
        args.output,
        args.error_output,
    )
    options = {
        "offload": _build_offload_config(spark, args),
        "max_chars": args.max_chars,
        "every": args.every,
    }
    if args.messages:
        return start_message_lemmatizer(*common_args, **options)
    if options.pop("offload"):
        raise SystemExit("Only lemma messages can be offloaded; add --messages")
    return start_lemmatizer(*common_args, **options)


def _score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish document counts, term frequencies, scores and top terms for lemma lists."""
    if args.messages:
        store = FileStore(spark, args.store)
        return scorer.start_message_scorer(
            spark, args.topics, store, args.output, every=args.every
        )
    return scorer.start_scorer(
        spark,
        args.topics,
        args.output,
        skip_resends=args.skip_resends,
        every=args.every,
    )


def _score_frequencies(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish scores and top terms for term frequencies whose document counts may be stale."""
    return stamped.start_stamped_scorer(
        spark, args.topics, args.output, every=args.every
    )


def _flow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load, lemmatize and score pointers in one job."""
    options = {
        "quarantine": args.quarantine,
        "max_chars": args.max_chars,
        "every": args.every,
    }
    store = FileStore(spark, args.store)
    return start_flow(
        spark,
        args.topics,
        store,
        _build_lemmatizer(spark, args),
        args.output,
        **options,
    )


def _watch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Lemmatize each new file in a landing folder."""
    options = {
        "file_filter": args.file_filter,
        "max_chars": args.max_chars,
        "every": args.every,
    }
    return start_folder_watcher(
        spark, args.folder, _build_lemmatizer(spark, args), args.output, **options
    )


def _analyse_folder(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages on a folder as one batch."""
    analyse_folder(
        spark,
        _build_ingest_config(spark, args),
        _build_lemmatizer(spark, args),
        args.output,
        args.max_chars,
    )


def _analyse_table(spark: SparkSession, args: Namespace) -> None:
    """Compute the top term for each document in a table."""
    documents = spark.read.schema(schemas.DOCUMENT).parquet(args.table)
    analyse_table(
        documents, _build_lemmatizer(spark, args), args.output, args.max_chars
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill historical scores in one batch, so the streaming scorer can resume in the same output."""
    backfill(_read_lemma_log(spark, args), args.output)


def _increment(spark: SparkSession, args: Namespace) -> None:
    """Score the records that have arrived since the last scheduled run."""
    score_increment(_read_lemma_log(spark, args), args.state, args.output)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess the unresolved dead letters of typed text records."""
    store = FileStore(spark, args.store)
    replay_errors(
        spark,
        store,
        _build_lemmatizer(spark, args),
        args.output,
        args.error_output,
        args.max_chars,
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build a table, an index or a model from a lemma log."""
    if args.product in LOG_BUILDERS:
        LOG_BUILDERS[args.product](_read_lemma_log(spark, args), args.output)
    else:
        CORPUS_BUILDERS[args.product](Corpus(_read_lemma_log(spark, args)), args.output)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Train a subject classifier on labelled documents, classify every document and show the held-out accuracy."""
    labels = spark.read.schema(schemas.SUBJECT_LABEL).parquet(args.labels)
    output = models.train_classifier(
        Corpus(_read_lemma_log(spark, args)), labels, args.output
    )
    output.read_latest(models.ACCURACY).orderBy("label").show()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge lemma topics into one log, assigning sequence numbers by send time."""
    logs.merge_logs(spark, args.topics, args.output)


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Decode raw messages into typed tables and quarantine malformed messages."""
    logs.decode_export(
        read_topics(spark, args.topics, schemas.MESSAGE),
        FileStore(spark, args.store),
        args.output,
    )


def _follow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a live view of the lemma stream."""
    return VIEWS[args.view](spark, args.topics, args.output, every=args.every)


def _alert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise an alert when a document first matches a saved search."""
    searches = spark.read.schema(schemas.SAVED_SEARCH).parquet(args.searches)
    return monitors.start_search_alerts(
        spark, args.topics, searches, args.output, every=args.every
    )


def _kafka_import(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append Kafka topics to a stage."""
    records = kafka.subscribe(spark, args.servers, args.subscribe)
    return kafka.start_import(records, args.output, args.values, every=args.every)


def _kafka_export(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Send a stage's messages or scores to a Kafka topic."""
    records = kafka.outgoing_records(spark, args.topics, args.score_schema_id)
    return kafka.start_export(
        records, args.servers, args.send_to, args.checkpoint, every=args.every
    )


def _kafka_publish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Send one output of keyed messages to a Kafka topic, preserving per-key order."""
    kafka_writer = kafka.make_kafka_writer(args.servers, args.send_to)
    return kafka.start_keyed_export(
        spark, args.stage, kafka_writer, args.checkpoint, every=args.every
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder and publish its result."""
    result = QUERIES[args.name](spark, args.data)
    publish(spark, args.output, {Table.like(args.name, result): result})


COMMANDS: dict[str, tuple[Callable, str]] = {
    "ingest": (_ingest, f"{_INGEST_OPTIONS} output"),
    "load": (_load, f"topics store output form {_OFFLOAD_OPTIONS} quarantine every"),
    "lemmatize": (
        _lemmatize,
        f"topics messages store output error-output {_LEMMATIZER_OPTIONS} {_OFFLOAD_OPTIONS} every",
    ),
    "score": (_score, "topics messages store output skip-resends every"),
    "score-frequencies": (_score_frequencies, "topics output every"),
    "flow": (_flow, f"topics store output {_LEMMATIZER_OPTIONS} quarantine every"),
    "watch": (_watch, f"folder file-filter output {_LEMMATIZER_OPTIONS} every"),
    "analyse-folder": (
        _analyse_folder,
        f"{_INGEST_OPTIONS} output {_LEMMATIZER_OPTIONS}",
    ),
    "analyse-table": (_analyse_table, f"table output {_LEMMATIZER_OPTIONS}"),
    "backfill": (_backfill, "topics output"),
    "increment": (_increment, "topics state output"),
    "replay": (_replay, f"store output error-output {_LEMMATIZER_OPTIONS}"),
    "build": (_build, "product topics output"),
    "classify": (_classify, "topics labels output"),
    "merge": (_merge, "topics output"),
    "decode": (_decode, "topics store output"),
    "follow": (_follow, "view topics output every"),
    "alert": (_alert, "topics searches output every"),
    "kafka-import": (_kafka_import, "servers subscribe values output every"),
    "kafka-export": (
        _kafka_export,
        "topics score-schema-id servers send-to checkpoint every",
    ),
    "kafka-publish": (_kafka_publish, "stage servers send-to checkpoint every"),
    "query": (_query, "name data output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="termtide", description="Lemmas, TF-IDF scores and top terms on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _build_ingest_config(spark: SparkSession, args: Namespace) -> IngestConfig:
    store = FileStore(spark, args.store)
    return IngestConfig(
        args.folder, store, args.bucket, args.prefix, args.file_filter, args.shorten_to
    )


def _build_offload_config(spark: SparkSession, args: Namespace) -> OffloadConfig | None:
    return (
        OffloadConfig(FileStore(spark, args.store), args.offload_bucket, args.max_bytes)
        if args.offload_bucket
        else None
    )


def _read_lemma_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_topics(spark, args.topics, schemas.LEMMA_LIST)


def _build_lemmatizer(spark: SparkSession, args: Namespace) -> Lemmatizer:
    if args.spacy_model:
        return ModelLemmatizer(spacy_model(args.spacy_model))
    if args.lexicon:
        stop_words = spark.read.schema(schemas.STOP_WORD).parquet(args.stop_words)
        return LexiconLemmatizer(
            stop_words, spark.read.schema(schemas.LEXICON_ENTRY).parquet(args.lexicon)
        )
    return english_lemmatizer(spark)
