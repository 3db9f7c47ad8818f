"""Object store payloads: load pointers, offload large values and resolve offloaded values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2, when

from termtide.functions import wire
from termtide.functions.text import decode_utf8
from termtide.functions.uris import uri_prefix
from termtide.sources.stores import FileStore, ObjectStore


@dataclass(frozen=True)
class OffloadConfig:
    """Settings for offloading values larger than ``max_bytes``, so that records fit the log's size limit."""

    store: FileStore
    bucket: str
    max_bytes: int

    def store_large(self, df: DataFrame, value: Column, folder: Column) -> Column:
        """Eagerly write oversized values to the store and return a URI column that is null for inline values.

        Objects are content-addressed, so different values never collide and retries and reruns
        are idempotent.
        """
        self.store.require_bucket(self.bucket)
        is_large = length(value) > self.max_bytes
        uri = concat(
            lit(uri_prefix(self.bucket)), folder, lit("/values/"), sha2(value, 256)
        )
        self.store.put(df.filter(is_large), uri, value)
        return when(is_large, uri)


def load_pointers(pointers: DataFrame, store: ObjectStore) -> DataFrame:
    """Add ``content`` with the full text of the object at ``uri``, or null if the pointer is unreadable."""
    return (
        store.fetch(pointers, "uri")
        .withColumn("content", decode_utf8(col("body")))
        .drop("body")
    )


def offload_texts(records: DataFrame, offload: OffloadConfig) -> DataFrame:
    """Offload oversized ``content`` under its topic's prefix, set ``payload_uri`` and flag the row as ``moved``."""
    uri = offload.store_large(records, col("content").cast("binary"), col("topic"))
    return records.withColumns(
        {
            "moved": uri.isNotNull(),
            "content": when(uri.isNull(), col("content")),
            "payload_uri": coalesce(uri, "payload_uri"),
        }
    )


def resolve_texts(records: DataFrame, store: ObjectStore) -> DataFrame:
    """Fill a null ``content`` from ``payload_uri``. ``origin`` is ``inline``, ``stored``, ``missing`` or ``none``."""
    origin = (
        when(col("content").isNotNull(), "inline")
        .when(col("body").isNotNull(), "stored")
        .when(col("payload_uri").isNotNull(), "missing")
        .otherwise("none")
    )
    content = coalesce("content", decode_utf8(col("body")))
    return (
        store.fetch(records, "payload_uri")
        .withColumns({"origin": origin, "content": content})
        .drop("body")
    )


def encode_payloads(
    df: DataFrame, stage: str, offload: OffloadConfig | None = None
) -> DataFrame:
    """Replace the binary ``value`` with a ``payload`` that holds it inline, or references it if it is offloaded."""
    payload = wire.inline_payload(col("value"))
    if offload is not None:
        payload = coalesce(
            wire.offloaded_payload(offload.store_large(df, col("value"), lit(stage))),
            payload,
        )
    return df.withColumn("payload", payload).drop("value")


def decode_payloads(messages: DataFrame, store: ObjectStore) -> DataFrame:
    """Add ``offloaded``, ``status``, ``content`` and ``lemmas`` to raw messages. Invalid messages never raise.

    ``status`` is ``text`` or ``lemmas`` for a fully decoded value, ``null`` for a null payload,
    ``missing`` if the offloaded object is not found, and ``malformed`` otherwise.
    """
    payload = col("payload")
    fetched = store.fetch(
        messages.withColumn("payload_uri", wire.offloaded_uri(payload)), "payload_uri"
    )
    decoded = fetched.withColumn(
        "value", wire.unframe(coalesce("body", wire.inline_value(payload)))
    )
    status = (
        when(payload.isNull(), "null")
        .when(col("value.content").isNotNull(), "text")
        .when(col("value.lemmas").isNotNull(), "lemmas")
        .when(wire.is_offloaded(payload) & col("body").isNull(), "missing")
        .otherwise("malformed")
    )
    offloaded = wire.is_offloaded(payload).alias("offloaded")
    return decoded.select(
        *messages.columns, "payload_uri", offloaded, status.alias("status"), "value.*"
    )
