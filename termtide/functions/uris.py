"""Helpers for ``s3://<bucket>/<key>`` object URIs. URIs are used verbatim: never escaped, trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, substr

SCHEME = "s3://"
_BUCKET_AND_KEY = rf"(?s)\A{SCHEME}([^/]+)/(.+)\z"


def uri_prefix(bucket: str, folder: str = "") -> str:
    """Return the URI prefix shared by all objects in a bucket, or in one of its folders."""
    return f"{SCHEME}{bucket}/{folder}".rstrip("/") + "/"


def strip_prefix(uri: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` from a URI that is assumed to start with it."""
    return substr(uri, lit(len(prefix) + 1))


def extract_bucket(uri: Column | str) -> Column:
    """Return the bucket, or null if the URI is malformed."""
    return nullif(regexp_extract(uri, _BUCKET_AND_KEY, 1), lit(""))


def extract_key(uri: Column | str) -> Column:
    """Return the object key, or null if the URI is malformed."""
    return nullif(regexp_extract(uri, _BUCKET_AND_KEY, 2), lit(""))
