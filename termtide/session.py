"""Recommended Spark session settings for these jobs. They do not affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Concurrent writers avoid a sort when rows are routed to a few tables in one pass.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied. The cluster configures the master, memory and checkpoint folder."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)
