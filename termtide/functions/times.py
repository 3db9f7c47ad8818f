"""Convert between UTC ``timestamp_ntz`` values and epoch time. A plain cast would depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(24, 6)") * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + lit(timedelta(microseconds=1)) * micros


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
