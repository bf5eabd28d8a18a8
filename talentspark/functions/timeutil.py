"""UTC-aligned time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))



def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
