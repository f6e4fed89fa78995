"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def plus_milliseconds(timestamp: Column, milliseconds: Column) -> Column:
    return F.timestamp_add("MILLISECOND", milliseconds, timestamp)


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in milliseconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(19, 6)") * 1000
