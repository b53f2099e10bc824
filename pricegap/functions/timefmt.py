"""Instants and calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def parse_snapshot_time(text: Column) -> Column:
    """Read ISO-8601 text with its offset (``+02:00``, ``-04:00``, ``Z``) as
    an instant; malformed text gives NULL."""
    return F.try_to_timestamp(text)


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone.

    Computed from microseconds since the epoch so that a driver session set to
    another zone still buckets snapshots by their UTC day."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def snapshot_date(ts: Column) -> Column:
    """Calendar day (UTC) a snapshot belongs to."""
    return utc_date(ts)
