"""Calendar rules for sync staleness, with the clock passed in once per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NOW = dt.datetime(2024, 7, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def as_utc(now: dt.datetime | None) -> dt.datetime:
    """The run's clock as an aware UTC instant (naive values are taken as UTC)."""
    if now is None:
        return DEFAULT_NOW
    if now.tzinfo is None:
        return now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def now_literal(now: dt.datetime | None) -> Column:
    """The run's clock as a timestamp literal."""
    return F.lit(as_utc(now)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(ts)


def synced_before_today(last_sync: Column, now: dt.datetime | None) -> Column:
    """True when never synced or last synced on an earlier UTC calendar day.

    Calendar days, not 24-hour spans: 23:59:59.999999 yesterday is stale,
    00:00:00 today is not.
    """
    today = F.lit(as_utc(now).date())
    return last_sync.isNull() | (utc_date(last_sync) < today)
