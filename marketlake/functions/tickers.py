"""Ticker and period normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import PERIODS, TICKER_MAX_LEN


def normalize_ticker(raw: Column) -> Column:
    """Upper-case a requested ticker; spaces are kept, so ' ABC' stays distinct."""
    return F.upper(raw)


def default_company_name(ticker: Column) -> Column:
    """Name given to a stock created from data alone: '<TICKER> Inc'."""
    return F.concat(ticker, F.lit(" Inc"))


def ticker_fits(ticker: Column) -> Column:
    """True when the ticker fits the stored ticker column (characters, not bytes)."""
    return F.length(ticker) <= TICKER_MAX_LEN


def normalize_period(raw: Column) -> Column:
    """First character upper-cased, the rest lower-cased; no trimming."""
    return F.concat(F.upper(F.substring(raw, 1, 1)), F.lower(F.substring(raw, 2, 1 << 30)))


def normalize_period_text(raw: str) -> str:
    """The same rule for a parameter given as Python text."""
    return raw[:1].upper() + raw[1:].lower()


def accepted_period(raw: str) -> str | None:
    """The normalised period when it is one of the stored period types, else None."""
    period = normalize_period_text(raw)
    return period if period in PERIODS else None
