"""Strict coercion of vendor text to typed values, as column expressions.

Spark's casts are more lenient than the vendor's number and date formats: ``cast`` trims
spaces and accepts exponents, ``to_date`` accepts unpadded months. Each rule
here checks the exact text shape with a regular expression first and only then
casts with ``try_cast``/``try_to_date``, so bad text becomes NULL, never an
error, and everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import PRICE_TYPE

# Text shapes accepted by the coercions below.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(\.0*)?\z"

# Working precision for validation before the stored rounding to 4 decimals.
EXACT_DECIMAL = "decimal(38,18)"
LARGEST_DECIMAL = "9" * 20


def parse_iso_date(raw: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else NULL."""
    return F.when(raw.rlike(ISO_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def parse_exact_decimal(raw: Column) -> Column:
    """A plain decimal number (sign, digits, optional fraction) at full precision.

    A number with more than 20 digits before the point becomes the largest one of its sign.
    """
    largest = F.when(raw.startswith("-"), F.lit(f"-{LARGEST_DECIMAL}")).otherwise(F.lit(LARGEST_DECIMAL))
    value = F.coalesce(raw.try_cast(EXACT_DECIMAL), largest.cast(EXACT_DECIMAL))
    return F.when(raw.rlike(PLAIN_DECIMAL_PATTERN), value)


def round_price(exact: Column) -> Column:
    """Round half up to 4 decimals; NULL when the value does not fit decimal(12,4)."""
    return exact.try_cast(PRICE_TYPE)


def parse_whole_number(raw: Column) -> Column:
    """Digits with an optional sign and an optional point followed only by zeros,
    fitting 64 bits ('12.0' is 12; '12.5', '1_000' and 2**63 are NULL)."""
    digits = F.regexp_replace(raw, r"\.0*\z", "")
    return F.when(raw.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))
