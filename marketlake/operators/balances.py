"""Balance-sheet payloads: flatten, scrub, type and validate.

A SUCCESS balance response holds two arrays of reports. Each array is parsed
as ``array<string>`` (one element's JSON text per item), so a missing, null or
non-array member yields no rows without touching the other. The arrays are
tagged with their period, concatenated (annual first, so positions continue
over the quarterly ones) and exploded; each report is then parsed into a
struct of strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import PARSE_WHOLE
from marketlake.functions.parsing import parse_iso_date, parse_whole_number
from marketlake.schemas import (
    BALANCE_ENDPOINT,
    CURRENCY_MAX_LEN,
    MEASURE_KEYS,
    MEASURES,
    REPORT_ARRAYS,
)

REPORT_KEYS = [("fiscalDateEnding", "fiscal_date_ending"), ("reportedCurrency", "reported_currency")] + MEASURE_KEYS
RAW_COLUMNS = ["raw_" + column for _, column in REPORT_KEYS]
RAW_MEASURES = ["raw_" + m for m in MEASURES]
ARRAYS_SCHEMA = "struct<" + ", ".join(f"`{key}`: array<string>" for key, _ in REPORT_ARRAYS) + ">"
REPORT_SCHEMA = "struct<" + ", ".join(f"`{key}`: string" for key, _ in REPORT_KEYS) + ">"
NONE_TEXT = "None"

REJECT_REASONS = ["bad_type", "negative_total", "unbalanced", "out_of_range"]


def _tag_with(period: str):
    """An element function pairing each report's text with its period."""
    return lambda report: F.struct(F.lit(period).alias("period_type"), report.alias("report"))


def report_rows(bronze: DataFrame) -> DataFrame:
    """Every report of the SUCCESS balance responses in ``bronze``.

    Columns: response_id, ticker, extracted_at, period_type, position, report
    (the element's JSON text) and the raw_ fields, NULL when absent or null.
    """
    arrays = F.from_json(F.col("response_json"), ARRAYS_SCHEMA, PARSE_WHOLE)
    empty = F.array().cast("array<string>")
    tagged = F.concat(
        *[F.transform(F.coalesce(arrays[key], empty), _tag_with(period)) for key, period in REPORT_ARRAYS]
    )
    exploded = bronze.where(
        (F.col("api_called") == BALANCE_ENDPOINT) & (F.col("status") == "SUCCESS")
    ).select(
        "response_id",
        "ticker",
        "extracted_at",
        F.posexplode(tagged).alias("position", "item"),
    ).select(
        "response_id",
        "ticker",
        "extracted_at",
        "item.period_type",
        F.col("position").cast("int").alias("position"),
        "item.report",
    )
    fields = F.from_json(F.col("report"), REPORT_SCHEMA, PARSE_WHOLE)
    return exploded.select(
        "*", *[fields[key].alias(raw) for (key, _), raw in zip(REPORT_KEYS, RAW_COLUMNS)]
    )


def flatten_balance_sheets(bronze: DataFrame) -> DataFrame:
    """One raw row per annual or quarterly report, vendor text kept unchanged."""
    return report_rows(bronze).select("response_id", "ticker", "period_type", "position", *RAW_COLUMNS)


def scrub_none(raw: Column) -> Column:
    """The vendor's exact, case-sensitive 'None' becomes NULL; all else unchanged."""
    return F.nullif(raw, F.lit(NONE_TEXT))


def scrubbed_report_rows(bronze: DataFrame) -> DataFrame:
    """report_rows with every raw_ field scrubbed of 'None'."""
    rows = report_rows(bronze)
    return rows.select(
        *[c for c in rows.columns if c not in RAW_COLUMNS],
        *[scrub_none(F.col(raw)).alias(raw) for raw in RAW_COLUMNS],
    )


def scrub_none_strings(bronze: DataFrame) -> DataFrame:
    """flatten_balance_sheets with literal 'None' text replaced by NULL."""
    return scrubbed_report_rows(bronze).select("response_id", "ticker", "period_type", "position", *RAW_COLUMNS)


def typed_report_rows(bronze: DataFrame) -> DataFrame:
    """Scrubbed reports with a date, a currency, 22 optional measures and type_ok.

    A measure that was given (non-NULL after scrubbing) but does not parse
    rejects the report; a missing measure is fine.
    """
    rows = scrubbed_report_rows(bronze)
    typed = rows.select(
        "response_id",
        "ticker",
        "extracted_at",
        "period_type",
        "position",
        "report",
        "raw_fiscal_date_ending",
        parse_iso_date(F.col("raw_fiscal_date_ending")).alias("fiscal_date_ending"),
        F.col("raw_reported_currency").alias("reported_currency"),
        *[parse_whole_number(F.col(raw)).alias(m) for raw, m in zip(RAW_MEASURES, MEASURES)],
        *RAW_MEASURES,
    )
    type_ok = F.col("fiscal_date_ending").isNotNull() & F.col("reported_currency").isNotNull()
    for raw, m in zip(RAW_MEASURES, MEASURES):
        type_ok = type_ok & (F.col(raw).isNull() | F.col(m).isNotNull())
    return typed.withColumn("type_ok", type_ok).drop(*RAW_MEASURES)


def type_balance_sheets(bronze: DataFrame) -> DataFrame:
    """Typed reports: response_id, ticker, period_type, position, date, currency, 22 measures, type_ok."""
    return typed_report_rows(bronze).select(
        "response_id", "ticker", "period_type", "position",
        "fiscal_date_ending", "reported_currency", *MEASURES, "type_ok",
    )


def balance_reject_reason() -> Column:
    """The first failing accounting rule of a typed report, NULL when valid.

    The equation applies only when assets, liabilities and equity are all
    non-NULL and non-zero, and is computed in decimal(20,0) so it never
    overflows. There is no tolerance; negative equity is allowed.
    """
    assets, liabilities, equity = (
        F.col("total_assets"), F.col("total_liabilities"), F.col("total_shareholder_equity")
    )
    all_given = F.lit(True)
    for total in (assets, liabilities, equity):
        all_given = all_given & F.coalesce(total != 0, F.lit(False))
    exact_sum = liabilities.cast("decimal(20,0)") + equity.cast("decimal(20,0)")
    return (
        F.when(~F.col("type_ok"), F.lit("bad_type"))
        .when((assets < 0) | (liabilities < 0), F.lit("negative_total"))
        .when(all_given & (assets.cast("decimal(20,0)") != exact_sum), F.lit("unbalanced"))
        .when(F.length(F.col("reported_currency")) > CURRENCY_MAX_LEN, F.lit("out_of_range"))
    )


def validated_report_rows(bronze: DataFrame) -> DataFrame:
    """Typed reports with their ``reject_reason``."""
    return typed_report_rows(bronze).withColumn("reject_reason", balance_reject_reason())


def validate_balance_sheets(bronze: DataFrame) -> DataFrame:
    """response_id, ticker, period_type, position, fiscal_date_ending, reject_reason."""
    return validated_report_rows(bronze).select(
        "response_id", "ticker", "period_type", "position", "fiscal_date_ending", "reject_reason"
    )


def valid_balance_rows(validated: DataFrame) -> DataFrame:
    """Loadable reports with the version columns the merge orders by."""
    return validated.where(F.col("reject_reason").isNull()).select(
        "response_id", "extracted_at", "position", "ticker", "period_type",
        "fiscal_date_ending", "reported_currency", *MEASURES,
    )
