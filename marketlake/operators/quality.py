"""Rejects and per-response accounting: quarantine, load reports, strict parse.

Counts per response are aggregated from the exploded, validated rows. Those
rows come from one Bronze row each, and Bronze is already hash-partitioned by
``response_id`` after de-duplication, so the group-by reuses that partitioning
and the left join back to the responses is the only exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import vendor_message
from marketlake.schemas import BALANCE_ENDPOINT, PRICES_ENDPOINT, QUARANTINE_COLUMNS

NO_VALID_ROWS_REASON = "Data schema changed or invalid"


def price_rejects(validated_prices: DataFrame, api_called: str = PRICES_ENDPOINT) -> DataFrame:
    """Quarantine rows of the rejected kept price entries, with the time of their response."""
    return validated_prices.where(F.col("reject_reason").isNotNull()).select(
        F.col("response_id").alias("bronze_id"),
        F.lit(api_called).alias("api_called"),
        "ticker",
        F.lit(None).cast("string").alias("period_type"),
        "position",
        "raw_date",
        F.col("entry").alias("raw_record"),
        "reject_reason",
        "extracted_at",
    )


def balance_rejects(validated_reports: DataFrame, api_called: str = BALANCE_ENDPOINT) -> DataFrame:
    """Quarantine rows of the rejected balance-sheet reports, with the time of their response."""
    return validated_reports.where(F.col("reject_reason").isNotNull()).select(
        F.col("response_id").alias("bronze_id"),
        F.lit(api_called).alias("api_called"),
        "ticker",
        "period_type",
        "position",
        F.col("raw_fiscal_date_ending").alias("raw_date"),
        F.col("report").alias("raw_record"),
        "reject_reason",
        "extracted_at",
    )


def quarantine_rows(validated_prices: DataFrame, validated_reports: DataFrame) -> DataFrame:
    """Every rejected entry and report with its response, position, raw date and reason.

    Superseded earlier duplicates of a price date are not entries any more and
    never appear; valid siblings are unaffected.
    """
    return price_rejects(validated_prices).unionByName(balance_rejects(validated_reports)).select(
        *QUARANTINE_COLUMNS
    )


def _responses(bronze: DataFrame, api_called: str) -> DataFrame:
    return bronze.where(F.col("api_called") == api_called).select("response_id", "ticker", "status")


def price_load_report(bronze: DataFrame, validated_prices: DataFrame) -> DataFrame:
    """Loaded and rejected counts and an outcome for every daily-price response.

    API_ERROR for an ERROR payload; NO_VALID_ROWS for a SUCCESS payload with no
    loadable entry (an empty series included); LOADED otherwise.
    """
    counts = validated_prices.groupBy("response_id").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
    )
    report = _responses(bronze, PRICES_ENDPOINT).join(counts, "response_id", "left")
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    rejected = F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint")
    outcome = (
        F.when(F.col("status") == "ERROR", F.lit("API_ERROR"))
        .when(loaded == 0, F.lit("NO_VALID_ROWS"))
        .otherwise(F.lit("LOADED"))
    )
    return report.select(
        "response_id", "ticker", "status",
        loaded.alias("rows_loaded"), rejected.alias("rows_rejected"), outcome.alias("outcome"),
    )


def balance_load_report(bronze: DataFrame, validated_reports: DataFrame) -> DataFrame:
    """Annual loaded, quarterly loaded and rejected counts and an outcome per
    balance-sheet response; a SUCCESS payload is LOADED even with no valid report."""
    valid = F.col("reject_reason").isNull()
    counts = validated_reports.groupBy("response_id").agg(
        F.count_if(valid & (F.col("period_type") == "Annual")).alias("annual_loaded"),
        F.count_if(valid & (F.col("period_type") == "Quarterly")).alias("quarterly_loaded"),
        F.count_if(~valid).alias("rows_rejected"),
    )
    report = _responses(bronze, BALANCE_ENDPOINT).join(counts, "response_id", "left")
    outcome = F.when(F.col("status") == "ERROR", F.lit("API_ERROR")).otherwise(F.lit("LOADED"))
    return report.select(
        "response_id", "ticker", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("annual_loaded", "quarterly_loaded", "rows_rejected")],
        outcome.alias("outcome"),
    )


def load_outcomes(bronze: DataFrame, report: DataFrame) -> DataFrame:
    """One row per response of a load report of either endpoint, with the reason if it loaded nothing."""
    loaded = [F.col(c) for c in ("rows_loaded", "annual_loaded", "quarterly_loaded") if c in report.columns]
    responses = bronze.select(
        "response_id", "api_called", "extracted_at",
        F.when(F.col("status") == "ERROR", vendor_message(F.col("response_json"))).alias("message"),
    )
    reason = F.when(F.col("outcome") == "API_ERROR", F.col("message")).when(
        F.col("outcome") == "NO_VALID_ROWS", F.lit(NO_VALID_ROWS_REASON)
    )
    return report.join(responses, "response_id").select(
        "response_id", "api_called", "ticker", "extracted_at",
        sum(loaded[1:], loaded[0]).alias("rows_loaded"), "rows_rejected", "outcome", reason.alias("reason"),
    )


def load_run_history(outcomes: DataFrame) -> DataFrame:
    """Per UTC day, endpoint and ticker: what was loaded and, if nothing was, why the last response failed."""
    runs = outcomes.groupBy(F.to_date("extracted_at").alias("run_date"), "api_called", "ticker").agg(
        F.count("response_id").alias("responses"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("rows_rejected").alias("rows_rejected"),
        F.bool_or(F.col("outcome") == "LOADED").alias("any_loaded"),
        F.max(F.struct("extracted_at", "response_id", "outcome", "reason")).alias("last"),
    )
    return runs.select(
        "run_date", "api_called", "ticker", "responses", "rows_loaded", "rows_rejected",
        F.when(F.col("any_loaded"), "LOADED").otherwise(F.col("last.outcome")).alias("outcome"),
        F.when(~F.col("any_loaded"), F.col("last.reason")).alias("reason"),
    )


def strict_parse(bronze: DataFrame, validated_prices: DataFrame, validated_reports: DataFrame) -> DataFrame:
    """All-or-nothing verdict per SUCCESS response of either endpoint.

    strict_ok is true when no entry of the payload is rejected; a payload with
    no entries passes.
    """
    failing = (
        validated_prices.where(F.col("reject_reason").isNotNull()).select("response_id")
        .unionByName(validated_reports.where(F.col("reject_reason").isNotNull()).select("response_id"))
        .distinct()
        .withColumn("failed", F.lit(True))
    )
    responses = bronze.where(F.col("status") == "SUCCESS").select("response_id", "api_called")
    return responses.join(failing, "response_id", "left").select(
        "response_id", "api_called", F.col("failed").isNull().alias("strict_ok")
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected entries, and the responses they came in, per endpoint, ticker and reason."""
    ticker = F.upper("ticker").alias("ticker")
    per_response = quarantine.groupBy("api_called", ticker, "reject_reason", "bronze_id").agg(F.count("*").alias("entries"))
    return per_response.groupBy("api_called", "ticker", "reject_reason").agg(
        F.sum("entries").alias("rejected_entries"), F.count("bronze_id").alias("responses")
    )
