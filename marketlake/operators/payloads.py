"""Classification of landed responses and the rows of the Bronze table.

A response is landed once per ``response_id``: the same response may be landed
twice, and the copies are identical, so one row per id is kept. Status is
computed on each row before the de-duplication so that the shuffle moves
only small columns where the body is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import payload_status
from marketlake.functions.tickers import normalize_ticker, ticker_fits
from marketlake.schemas import BRONZE_COLUMNS


def classify_payloads(api_responses: DataFrame) -> DataFrame:
    """``response_id, api_called, status``: one row per distinct response.

    ERROR when the body is not a JSON object or has a top-level 'Error Message',
    'Information' or 'Note' member; SUCCESS otherwise (so '{}' is SUCCESS).
    Every response appears, whatever its ticker.
    """
    return (
        api_responses.select(
            "response_id",
            "api_called",
            payload_status(F.col("response_json")).alias("status"),
        )
        .dropDuplicates(["response_id"])
    )


def bronze_rows(api_responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """The Bronze rows of a set of landed responses, or of those of one endpoint.

    One row per distinct ``response_id``; ticker upper-cased without trimming;
    responses whose ticker does not fit the ticker column are left out.
    The body is the original text, byte for byte.
    """
    if endpoint is not None:
        # Copies of a response are identical, so bodies not asked for are left out before the shuffle.
        api_responses = api_responses.where(F.col("api_called") == endpoint)
    return (
        api_responses.withColumn("ticker", normalize_ticker(F.col("ticker")))
        .where(ticker_fits(F.col("ticker")))
        .dropDuplicates(["response_id"])
        .withColumn("status", payload_status(F.col("response_json")))
        .select(*BRONZE_COLUMNS)
    )


def bronze_keys(api_responses: DataFrame) -> DataFrame:
    """Bronze rows without the body: the columns needed to pick and count
    responses, de-duplicated without shuffling the JSON text."""
    return (
        api_responses.withColumn("ticker", normalize_ticker(F.col("ticker")))
        .where(ticker_fits(F.col("ticker")))
        .select("response_id", "api_called", "ticker", "extracted_at")
        .dropDuplicates(["response_id"])
    )


# DuckDB statement of the classification, over the input tables.

CLASSIFY_PAYLOADS_SQL = """
SELECT DISTINCT response_id, api_called,
  CASE WHEN NOT coalesce(json_valid(response_json), false) THEN 'ERROR'
       WHEN json_type(response_json) <> 'OBJECT' THEN 'ERROR'
       WHEN list_has_any(json_keys(response_json), ['Error Message', 'Information', 'Note']) THEN 'ERROR'
       ELSE 'SUCCESS' END AS status
FROM api_responses
"""
