"""Presentation of Gold rows: JSON objects for feeds and APIs, display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.display import dollars_or_na, dollars_two_decimals, grouped_integer
from marketlake.functions.jsontext import encode_json
from marketlake.functions.tickers import default_company_name, normalize_ticker, ticker_fits
from marketlake.schemas import GOLD_BALANCES_COLUMNS, GOLD_PRICES_COLUMNS


def gold_prices_json(gold_prices: DataFrame) -> DataFrame:
    """ticker and the JSON object a live feed sends for each latest-price row:
    price_date as 'YYYY-MM-DD', prices as numbers, volume as an integer, NULLs as null."""
    return gold_prices.select("ticker", encode_json(*GOLD_PRICES_COLUMNS).alias("json"))


def gold_balance_sheets_json(gold_balances: DataFrame) -> DataFrame:
    """ticker, period_type and the JSON object of each Gold balance-sheet row."""
    return gold_balances.select("ticker", "period_type", encode_json(*GOLD_BALANCES_COLUMNS).alias("json"))


def price_display(gold_prices: DataFrame) -> DataFrame:
    """Dollar close with two decimals and volume with thousands separators."""
    return gold_prices.select(
        "ticker",
        dollars_two_decimals(F.col("close_price")).alias("close_display"),
        grouped_integer(F.col("volume")).alias("volume_display"),
    )


def balance_display(gold_balances: DataFrame) -> DataFrame:
    """Dollar totals with thousands separators; NULL or zero shows '$N/A'."""
    return gold_balances.select(
        "ticker",
        "period_type",
        dollars_or_na(F.col("total_assets")).alias("assets_display"),
        dollars_or_na(F.col("total_liabilities")).alias("liabilities_display"),
        dollars_or_na(F.col("total_shareholder_equity")).alias("equity_display"),
    )


def normalize_tickers(*raw_ticker_columns: DataFrame) -> DataFrame:
    """One row per distinct raw ticker text across the inputs (single-column
    DataFrames), with its normalised ticker, default name and whether it fits."""
    raw = None
    for frame in raw_ticker_columns:
        column = frame.select(F.col(frame.columns[0]).alias("raw_ticker"))
        raw = column if raw is None else raw.unionByName(column)
    distinct = raw.where(F.col("raw_ticker").isNotNull()).distinct()
    ticker = normalize_ticker(F.col("raw_ticker"))
    return distinct.select(
        "raw_ticker",
        ticker.alias("ticker"),
        default_company_name(ticker).alias("default_company_name"),
        ticker_fits(ticker).alias("fits"),
    )


# DuckDB statements of the presentations above, over the input tables.

NORMALIZE_TICKERS_SQL = """
SELECT raw_ticker, upper(raw_ticker) AS ticker, upper(raw_ticker) || ' Inc' AS default_company_name,
       length(upper(raw_ticker)) <= 10 AS fits
FROM (SELECT ticker AS raw_ticker FROM api_responses UNION SELECT ticker FROM registry_requests)
WHERE raw_ticker IS NOT NULL
"""

_GOLD_PRICES = """
SELECT s.ticker, s.company_name, p.price_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume
FROM price_history p JOIN stock_registry s ON p.stock_id = s.stock_id
QUALIFY row_number() OVER (PARTITION BY p.stock_id ORDER BY p.price_date DESC) = 1
"""

PRICE_DISPLAY_SQL = (
    "SELECT ticker, '$' || printf('%.2f', CAST(close_price AS DOUBLE)) AS close_display, "
    "format('{:,}', volume) AS volume_display FROM (" + _GOLD_PRICES + ")"
)

BALANCE_DISPLAY_SQL = """
SELECT ticker, period_type,
       CASE WHEN coalesce(total_assets, 0) = 0 THEN '$N/A'
            WHEN total_assets < 0 THEN '$-' || format('{:,}', -total_assets) ELSE '$' || format('{:,}', total_assets) END AS assets_display,
       CASE WHEN coalesce(total_liabilities, 0) = 0 THEN '$N/A'
            WHEN total_liabilities < 0 THEN '$-' || format('{:,}', -total_liabilities) ELSE '$' || format('{:,}', total_liabilities) END AS liabilities_display,
       CASE WHEN coalesce(total_shareholder_equity, 0) = 0 THEN '$N/A'
            WHEN total_shareholder_equity < 0 THEN '$-' || format('{:,}', -total_shareholder_equity) ELSE '$' || format('{:,}', total_shareholder_equity) END AS equity_display
FROM balance_history b JOIN stock_registry s ON b.stock_id = s.stock_id
QUALIFY row_number() OVER (PARTITION BY b.stock_id, b.period_type ORDER BY b.fiscal_date_ending DESC) = 1
"""
