"""Read views over the registry, the fact tables and Bronze.

Top-1-per-group views aggregate per stock (``max_by`` of each value by the
order key, or ``max(struct(...))`` where the order has several keys) instead
of ranking with a window: the aggregate is combined map-side, so
a stock holding a large share of all rows never lands whole in one task, and
only one row per stock reaches the join with the registry. Top-N views use
``row_number() <= n``, which Spark plans with a window group limit on both
sides of the shuffle. Global newest-N listings use ``orderBy().limit()``
(take-ordered, a per-partition top-N).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.clock import synced_before_today
from marketlake.functions.tickers import accepted_period
from marketlake.schemas import (
    BALANCES_COLUMNS,
    GOLD_BALANCES_COLUMNS,
    GOLD_PRICES_COLUMNS,
    PRICE_VALUES,
    PRICES_ENDPOINT,
    PRICES_COLUMNS,
)

STOCK_COLUMNS = ["ticker", "company_name", "should_fetch"]


def tracked(registry: DataFrame) -> DataFrame:
    """Stocks with should_fetch true; false and NULL are untracked."""
    return registry.where(F.col("should_fetch") == F.lit(True))


def tracked_stocks(registry: DataFrame) -> DataFrame:
    """ticker, company_name, should_fetch of every tracked stock; unordered."""
    return tracked(registry).select(*STOCK_COLUMNS)


def stocks_due_prices(registry: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Tracked stocks never price-synced or last synced on an earlier UTC day."""
    return tracked(registry).where(synced_before_today(F.col("last_price_sync_at"), now)).select(
        "ticker", "company_name"
    )


def stocks_due_balance_sheets(registry: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Tracked stocks never balance-synced or last synced on an earlier UTC day."""
    return tracked(registry).where(
        synced_before_today(F.col("last_balance_sheet_sync_at"), now)
    ).select("ticker", "company_name")


def sync_status_board(registry: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per registered stock: should_fetch as stored, and whether prices
    and balance sheets are due (untracked stocks are never due)."""
    is_tracked = F.coalesce(F.col("should_fetch"), F.lit(False))
    return registry.select(
        "ticker",
        "should_fetch",
        (is_tracked & synced_before_today(F.col("last_price_sync_at"), now)).alias("price_due"),
        (is_tracked & synced_before_today(F.col("last_balance_sheet_sync_at"), now)).alias("balance_due"),
    )


def _stocks(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("stock_id"), *STOCK_COLUMNS)


def prices_with_stock(prices: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows with their stock's ticker, name and flag; orphan rows drop."""
    return prices.select(*PRICES_COLUMNS).join(_stocks(registry), "stock_id", "inner")


def balance_sheets_with_stock(balances: DataFrame, registry: DataFrame) -> DataFrame:
    """Balance rows with their stock's ticker, name and flag; orphan rows drop."""
    return balances.select(*BALANCES_COLUMNS).join(_stocks(registry), "stock_id", "inner")


def _newest_per_group(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``.

    ``order`` is unique within a group (it completes the table's key), so
    taking each value with ``max_by`` picks them all from the same row; with
    fixed-width values Spark runs this as a hash aggregate.
    """
    return df.groupBy(*keys).agg(
        F.max(order).alias(order), *[F.max_by(v, order).alias(v) for v in values]
    )


def gold_latest_prices(prices: DataFrame, registry: DataFrame) -> DataFrame:
    """The newest price row of every registered stock, untracked included; unordered."""
    latest = _newest_per_group(prices, ["stock_id"], "price_date", PRICE_VALUES)
    return latest.join(registry.select("stock_id", "ticker", "company_name"), "stock_id", "inner").select(
        *GOLD_PRICES_COLUMNS
    )


GOLD_BALANCE_VALUES = [c for c in GOLD_BALANCES_COLUMNS if c not in ("ticker", "company_name", "fiscal_date_ending", "period_type")]


def gold_latest_balance_sheets(balances: DataFrame, registry: DataFrame) -> DataFrame:
    """The newest balance sheet per registered stock and period type; unordered."""
    latest = _newest_per_group(balances, ["stock_id", "period_type"], "fiscal_date_ending", GOLD_BALANCE_VALUES)
    return latest.join(registry.select("stock_id", "ticker", "company_name"), "stock_id", "inner").select(
        *GOLD_BALANCES_COLUMNS
    )


def balance_sheets_for_period(gold_balances: DataFrame, period: str | None = "Annual") -> DataFrame:
    """Rows of a Gold balance snapshot for one period given in any letter case.

    The period is normalised (first letter upper, rest lower, no trimming);
    anything but Annual or Quarterly is refused with no rows.
    """
    accepted = accepted_period(period) if period is not None else None
    if accepted is None:
        return gold_balances.where(F.lit(False))
    return gold_balances.where(F.col("period_type") == F.lit(accepted))


def gold_balance_sheets_by_period(balances: DataFrame, registry: DataFrame, period: str | None = "Annual") -> DataFrame:
    """gold_latest_balance_sheets restricted to one normalised period."""
    return balance_sheets_for_period(gold_latest_balance_sheets(balances, registry), period)


def recent_prices(prices: DataFrame, registry: DataFrame, n: int = 10) -> DataFrame:
    """The newest n price rows of every tracked stock, by ticker then newest first."""
    rows = prices.select(*PRICES_COLUMNS).join(
        tracked(registry).select("stock_id", "ticker"), "stock_id", "inner"
    )
    rank = F.row_number().over(Window.partitionBy("stock_id").orderBy(F.col("price_date").desc()))
    return (
        rows.withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .select("ticker", "price_date", *PRICE_VALUES)
        .orderBy(F.col("ticker").asc(), F.col("price_date").desc())
    )


def recent_balance_sheets(balances: DataFrame, registry: DataFrame, period: str = "Annual", n: int = 10) -> DataFrame:
    """The newest n balance sheets of one exact period for every tracked stock."""
    rows = balances.where(F.col("period_type") == F.lit(period)).join(
        tracked(registry).select("stock_id", "ticker"), "stock_id", "inner"
    )
    rank = F.row_number().over(Window.partitionBy("stock_id").orderBy(F.col("fiscal_date_ending").desc()))
    return (
        rows.withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .select(
            "ticker", "period_type", "fiscal_date_ending", "reported_currency",
            "total_assets", "total_liabilities", "total_shareholder_equity",
        )
        .orderBy(F.col("ticker").asc(), F.col("fiscal_date_ending").desc())
    )


def peak_price_days(prices: DataFrame, registry: DataFrame, ticker: str | None = None) -> DataFrame:
    """Per tracked stock, the day of its greatest high (the later day on ties).

    An optional exact ticker narrows the result; NULL or empty text means all.
    Sorted by high descending, then ticker.
    """
    stocks = tracked(registry).select("stock_id", "ticker")
    if ticker:
        stocks = stocks.where(F.col("ticker") == F.lit(ticker))
    best = F.max(F.struct("high_price", "price_date", "close_price", "volume")).alias("best")
    peaks = prices.join(stocks.select("stock_id"), "stock_id", "left_semi").groupBy("stock_id").agg(best)
    return (
        peaks.join(stocks, "stock_id", "inner")
        .select("ticker", "best.price_date", "best.high_price", "best.close_price", "best.volume")
        .orderBy(F.col("high_price").desc(), F.col("ticker").asc())
    )


def recent_silver_prices(prices: DataFrame, registry: DataFrame, n: int = 20) -> DataFrame:
    """The newest n price rows over all stocks, tracked or not, by date then ticker."""
    return (
        prices.join(registry.select("stock_id", "ticker"), "stock_id", "inner")
        .select("ticker", "price_date", *PRICE_VALUES)
        .orderBy(F.col("price_date").desc(), F.col("ticker").asc())
        .limit(n)
    )


def recent_silver_balances(balances: DataFrame, registry: DataFrame, n: int = 20) -> DataFrame:
    """The newest n balance rows of both periods, by date, ticker, period."""
    return (
        balances.join(registry.select("stock_id", "ticker"), "stock_id", "inner")
        .select(
            "ticker", "fiscal_date_ending", "period_type", "reported_currency",
            "total_assets", "total_liabilities", "total_shareholder_equity",
        )
        .orderBy(F.col("fiscal_date_ending").desc(), F.col("ticker").asc(), F.col("period_type").asc())
        .limit(n)
    )


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("extracted_at").desc_nulls_last(), F.col("response_id").desc())


def recent_bronze(bronze: DataFrame, n: int = 20) -> DataFrame:
    """The newest n Bronze rows, errors included: by extraction time (NULL last),
    then id, both descending."""
    return _newest_first(bronze).limit(n)


def recent_price_payloads(bronze: DataFrame) -> DataFrame:
    """Of the three newest Bronze rows, the daily-price ones (0 to 3 rows)."""
    newest = recent_bronze(bronze, 3)
    return _newest_first(newest.where(F.col("api_called") == PRICES_ENDPOINT))


def newest_landed(api_responses: DataFrame, n: int = 20) -> DataFrame:
    """recent_bronze straight from landed responses, without shuffling bodies.

    The newest n ids are picked from the small key columns; only those n
    responses (a bound set by the parameter, so safe to broadcast) are then
    fetched with their bodies and classified.
    """
    from marketlake.operators.payloads import bronze_keys, bronze_rows

    top_ids = _newest_first(bronze_keys(api_responses)).limit(n).select("response_id")
    chosen = api_responses.join(F.broadcast(top_ids), "response_id", "left_semi")
    return recent_bronze(bronze_rows(chosen), n)


def newest_price_payloads(api_responses: DataFrame) -> DataFrame:
    """recent_price_payloads straight from landed responses."""
    newest = newest_landed(api_responses, 3)
    return _newest_first(newest.where(F.col("api_called") == PRICES_ENDPOINT))


# DuckDB statements of the views above, over the input tables registered
# under their names; used to check the DataFrame versions.

TRACKED_STOCKS_SQL = """
SELECT ticker, company_name, should_fetch FROM stock_registry WHERE should_fetch
"""

STOCKS_DUE_PRICES_SQL = """
SELECT ticker, company_name FROM stock_registry
WHERE should_fetch AND (last_price_sync_at IS NULL
   OR CAST(timezone('UTC', last_price_sync_at) AS DATE) < DATE '2024-07-01')
"""

STOCKS_DUE_BALANCE_SHEETS_SQL = """
SELECT ticker, company_name FROM stock_registry
WHERE should_fetch AND (last_balance_sheet_sync_at IS NULL
   OR CAST(timezone('UTC', last_balance_sheet_sync_at) AS DATE) < DATE '2024-07-01')
"""

SYNC_STATUS_BOARD_SQL = """
SELECT ticker, should_fetch,
       coalesce(should_fetch, false) AND (last_price_sync_at IS NULL
         OR CAST(timezone('UTC', last_price_sync_at) AS DATE) < DATE '2024-07-01') AS price_due,
       coalesce(should_fetch, false) AND (last_balance_sheet_sync_at IS NULL
         OR CAST(timezone('UTC', last_balance_sheet_sync_at) AS DATE) < DATE '2024-07-01') AS balance_due
FROM stock_registry
"""

PRICES_WITH_STOCK_SQL = """
SELECT p.*, s.ticker, s.company_name, s.should_fetch
FROM price_history p JOIN stock_registry s ON p.stock_id = s.stock_id
"""

BALANCE_SHEETS_WITH_STOCK_SQL = """
SELECT b.*, s.ticker, s.company_name, s.should_fetch
FROM balance_history b JOIN stock_registry s ON b.stock_id = s.stock_id
"""

GOLD_LATEST_PRICES_SQL = """
SELECT s.ticker, s.company_name, p.price_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume
FROM price_history p JOIN stock_registry s ON p.stock_id = s.stock_id
QUALIFY row_number() OVER (PARTITION BY p.stock_id ORDER BY p.price_date DESC) = 1
"""

GOLD_LATEST_BALANCE_SHEETS_SQL = """
SELECT s.ticker, s.company_name, b.fiscal_date_ending, b.period_type, b.reported_currency,
       b.total_assets, b.total_liabilities, b.total_shareholder_equity, b.retained_earnings, b.shares_outstanding
FROM balance_history b JOIN stock_registry s ON b.stock_id = s.stock_id
QUALIFY row_number() OVER (PARTITION BY b.stock_id, b.period_type ORDER BY b.fiscal_date_ending DESC) = 1
"""

GOLD_BALANCE_SHEETS_BY_PERIOD_SQL = (
    "SELECT * FROM (" + GOLD_LATEST_BALANCE_SHEETS_SQL + ") WHERE period_type = 'Annual'"
)

RECENT_PRICES_SQL = """
SELECT s.ticker, p.price_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume
FROM price_history p JOIN stock_registry s ON p.stock_id = s.stock_id
WHERE s.should_fetch
QUALIFY row_number() OVER (PARTITION BY p.stock_id ORDER BY p.price_date DESC) <= 10
ORDER BY s.ticker, p.price_date DESC
"""

RECENT_BALANCE_SHEETS_SQL = """
SELECT s.ticker, b.period_type, b.fiscal_date_ending, b.reported_currency,
       b.total_assets, b.total_liabilities, b.total_shareholder_equity
FROM balance_history b JOIN stock_registry s ON b.stock_id = s.stock_id
WHERE s.should_fetch AND b.period_type = 'Annual'
QUALIFY row_number() OVER (PARTITION BY b.stock_id ORDER BY b.fiscal_date_ending DESC) <= 10
ORDER BY s.ticker, b.fiscal_date_ending DESC
"""

PEAK_PRICE_DAYS_SQL = """
SELECT s.ticker, p.price_date, p.high_price, p.close_price, p.volume
FROM price_history p JOIN stock_registry s ON p.stock_id = s.stock_id
WHERE s.should_fetch
QUALIFY row_number() OVER (PARTITION BY p.stock_id ORDER BY p.high_price DESC, p.price_date DESC) = 1
ORDER BY p.high_price DESC, s.ticker
"""

RECENT_SILVER_PRICES_SQL = """
SELECT s.ticker, p.price_date, p.open_price, p.high_price, p.low_price, p.close_price, p.volume
FROM price_history p JOIN stock_registry s ON p.stock_id = s.stock_id
ORDER BY p.price_date DESC, s.ticker LIMIT 20
"""

RECENT_SILVER_BALANCES_SQL = """
SELECT s.ticker, b.fiscal_date_ending, b.period_type, b.reported_currency,
       b.total_assets, b.total_liabilities, b.total_shareholder_equity
FROM balance_history b JOIN stock_registry s ON b.stock_id = s.stock_id
ORDER BY b.fiscal_date_ending DESC, s.ticker, b.period_type LIMIT 20
"""
