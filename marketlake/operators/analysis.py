"""Figures that compare a company with its own past and with the market.

A stock has one stored price a day and a few balance sheets a year, so windows
per stock stay small however many stocks there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.history import _STORED_PRICES, stored_prices


def stock_risk_report(prices: DataFrame, archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Volatility, movement with the market and worst fall of every registered stock with prices.

    The market's return on a day is the mean over all stocks that have one. ``beta``
    and ``volatility`` need two returns. A fall is measured from the greatest close so
    far; ``trough_date`` is the first day of the worst one, NULL if the stock never fell.
    Closes are taken as stored, not adjusted for splits.
    """
    by_date = Window.partitionBy("stock_id").orderBy("price_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    close = F.col("close_price").cast("double")
    before, peak = F.lag(close).over(by_date), F.max(close).over(so_far)
    days = (
        stored_prices(prices, archive)
        .join(registry.select("stock_id", "ticker"), "stock_id")
        .select(
            "ticker",
            "price_date",
            F.when(before != 0, close / before - 1).alias("daily_return"),
            F.when(peak > 0, close / peak - 1).alias("drawdown"),
        )
    )
    # One row per date, joined back to the days.
    market = days.groupBy("price_date").agg(F.avg("daily_return").alias("market_return"))
    market_return = F.when(F.col("daily_return").isNotNull(), F.col("market_return"))
    figures = days.join(market, "price_date").groupBy("ticker").agg(
        F.count("daily_return").alias("returns"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.covar_samp("daily_return", "market_return").alias("covariance"),
        F.var_samp(market_return).alias("variance"),
        F.min(F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "price_date"))).alias("worst"),
    )
    enough = F.col("returns") > 1
    return figures.select(
        "ticker",
        "returns",
        F.when(enough, F.col("volatility")).alias("volatility"),
        F.when(enough & (F.col("variance") != 0), F.col("covariance") / F.col("variance")).alias("beta"),
        F.col("worst.drawdown").alias("max_drawdown"),
        F.when(F.col("worst.drawdown") < 0, F.col("worst.price_date")).alias("trough_date"),
    )


def _ratio(value: Column | str, divisor: Column | str) -> Column:
    """A quotient as double, NULL where the divisor is 0 or either side is missing."""
    value, divisor = (F.col(c) if isinstance(c, str) else c for c in (value, divisor))
    return F.when(divisor != 0, value.cast("double") / divisor.cast("double"))


def balance_sheet_trends(balances: DataFrame, registry: DataFrame) -> DataFrame:
    """Liquidity, leverage, book value per share and yearly growth for every balance sheet of registered stocks.

    Growth compares a sheet with the latest one of the same kind from the same month a
    year earlier, and only if both state the same currency. A figure is NULL if a value it needs is
    missing or its divisor is 0; nothing is filled from other periods.
    """
    month = F.year("fiscal_date_ending") * 12 + F.month("fiscal_date_ending")
    year_ago = Window.partitionBy("stock_id", "period_type").orderBy(month).rangeBetween(-12, -12)
    earlier = F.max(F.struct("fiscal_date_ending", "total_assets", "reported_currency")).over(year_ago)
    same_currency = F.col("earlier.reported_currency") == F.col("reported_currency")
    rows = balances.withColumn("earlier", earlier).join(registry.select("stock_id", "ticker"), "stock_id")
    return rows.select(
        "ticker",
        "fiscal_date_ending",
        "period_type",
        "reported_currency",
        _ratio("total_current_assets", "total_current_liabilities").alias("current_ratio"),
        _ratio("total_liabilities", "total_shareholder_equity").alias("debt_to_equity"),
        _ratio("total_shareholder_equity", "shares_outstanding").alias("book_value_per_share"),
        F.when(same_currency, _ratio("total_assets", "earlier.total_assets") - 1).alias("assets_growth"),
    )


# DuckDB statements of the analyses, over the input tables.

STOCK_RISK_REPORT_SQL = _STORED_PRICES + """
, days AS (
  SELECT ticker, price_date, CAST(close_price AS DOUBLE) AS close,
         CAST(close_price AS DOUBLE) / nullif(CAST(lag(close_price) OVER d AS DOUBLE), 0) - 1 AS r,
         CAST(max(close_price) OVER d AS DOUBLE) AS peak
  FROM stored JOIN stock_registry USING (stock_id) WINDOW d AS (PARTITION BY stock_id ORDER BY price_date)
), falls AS (SELECT *, CASE WHEN peak > 0 THEN close / peak - 1 END AS fall, avg(r) OVER (PARTITION BY price_date) AS m FROM days)
SELECT ticker, count(r) AS returns, CASE WHEN count(r) > 1 THEN stddev_samp(r) END AS volatility,
       CASE WHEN count(r) > 1 THEN covar_pop(r, m) / nullif(var_pop(m) FILTER (WHERE r IS NOT NULL), 0) END AS beta,
       min(fall) AS max_drawdown,
       CASE WHEN min(fall) < 0 THEN arg_min(price_date, (fall, price_date)) FILTER (WHERE fall IS NOT NULL) END AS trough_date
FROM falls GROUP BY ticker
"""

BALANCE_SHEET_TRENDS_SQL = """
SELECT ticker, b.fiscal_date_ending, b.period_type, b.reported_currency,
       b.total_current_assets / nullif(b.total_current_liabilities, 0) AS current_ratio,
       b.total_liabilities / nullif(b.total_shareholder_equity, 0) AS debt_to_equity,
       b.total_shareholder_equity / nullif(b.shares_outstanding, 0) AS book_value_per_share,
       CASE WHEN b.reported_currency = p.reported_currency THEN b.total_assets / nullif(p.total_assets, 0) - 1 END AS assets_growth
FROM balance_history b JOIN stock_registry USING (stock_id)
LEFT JOIN balance_history p
  ON p.stock_id = b.stock_id AND p.period_type = b.period_type
 AND date_trunc('month', p.fiscal_date_ending) = date_trunc('month', b.fiscal_date_ending) - INTERVAL 1 YEAR
QUALIFY row_number() OVER (PARTITION BY b.stock_id, b.period_type, b.fiscal_date_ending ORDER BY p.fiscal_date_ending DESC NULLS LAST) = 1
"""
