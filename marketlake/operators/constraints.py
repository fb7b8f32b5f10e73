"""Audit of stored tables against the schema's rules, as counting queries.

Storage files enforce no key, uniqueness, not-null, length or foreign-key rule,
so each rule is a count of offending rows: duplicates by a group-by on the key
(counting every row of a key that occurs more than once), row-level rules by
one conditional aggregation per table, orphans by an anti join with the
registry ids. Lengths count characters, not bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.tickers import normalize_ticker
from marketlake.schemas import (
    API_CALLED_MAX_LEN,
    COMPANY_NAME_MAX_LEN,
    CURRENCY_MAX_LEN,
    PERIOD_MAX_LEN,
    PRICES_COLUMNS,
    TICKER_MAX_LEN,
)


def _duplicates(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose (non-NULL) key occurs more than once, as one count."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    per_key = df.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _row_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule with the count of rows where it holds."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)")


def _orphans(df: DataFrame, registry: DataFrame) -> DataFrame:
    return df.join(registry.select("stock_id"), "stock_id", "left_anti").agg(F.count(F.lit(1)).alias("violations"))


def _tag(df: DataFrame, table: str, rule: str | None = None) -> DataFrame:
    if rule is not None:
        df = df.withColumn("rule", F.lit(rule))
    return df.select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint").alias("violations"))


def constraint_violations(
    registry: DataFrame, prices: DataFrame, balances: DataFrame, api_responses: DataFrame
) -> DataFrame:
    """table_name, rule, violations for the fixed list of rules, 0 included."""
    parts = [
        _tag(_duplicates(registry, ["stock_id"]), "stock_registry", "duplicate_key"),
        _tag(_duplicates(registry, ["ticker"]), "stock_registry", "duplicate_ticker"),
        _tag(
            _row_rules(
                registry,
                {
                    "null_required": _any_null(["stock_id", "ticker", "company_name"]),
                    "too_long": (F.length("ticker") > TICKER_MAX_LEN)
                    | (F.length("company_name") > COMPANY_NAME_MAX_LEN),
                },
            ),
            "stock_registry",
        ),
        _tag(_duplicates(prices, ["stock_id", "price_date"]), "price_history", "duplicate_key"),
        _tag(_row_rules(prices, {"null_required": _any_null(PRICES_COLUMNS)}), "price_history"),
        _tag(_orphans(prices, registry), "price_history", "orphan"),
        _tag(_duplicates(balances, ["stock_id", "fiscal_date_ending", "period_type"]), "balance_history", "duplicate_key"),
        _tag(
            _row_rules(
                balances,
                {
                    "null_required": _any_null(["stock_id", "fiscal_date_ending", "period_type"]),
                    "too_long": (F.length("period_type") > PERIOD_MAX_LEN)
                    | (F.length("reported_currency") > CURRENCY_MAX_LEN),
                },
            ),
            "balance_history",
        ),
        _tag(_orphans(balances, registry), "balance_history", "orphan"),
        _tag(_duplicates(api_responses, ["response_id"]), "api_responses", "duplicate_key"),
        _tag(
            _row_rules(
                api_responses,
                {
                    "null_required": _any_null(["response_id", "api_called", "ticker", "response_json"]),
                    "too_long": (F.length(normalize_ticker(F.col("ticker"))) > TICKER_MAX_LEN)
                    | (F.length("api_called") > API_CALLED_MAX_LEN),
                },
            ),
            "api_responses",
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB statement of the audit, over the input tables.

CONSTRAINT_VIOLATIONS_SQL = """
WITH dup AS (
  SELECT 'stock_registry' AS table_name, 'duplicate_key' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM stock_registry WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'stock_registry', 'duplicate_ticker',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM stock_registry WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1))
  UNION ALL SELECT 'stock_registry', 'null_required',
         (SELECT count(*) FROM stock_registry WHERE stock_id IS NULL OR ticker IS NULL OR company_name IS NULL)
  UNION ALL SELECT 'stock_registry', 'too_long',
         (SELECT count(*) FROM stock_registry WHERE length(ticker) > 10 OR length(company_name) > 255)
  UNION ALL SELECT 'price_history', 'duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM price_history WHERE stock_id IS NOT NULL AND price_date IS NOT NULL GROUP BY stock_id, price_date HAVING count(*) > 1))
  UNION ALL SELECT 'price_history', 'null_required',
         (SELECT count(*) FROM price_history WHERE stock_id IS NULL OR price_date IS NULL OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL OR volume IS NULL)
  UNION ALL SELECT 'price_history', 'orphan',
         (SELECT count(*) FROM price_history p WHERE NOT EXISTS (SELECT 1 FROM stock_registry s WHERE s.stock_id = p.stock_id))
  UNION ALL SELECT 'balance_history', 'duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM balance_history WHERE stock_id IS NOT NULL AND fiscal_date_ending IS NOT NULL AND period_type IS NOT NULL GROUP BY stock_id, fiscal_date_ending, period_type HAVING count(*) > 1))
  UNION ALL SELECT 'balance_history', 'null_required',
         (SELECT count(*) FROM balance_history WHERE stock_id IS NULL OR fiscal_date_ending IS NULL OR period_type IS NULL)
  UNION ALL SELECT 'balance_history', 'too_long',
         (SELECT count(*) FROM balance_history WHERE length(period_type) > 20 OR length(reported_currency) > 10)
  UNION ALL SELECT 'balance_history', 'orphan',
         (SELECT count(*) FROM balance_history b WHERE NOT EXISTS (SELECT 1 FROM stock_registry s WHERE s.stock_id = b.stock_id))
  UNION ALL SELECT 'api_responses', 'duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM api_responses WHERE response_id IS NOT NULL GROUP BY response_id HAVING count(*) > 1))
  UNION ALL SELECT 'api_responses', 'null_required',
         (SELECT count(*) FROM api_responses WHERE response_id IS NULL OR api_called IS NULL OR ticker IS NULL OR response_json IS NULL)
  UNION ALL SELECT 'api_responses', 'too_long',
         (SELECT count(*) FROM api_responses WHERE length(upper(ticker)) > 10 OR length(api_called) > 50)
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM dup
"""
