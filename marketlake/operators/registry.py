"""Updates of the stock registry, written as joins and aggregations.

Every update returns the whole registry afterwards, one row per stock. Request
tickers are upper-cased without trimming; those longer than the ticker column
are refused. "Last request wins" is an aggregate of ``max(struct(requested_at,
request_id, ...))`` per ticker, combined map-side, so a ticker with a flood of
requests never gathers its rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import now_literal
from marketlake.functions.tickers import default_company_name, normalize_ticker, ticker_fits
from marketlake.operators.ids import number_in_order
from marketlake.schemas import REGISTRY_COLUMNS


def _requests(requests: DataFrame, action: str | None = None) -> DataFrame:
    rows = requests.withColumn("ticker", normalize_ticker(F.col("ticker"))).where(ticker_fits(F.col("ticker")))
    if action is not None:
        rows = rows.where(F.col("action") == F.lit(action))
    return rows


def _replace(joined: DataFrame, **replacements) -> DataFrame:
    """The registry columns of ``joined``, with some replaced by expressions."""
    return joined.select(*[replacements[c].alias(c) if c in replacements else F.col(c) for c in REGISTRY_COLUMNS])


def add_new_stocks(
    registry: DataFrame, new: DataFrame, now: dt.datetime | None = None, used_ids: DataFrame | None = None
) -> DataFrame:
    """Append rows for the tickers of ``new`` that are not registered yet.

    ``new`` holds ``ticker, company_name`` and optionally ``should_fetch``
    (default true). Ids are max(stock_id) + 1, + 2, … in ascending binary
    ticker order, above those of ``used_ids`` too, so that a new stock never takes
    over stored rows; sync times are NULL and created_at is ``now``.
    """
    unknown = new.join(registry.select("ticker"), "ticker", "left_anti")
    ids = registry.select("stock_id")
    if used_ids is not None:
        ids = ids.union(used_ids.select("stock_id"))
    start = ids.agg(F.coalesce(F.max("stock_id"), F.lit(0))).scalar()
    numbered = number_in_order(unknown, "ticker", start, "stock_id")
    flag = F.col("should_fetch") if "should_fetch" in new.columns else F.lit(True)
    created = numbered.select(
        "stock_id",
        "ticker",
        "company_name",
        flag.alias("should_fetch"),
        F.lit(None).cast("timestamp").alias("last_price_sync_at"),
        F.lit(None).cast("timestamp").alias("last_balance_sheet_sync_at"),
        now_literal(now).alias("created_at"),
    )
    return registry.select(*REGISTRY_COLUMNS).unionByName(created)


def stock_get_or_create(
    registry: DataFrame, resolved_tickers: DataFrame, now: dt.datetime | None = None, used_ids: DataFrame | None = None
) -> DataFrame:
    """Resolve tickers that have valid data: known stocks are reactivated and keep
    their name; unknown ones are created as '<TICKER> Inc'.

    ``resolved_tickers`` holds a column ``ticker``, already normalised.
    """
    resolved = resolved_tickers.select("ticker").distinct()
    joined = registry.join(resolved.withColumn("_resolved", F.lit(True)), "ticker", "left")
    updated = _replace(joined, should_fetch=F.when(F.col("_resolved"), F.lit(True)).otherwise(F.col("should_fetch")))
    new = resolved.select("ticker", default_company_name(F.col("ticker")).alias("company_name"))
    return add_new_stocks(updated, new, now, used_ids)


def stock_register(registry: DataFrame, requests: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Apply add requests: known tickers are reactivated and renamed by their
    latest add (name kept exactly as written); unknown ones are created with it."""
    adds = (
        _requests(requests, "add")
        .groupBy("ticker")
        .agg(F.max(F.struct("requested_at", "request_id", "company_name")).alias("_last"))
        .select("ticker", F.col("_last.company_name").alias("_name"), F.lit(True).alias("_added"))
    )
    joined = registry.join(adds, "ticker", "left")
    updated = _replace(
        joined,
        should_fetch=F.when(F.col("_added"), F.lit(True)).otherwise(F.col("should_fetch")),
        company_name=F.when(F.col("_added"), F.col("_name")).otherwise(F.col("company_name")),
    )
    return add_new_stocks(updated, adds.select("ticker", F.col("_name").alias("company_name")), now)


def stock_untrack(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply untrack requests: matching stocks stop being fetched; unknown
    tickers are a no-op and no row is created."""
    untracks = _requests(requests, "untrack").select("ticker").distinct().withColumn("_untrack", F.lit(True))
    joined = registry.join(untracks, "ticker", "left")
    return _replace(joined, should_fetch=F.when(F.col("_untrack"), F.lit(False)).otherwise(F.col("should_fetch")))


def apply_registry_requests(registry: DataFrame, requests: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Replay all add and untrack requests in (requested_at, request_id) order.

    Per ticker only the last add (with its name) and the last untrack matter.
    An untrack counts only once the ticker is known: always for a registered
    ticker, and for a new one only after its first add. In both cases the final
    flag is "no untrack, or the last add is newer than the last untrack", so one
    aggregation per ticker replays the whole sequence.
    """
    rows = _requests(requests)
    per_ticker = rows.groupBy("ticker").agg(
        F.max(F.when(F.col("action") == "add", F.struct("requested_at", "request_id", "company_name"))).alias("last_add"),
        F.max(F.when(F.col("action") == "untrack", F.struct("requested_at", "request_id"))).alias("last_untrack"),
    )
    last_add_version = F.struct(F.col("last_add.requested_at"), F.col("last_add.request_id"))
    tracked_after = F.col("last_untrack").isNull() | F.coalesce(last_add_version > F.col("last_untrack"), F.lit(False))
    outcome = per_ticker.select(
        "ticker",
        F.col("last_add.company_name").alias("_name"),
        F.col("last_add").isNotNull().alias("_added"),
        tracked_after.alias("_tracked"),
    )
    joined = registry.join(outcome, "ticker", "left")
    updated = _replace(
        joined,
        should_fetch=F.when(F.col("_tracked").isNotNull(), F.col("_tracked")).otherwise(F.col("should_fetch")),
        company_name=F.when(F.col("_added"), F.col("_name")).otherwise(F.col("company_name")),
    )
    new = outcome.where(F.col("_added")).select(
        "ticker", F.col("_name").alias("company_name"), F.col("_tracked").alias("should_fetch")
    )
    return add_new_stocks(updated, new, now)


def mark_synced(registry: DataFrame, handled_tickers: DataFrame, column: str, now: dt.datetime | None = None) -> DataFrame:
    """Set ``column`` to ``now`` for registered stocks whose ticker is in
    ``handled_tickers`` (one column ``ticker``); all else unchanged."""
    handled = handled_tickers.select("ticker").distinct().withColumn("_handled", F.lit(True))
    return registry.join(handled, "ticker", "left").select(
        *[
            F.when(F.col("_handled"), now_literal(now)).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def stamped_tickers(load_report: DataFrame, stamp_errors: bool = True) -> DataFrame:
    """Tickers with a response handled in a load report: LOADED, and API_ERROR
    unless ``stamp_errors`` is false (a rate-limited stock then stays due)."""
    outcomes = ["LOADED", "API_ERROR"] if stamp_errors else ["LOADED"]
    return load_report.where(F.col("outcome").isin(outcomes)).select("ticker").distinct()


def deleted_ids(registry: DataFrame, tickers: list[str]) -> DataFrame:
    """stock_id of registered stocks named (after upper-casing) in ``tickers``."""
    names = [t.upper() for t in tickers]
    return registry.where(F.col("ticker").isin(names)).select("stock_id")


def renumbered_stocks(registry: DataFrame) -> DataFrame:
    """``stock_id, new_id`` of the stocks whose ticker, without spaces around it, belongs to a stock with a smaller id."""
    name = F.trim("ticker").alias("name")
    first = registry.groupBy(name).agg(F.min("stock_id").alias("new_id"))
    return registry.select("stock_id", name).join(first, "name").where(F.col("stock_id") > F.col("new_id")).select("stock_id", "new_id")


def merged_registry(registry: DataFrame) -> DataFrame:
    """One stock per ticker without spaces around it: the one of the smallest id, tracked if any of them was."""
    row = F.struct(*[c for c in REGISTRY_COLUMNS if c not in ("ticker", "should_fetch")])
    merged = registry.groupBy(F.trim("ticker").alias("ticker")).agg(F.min(row).alias("row"), F.max("should_fetch").alias("should_fetch"))
    return merged.select(*[c if c in merged.columns else F.col(f"row.{c}").alias(c) for c in REGISTRY_COLUMNS])


# DuckDB statements of the registry updates, over the input tables, with the
# default clock (2024-07-01 06:00 UTC) as created_at of new stocks.

_NEW_STOCK_COLUMNS = """
       true AS should_fetch, CAST(NULL AS TIMESTAMPTZ) AS last_price_sync_at,
       CAST(NULL AS TIMESTAMPTZ) AS last_balance_sheet_sync_at, TIMESTAMPTZ '2024-07-01 06:00:00+00' AS created_at
"""

STOCK_REGISTER_SQL = """
WITH adds AS (
  SELECT upper(ticker) AS ticker, company_name FROM registry_requests
  WHERE action = 'add' AND length(upper(ticker)) <= 10
  QUALIFY row_number() OVER (PARTITION BY upper(ticker) ORDER BY requested_at DESC, request_id DESC) = 1
), start AS (SELECT coalesce(max(stock_id), 0) AS m FROM stock_registry)
SELECT s.stock_id, s.ticker,
       CASE WHEN a.ticker IS NOT NULL THEN a.company_name ELSE s.company_name END AS company_name,
       CASE WHEN a.ticker IS NOT NULL THEN true ELSE s.should_fetch END AS should_fetch,
       s.last_price_sync_at, s.last_balance_sheet_sync_at, s.created_at
FROM stock_registry s LEFT JOIN adds a ON s.ticker = a.ticker
UNION ALL
SELECT (SELECT m FROM start) + row_number() OVER (ORDER BY a.ticker) AS stock_id, a.ticker, a.company_name,
""" + _NEW_STOCK_COLUMNS + """
FROM adds a WHERE a.ticker NOT IN (SELECT ticker FROM stock_registry)
"""

STOCK_UNTRACK_SQL = """
SELECT s.stock_id, s.ticker, s.company_name,
       CASE WHEN s.ticker IN (SELECT upper(ticker) FROM registry_requests WHERE action = 'untrack')
            THEN false ELSE s.should_fetch END AS should_fetch,
       s.last_price_sync_at, s.last_balance_sheet_sync_at, s.created_at
FROM stock_registry s
"""

APPLY_REGISTRY_REQUESTS_SQL = """
WITH req AS (
  SELECT upper(ticker) AS ticker, action, company_name, requested_at, request_id,
         upper(ticker) IN (SELECT ticker FROM stock_registry) AS registered
  FROM registry_requests WHERE length(upper(ticker)) <= 10
), first_add AS (
  SELECT ticker, min((requested_at, request_id)) AS v FROM req WHERE action = 'add' GROUP BY ticker
), effective AS (
  SELECT r.* FROM req r LEFT JOIN first_add f ON r.ticker = f.ticker
  WHERE r.action = 'add' OR r.registered OR (f.v IS NOT NULL AND (r.requested_at, r.request_id) > f.v)
), last_effective AS (
  SELECT ticker, action = 'add' AS tracked FROM effective
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, request_id DESC) = 1
), last_add AS (
  SELECT ticker, company_name FROM req WHERE action = 'add'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, request_id DESC) = 1
), start AS (SELECT coalesce(max(stock_id), 0) AS m FROM stock_registry)
SELECT s.stock_id, s.ticker,
       CASE WHEN a.ticker IS NOT NULL THEN a.company_name ELSE s.company_name END AS company_name,
       CASE WHEN e.ticker IS NOT NULL THEN e.tracked ELSE s.should_fetch END AS should_fetch,
       s.last_price_sync_at, s.last_balance_sheet_sync_at, s.created_at
FROM stock_registry s LEFT JOIN last_add a ON s.ticker = a.ticker LEFT JOIN last_effective e ON s.ticker = e.ticker
UNION ALL
SELECT (SELECT m FROM start) + row_number() OVER (ORDER BY a.ticker) AS stock_id, a.ticker, a.company_name,
       e.tracked AS should_fetch, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMPTZ),
       TIMESTAMPTZ '2024-07-01 06:00:00+00'
FROM last_add a JOIN last_effective e ON a.ticker = e.ticker
WHERE a.ticker NOT IN (SELECT ticker FROM stock_registry)
"""
