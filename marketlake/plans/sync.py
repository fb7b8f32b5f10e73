"""Scheduled and manual syncs, Gold refresh and replay, as set-based jobs.

A per-ticker loop becomes a semi join of the responses with the stocks that
qualify; a per-ticker failure becomes an outcome in the load report, so one
failing stock never stops the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import as_utc
from marketlake.functions.tickers import normalize_ticker
from marketlake.operators import registry as reg
from marketlake.operators import views
from marketlake.plans.ingest import LoadResult, ingest_balance_sheets, ingest_prices, stage
from marketlake.sources.fetch import Fetch, fetch_requests, landed_responses, payload_fetch
from marketlake.store import Store


View = Callable[[DataFrame, DataFrame], DataFrame]


def refreshed(store: Store, name: str, view: View, facts: DataFrame, touched: DataFrame | None) -> DataFrame:
    """A view with a ``ticker`` over ``facts`` and the registry, computed anew for the ``touched`` stocks only.

    The rows of all other stocks come from the newest snapshot of ``name``. Without one,
    or without ``touched``, the whole view is computed.
    """
    registry = store.registry()
    if touched is None or not store.has_snapshot(name):
        return view(facts, registry)
    stocks = registry.join(touched, "stock_id", "left_semi")
    kept = store.snapshot(name).join(stocks, "ticker", "left_anti")
    return kept.unionByName(view(facts.join(touched, "stock_id", "left_semi"), stocks))


def gold_refresh(store: Store, touched: DataFrame | None = None) -> DataFrame:
    """Recompute both Gold snapshots from the stored history and commit them.

    ``touched`` holds the ids of the only stocks whose rows may have changed since the last refresh.
    Readers keep the previous snapshots until the new ones are complete.
    Returns the new latest-price snapshot.
    """
    store.write_gold(
        refreshed(store, "gold_prices", views.gold_latest_prices, store.prices(), touched),
        refreshed(store, "gold_balances", views.gold_latest_balance_sheets, store.balances(), touched),
    )
    return store.gold_prices()


def responses_of(responses: DataFrame, stocks: DataFrame) -> DataFrame:
    """Responses whose upper-cased ticker belongs to one of ``stocks``."""
    tickers = stocks.select("ticker").distinct()
    return responses.withColumn("_ticker", normalize_ticker(F.col("ticker"))).join(
        tickers.withColumnRenamed("ticker", "_ticker"), "_ticker", "left_semi"
    ).drop("_ticker")


@dataclass
class SyncResult:
    """Outcome of a sync: reports of the loads and how many stocks it covered."""

    stocks: int
    prices: LoadResult | None
    balances: LoadResult | None
    gold_refreshed: bool


def full_sync(store: Store, responses: DataFrame, now: dt.datetime | None = None) -> SyncResult:
    """Load prices and balance sheets for every stock tracked before the run,
    due or not, then refresh both Gold snapshots. Stamps no sync time."""
    tracked = stage(store, "tracked", views.tracked(store.registry()).select("ticker"))
    count = tracked.count()
    store.write_snapshot("synced_stocks", tracked.agg(F.count("*").alias("stocks")))
    mine = responses_of(responses, tracked)
    prices = ingest_prices(store, mine, now)
    balances = ingest_balance_sheets(store, mine, now)
    gold_refresh(store)
    return SyncResult(stocks=count, prices=prices, balances=balances, gold_refreshed=True)


def vendor_sync(
    store: Store,
    fetch: Fetch,
    now: dt.datetime | None = None,
    min_interval: float = 0.0,
    parallelism: int = 8,
    arguments: DataFrame | None = None,
) -> DataFrame:
    """Ask the vendor for both endpoints of every tracked stock, store the answers, load them and refresh Gold.

    ``fetch`` and ``min_interval`` are as in ``sources.fetch``; ``arguments`` may hold further
    columns for the requests, by ``ticker`` and ``api_called``. Returns, and keeps as the table
    ``requests``, one row per request: ``ticker, api_called, outcome, rows_loaded, rows_rejected, reason``.
    A failed call stores nothing and stops no other request. Sync times are not stamped.
    """
    now = as_utc(now)
    stocks = views.tracked(store.registry()).select("ticker")
    requests = fetch_requests(stocks)
    if arguments is not None:
        requests = requests.join(arguments, ["ticker", "api_called"], "left")
    # Answers are kept apart for each run, so that the next run asks anew.
    answers = store.path(f"_staging/answers-{uuid.uuid4().hex}")
    fetched = stage(store, "fetched", payload_fetch(requests, fetch, answers, parallelism, min_interval))
    store.write_snapshot("synced_stocks", stocks.agg(F.count("*").alias("stocks")))
    landed = stage(store, "answers", landed_responses(fetched, now))
    loads = [ingest_prices(store, landed, now), ingest_balance_sheets(store, landed, now)]
    gold_refresh(store)
    columns = ["ticker", "api_called", "outcome", "rows_loaded", "rows_rejected", "reason"]
    outcomes = loads[0].outcomes.select(*columns).union(loads[1].outcomes.select(*columns))
    reported = fetched.select("ticker", "api_called", "fetch_error").join(outcomes, ["ticker", "api_called"], "left")
    failed = F.col("fetch_error").isNotNull()
    store.write_snapshot(
        "requests",
        reported.select(
            "ticker",
            "api_called",
            F.when(failed, F.lit("FETCH_FAILED")).otherwise(F.col("outcome")).alias("outcome"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_loaded", "rows_rejected")],
            F.coalesce("fetch_error", "reason").alias("reason"),
        ),
    )
    return store.snapshot("requests")


def incremental_price_sync(
    store: Store, responses: DataFrame, now: dt.datetime | None = None, stamp_errors: bool = True
) -> SyncResult:
    """Load prices of due stocks only, stamp those handled, and refresh Gold if
    any was stamped. A rate-limited (API_ERROR) stock counts as handled unless
    ``stamp_errors`` is false; NO_VALID_ROWS or no response leaves it due."""
    due = stage(store, "due-prices", views.stocks_due_prices(store.registry(), now).select("ticker"))
    loaded = ingest_prices(store, responses_of(responses, due), now)
    stamped = reg.stamped_tickers(loaded.report, stamp_errors).join(due, "ticker", "left_semi")
    n_stamped = stamped.count()
    store.write_registry(reg.mark_synced(store.registry(), stamped, "last_price_sync_at", now))
    if n_stamped > 0:
        gold_refresh(store)
    return SyncResult(stocks=n_stamped, prices=loaded, balances=None, gold_refreshed=n_stamped > 0)


def incremental_balance_sync(
    store: Store, responses: DataFrame, now: dt.datetime | None = None, stamp_errors: bool = True
) -> SyncResult:
    """Load balance sheets of due stocks only and stamp those with a response
    (LOADED or API_ERROR). Gold is never refreshed by this job."""
    due = stage(store, "due-balances", views.stocks_due_balance_sheets(store.registry(), now).select("ticker"))
    loaded = ingest_balance_sheets(store, responses_of(responses, due), now)
    stamped = reg.stamped_tickers(loaded.report, stamp_errors).join(due, "ticker", "left_semi")
    n_stamped = stamped.count()
    store.write_registry(reg.mark_synced(store.registry(), stamped, "last_balance_sheet_sync_at", now))
    return SyncResult(stocks=n_stamped, prices=None, balances=loaded, gold_refreshed=False)


def replay(store: Store, now: dt.datetime | None = None, prices: bool = True, balances: bool = True) -> list[LoadResult]:
    """Rebuild the fact tables from the stored Bronze rows alone.

    Nothing is appended to Bronze; unknown tickers get new stocks (from the
    responses of the endpoint being replayed), existing tracking flags are
    left alone. Run on a store whose facts start empty.
    """
    bronze = store.bronze().drop("status")
    results = []
    if prices:
        results.append(ingest_prices(store, bronze, now, append_bronze=False, reactivate=False))
    if balances:
        results.append(ingest_balance_sheets(store, bronze, now, append_bronze=False, reactivate=False))
    return results
