"""Entry points over a folder of input tables: one function per job.

Each function takes a session and the folder holding ``api_responses``,
``stock_registry``, ``price_history``, ``balance_history`` and
``registry_requests`` as Parquet, and returns the job's result as a lazy
DataFrame. Jobs that write state create a fresh store under the session's
shared folder (see ``marketlake.session``), seeded from the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from marketlake.functions.clock import DEFAULT_NOW
from marketlake.operators import balances as bal
from marketlake.operators import analysis, constraints, display, history, payloads, quality, service, views
from marketlake.operators import prices as px
from marketlake.operators import registry as reg
from marketlake.plans import ingest, sync, upkeep
from marketlake.schemas import BALANCE_ENDPOINT, PRICE_KEY, PRICE_VALUES, PRICES_ENDPOINT
from marketlake.session import configure, new_run_folder
from marketlake.sources.tables import Tables, stream_table
from marketlake.store import Store
from marketlake.streaming import ingest as streaming


def _tables(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


def _bronze(spark: SparkSession, folder: str, endpoint: str | None = None) -> DataFrame:
    return payloads.bronze_rows(_tables(spark, folder).api_responses, endpoint)


# Landing and classification


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.classify_payloads(_tables(spark, folder).api_responses)


def recent_bronze(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return views.newest_landed(_tables(spark, folder).api_responses, n)


def recent_price_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return views.newest_price_payloads(_tables(spark, folder).api_responses)


def normalize_tickers(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return display.normalize_tickers(t.api_responses.select("ticker"), t.registry_requests.select("ticker"))


# Payload parsing and validation


def flatten_prices(spark: SparkSession, folder: str) -> DataFrame:
    return px.flatten_prices(_bronze(spark, folder, PRICES_ENDPOINT))


def type_prices(spark: SparkSession, folder: str) -> DataFrame:
    return px.type_prices(_bronze(spark, folder, PRICES_ENDPOINT))


def validate_prices(spark: SparkSession, folder: str) -> DataFrame:
    return px.validate_prices(_bronze(spark, folder, PRICES_ENDPOINT))


def flatten_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return bal.flatten_balance_sheets(_bronze(spark, folder, BALANCE_ENDPOINT))


def scrub_none_strings(spark: SparkSession, folder: str) -> DataFrame:
    return bal.scrub_none_strings(_bronze(spark, folder, BALANCE_ENDPOINT))


def type_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return bal.type_balance_sheets(_bronze(spark, folder, BALANCE_ENDPOINT))


def validate_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return bal.validate_balance_sheets(_bronze(spark, folder, BALANCE_ENDPOINT))


def strict_parse(spark: SparkSession, folder: str) -> DataFrame:
    bronze = _bronze(spark, folder)
    return quality.strict_parse(bronze, px.validated_price_entries(bronze), bal.validated_report_rows(bronze))


def price_load_report(spark: SparkSession, folder: str) -> DataFrame:
    bronze = _bronze(spark, folder, PRICES_ENDPOINT)
    return quality.price_load_report(bronze, px.validated_price_entries(bronze))


def balance_load_report(spark: SparkSession, folder: str) -> DataFrame:
    bronze = _bronze(spark, folder, BALANCE_ENDPOINT)
    return quality.balance_load_report(bronze, bal.validated_report_rows(bronze))


# Registry reads


def tracked_stocks(spark: SparkSession, folder: str) -> DataFrame:
    return views.tracked_stocks(_tables(spark, folder).stock_registry)


def stocks_due_prices(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return views.stocks_due_prices(_tables(spark, folder).stock_registry, now)


def stocks_due_balance_sheets(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return views.stocks_due_balance_sheets(_tables(spark, folder).stock_registry, now)


def sync_status_board(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return views.sync_status_board(_tables(spark, folder).stock_registry, now)


# Silver and Gold reads


def prices_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return views.prices_with_stock(t.price_history, t.stock_registry)


def balance_sheets_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return views.balance_sheets_with_stock(t.balance_history, t.stock_registry)


def gold_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return views.gold_latest_prices(t.price_history, t.stock_registry)


def gold_latest_balance_sheets(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return views.gold_latest_balance_sheets(t.balance_history, t.stock_registry)


def gold_balance_sheets_by_period(spark: SparkSession, folder: str, period: str | None = "Annual") -> DataFrame:
    t = _tables(spark, folder)
    return views.gold_balance_sheets_by_period(t.balance_history, t.stock_registry, period)


def recent_prices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = _tables(spark, folder)
    return views.recent_prices(t.price_history, t.stock_registry, n)


def recent_balance_sheets(spark: SparkSession, folder: str, period: str = "Annual", n: int = 10) -> DataFrame:
    t = _tables(spark, folder)
    return views.recent_balance_sheets(t.balance_history, t.stock_registry, period, n)


def peak_price_days(spark: SparkSession, folder: str, ticker: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return views.peak_price_days(t.price_history, t.stock_registry, ticker)


def recent_silver_prices(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    t = _tables(spark, folder)
    return views.recent_silver_prices(t.price_history, t.stock_registry, n)


def recent_silver_balances(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    t = _tables(spark, folder)
    return views.recent_silver_balances(t.balance_history, t.stock_registry, n)


def gold_prices_json(spark: SparkSession, folder: str) -> DataFrame:
    return display.gold_prices_json(gold_latest_prices(spark, folder))


def gold_balance_sheets_json(spark: SparkSession, folder: str, period: str | None = "Annual") -> DataFrame:
    return display.gold_balance_sheets_json(gold_balance_sheets_by_period(spark, folder, period))


def price_display(spark: SparkSession, folder: str) -> DataFrame:
    return display.price_display(gold_latest_prices(spark, folder))


def balance_display(spark: SparkSession, folder: str) -> DataFrame:
    return display.balance_display(gold_latest_balance_sheets(spark, folder))


# Analyses of the stored history


def price_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.price_history_gaps(t.price_history, t.price_archive, t.stock_registry)


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.price_trends(t.price_history, t.price_archive, t.stock_registry)


def daily_market_value(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.daily_market_value(t.price_history, t.price_archive, t.balance_history, t.stock_registry)


def stock_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analysis.stock_risk_report(t.price_history, t.price_archive, t.stock_registry)


def balance_sheet_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analysis.balance_sheet_trends(t.balance_history, t.stock_registry)


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    valid = px.valid_price_rows(px.validated_price_entries(_bronze(spark, folder, PRICES_ENDPOINT)))
    store = Store(spark, new_run_folder(spark, "price_revision_history"))
    store.write_snapshot("price_revisions", history.price_revisions(valid))
    return store.snapshot("price_revisions")


# Audits


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return constraints.constraint_violations(t.stock_registry, t.price_history, t.balance_history, t.api_responses)


# Jobs that write a store


def new_store(spark: SparkSession, folder: str, name: str, *facts: str, new_stocks: bool = False) -> Store:
    """A fresh store seeded with the folder's registry and the fact tables named in ``facts``.

    A job that creates stocks sets ``new_stocks``, so that no new id is one of the
    folder's stored rows, whether these are copied or not.
    """
    t = _tables(spark, folder)
    stored = {"prices": t.price_history, "balances": t.balance_history, "old_prices": t.price_archive}
    ids = stored["prices"].select("stock_id").union(stored["balances"].select("stock_id"))
    store = Store(spark, new_run_folder(spark, name))
    return store.initialize(t.stock_registry, **{fact: stored[fact] for fact in facts}, used_ids=ids if new_stocks else None)


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "bronze_append")
    store.append_bronze(payloads.bronze_rows(_tables(spark, folder).api_responses))
    return store.bronze()


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "quarantine_rows")
    for endpoint in (ingest.PRICES, ingest.BALANCES):
        _, entries = ingest.validated(store, _tables(spark, folder).api_responses, endpoint)
        store.append_quarantine(endpoint.rejects(entries))
    return store.quarantine()


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quarantine_summary(quarantine_rows(spark, folder))


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    store = new_store(spark, folder, "quarantine_resolution")
    prices, balances = [
        service.judged_entries(ingest.validated(store, t.api_responses, e, append_bronze=False)[1], e.api_called)
        for e in (ingest.PRICES, ingest.BALANCES)
    ]
    days = t.price_history.select(*PRICE_KEY).union(t.price_archive.select(*PRICE_KEY))
    stored = service.stored_keys(days, t.stock_registry, PRICES_ENDPOINT).union(
        service.stored_keys(t.balance_history, t.stock_registry, BALANCE_ENDPOINT)
    )
    return service.quarantine_resolution(prices.union(balances), stored)


def _outcomes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """What became of every response, stored per endpoint so that no plan holds both parses."""
    store = new_store(spark, folder, name)
    for endpoint, report in ((PRICES_ENDPOINT, price_load_report), (BALANCE_ENDPOINT, balance_load_report)):
        store.append_outcomes(quality.load_outcomes(_bronze(spark, folder, endpoint), report(spark, folder)))
    return store.outcomes()


def load_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_run_history(_outcomes(spark, folder, "load_run_history"))


def vendor_outages(spark: SparkSession, folder: str) -> DataFrame:
    return service.vendor_outages(_outcomes(spark, folder, "vendor_outages"))


def ingest_prices(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = new_store(spark, folder, "ingest_prices", "prices", new_stocks=True)
    ingest.ingest_prices(store, _tables(spark, folder).api_responses, now)
    return store.prices()


def ingest_balance_sheets(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = new_store(spark, folder, "ingest_balance_sheets", "balances", new_stocks=True)
    ingest.ingest_balance_sheets(store, _tables(spark, folder).api_responses, now)
    return store.balances()


def _resolve_stocks(store: Store, api_responses: DataFrame, now: dt.datetime | None) -> DataFrame:
    """Create or reactivate the stock of every ticker with a valid row from either endpoint."""
    tickers = [_valid_tickers(store, api_responses, endpoint) for endpoint in (ingest.PRICES, ingest.BALANCES)]
    return ingest.resolve(store, tickers[0].union(tickers[1]).distinct(), now)


def _valid_tickers(store: Store, api_responses: DataFrame, endpoint: ingest.Endpoint) -> DataFrame:
    """Tickers with a valid row from one endpoint, stored by themselves so that no plan holds both parses."""
    entries = endpoint.validate(payloads.bronze_rows(api_responses, endpoint.api_called))
    return ingest.stage(store, "tickers", endpoint.valid_rows(entries).select("ticker").distinct())


def _merged(spark: SparkSession, folder: str, name: str, fact: str, now: dt.datetime | None) -> tuple[Store, ingest.LoadResult]:
    """Merge one endpoint's responses into the stored rows, with the ids that both endpoints together give."""
    api_responses = _tables(spark, folder).api_responses
    store = new_store(spark, folder, name, fact, new_stocks=True)
    endpoint, other = (ingest.PRICES, ingest.BALANCES) if fact == "prices" else (ingest.BALANCES, ingest.PRICES)
    bronze, entries = ingest.validated(store, api_responses, endpoint, append_bronze=False)
    tickers = endpoint.valid_rows(entries).select("ticker").union(_valid_tickers(store, api_responses, other)).distinct()
    return store, ingest.load(store, bronze, entries, endpoint, ingest.resolve(store, tickers, now))


def upsert_prices(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return _merged(spark, folder, "upsert_prices", "prices", now)[0].prices()


def upsert_balance_sheets(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return _merged(spark, folder, "upsert_balance_sheets", "balances", now)[0].balances()


def price_merge_changes(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return _merged(spark, folder, "price_merge_changes", "prices", now)[1].changes


def balance_merge_changes(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    return _merged(spark, folder, "balance_merge_changes", "balances", now)[1].changes


def full_sync(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = new_store(spark, folder, "full_sync", "prices", "balances")
    sync.full_sync(store, _tables(spark, folder).api_responses, now)
    return store.gold_prices()


def incremental_price_sync(
    spark: SparkSession, folder: str, now: dt.datetime | None = None, stamp_errors: bool = True
) -> DataFrame:
    store = new_store(spark, folder, "incremental_price_sync", "prices", "balances")
    sync.incremental_price_sync(store, _tables(spark, folder).api_responses, now or DEFAULT_NOW, stamp_errors)
    return store.registry()


def incremental_balance_sync(
    spark: SparkSession, folder: str, now: dt.datetime | None = None, stamp_errors: bool = True
) -> DataFrame:
    store = new_store(spark, folder, "incremental_balance_sync", "balances", new_stocks=True)
    sync.incremental_balance_sync(store, _tables(spark, folder).api_responses, now or DEFAULT_NOW, stamp_errors)
    return store.registry()


def _replayed(spark: SparkSession, folder: str, name: str, prices: bool, balances: bool) -> Store:
    """A store whose Bronze holds the folder's responses and whose facts were
    rebuilt from that Bronze alone."""
    store = new_store(spark, folder, name, new_stocks=True)
    store.append_bronze(payloads.bronze_rows(_tables(spark, folder).api_responses))
    sync.replay(store, prices=prices, balances=balances)
    return store


def replay_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed(spark, folder, "replay_price_history", prices=True, balances=False).prices()


def replay_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed(spark, folder, "replay_balance_history", prices=False, balances=True).balances()


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "gold_refresh", "prices", "balances")
    return sync.gold_refresh(store)


def stock_get_or_create(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = new_store(spark, folder, "stock_get_or_create", new_stocks=True)
    return _resolve_stocks(store, _tables(spark, folder).api_responses, now)


def stock_register(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = new_store(spark, folder, "stock_register")
    return store.write_registry(reg.stock_register(store.registry(), _tables(spark, folder).registry_requests, now))


def stock_untrack(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "stock_untrack")
    return store.write_registry(reg.stock_untrack(store.registry(), _tables(spark, folder).registry_requests))


def apply_registry_requests(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = new_store(spark, folder, "apply_registry_requests")
    return store.write_registry(
        reg.apply_registry_requests(store.registry(), _tables(spark, folder).registry_requests, now)
    )


def mark_price_synced(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    report = price_load_report(spark, folder)
    store = new_store(spark, folder, "mark_price_synced")
    stamped = reg.stamped_tickers(report)
    return store.write_registry(reg.mark_synced(store.registry(), stamped, "last_price_sync_at", now or DEFAULT_NOW))


def mark_balance_synced(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    report = balance_load_report(spark, folder)
    store = new_store(spark, folder, "mark_balance_synced")
    stamped = reg.stamped_tickers(report)
    return store.write_registry(
        reg.mark_synced(store.registry(), stamped, "last_balance_sheet_sync_at", now or DEFAULT_NOW)
    )


def stock_delete_cascade(spark: SparkSession, folder: str, tickers: list[str] | None = None) -> DataFrame:
    store = new_store(spark, folder, "stock_delete_cascade", "prices", "balances")
    store.delete_stocks(reg.deleted_ids(store.registry(), tickers if tickers is not None else ["QJX"]))
    return store.prices()


def archive_bronze(spark: SparkSession, folder: str, before: dt.datetime = upkeep.KEEP_FROM) -> DataFrame:
    store = new_store(spark, folder, "archive_bronze")
    store.append_bronze(payloads.bronze_rows(_tables(spark, folder).api_responses))
    return upkeep.archive_bronze(store, before)


def merge_duplicate_stocks(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    responses = _tables(spark, folder).api_responses
    store = new_store(spark, folder, "merge_duplicate_stocks", "prices", "balances", "old_prices", new_stocks=True)
    ingest.ingest_prices(store, responses, now)
    ingest.ingest_balance_sheets(store, responses, now)
    stocks = upkeep.merge_duplicate_stocks(store).select("stock_id", "ticker")
    return store.prices().join(stocks, "stock_id").select("ticker", "price_date", *PRICE_VALUES)


# Streaming


def _stream(spark: SparkSession, folder: str, name: str, after_batch: streaming.BatchHook | None = None) -> Store:
    store = new_store(spark, folder, name, "prices", "balances")
    if after_batch is streaming.send_price_changes:
        streaming.start_clients(store)
    source = stream_table(spark, folder, "api_responses")
    query = streaming.start_ingest(store, source, store.path("_checkpoint"), after_batch=after_batch)
    streaming.run_to_completion(query)
    return store


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream(spark, folder, "stream_ingest")
    stocks = store.registry().select("stock_id", "ticker")
    return store.prices().join(stocks, "stock_id", "left").select("stock_id", "ticker", "price_date", *PRICE_VALUES)


def stream_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    store = _stream(spark, folder, "stream_dashboard", streaming.dashboard_snapshots)
    return store.snapshot("dashboard_history").orderBy(F.col("ticker").asc(), F.col("price_date").desc())


def stream_sync_state(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    store = _stream(spark, folder, "stream_sync_state", streaming.sync_state_snapshots(now))
    return store.snapshot("gold_data")


def stream_price_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.net_price_changes(_stream(spark, folder, "stream_price_deltas", streaming.send_price_changes))


# Flagship


def latest_prices_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ingest.latest_prices_from_responses(t.api_responses, t.stock_registry, t.price_history)
