"""Fetching with a shared call rate and repeated tasks, and the whole sync, from a vendor made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import time

import pytest
from folders import table_folder
from pyspark.sql import functions as F

from marketlake.plans import sync
from marketlake.session import new_run_folder
from marketlake.sources.fetch import next_slot, payload_fetch
from marketlake.sources.tables import Tables
from marketlake.store import Store

# Workers do not import this file, so the vendor is made inside functions.


def test_slots_of_tasks_never_meet():
    calls = []
    for task in range(3):
        now = 100.0 + 7.3 * task  # tasks start late
        for _ in range(5):
            slot = next_slot(now, 100.0, 0.5, task, 3)
            assert slot >= now and abs((slot - 100.0) / 0.5 % 3 - task) < 1e-6
            calls.append(slot)
            now = slot + 0.01
    calls.sort()
    assert all(b - a > 0.49 for a, b in zip(calls, calls[1:]))


def test_calls_keep_their_distance_and_are_not_repeated(spark, tmp_path):
    log, interval = str(tmp_path / "calls"), 0.15
    requests = spark.createDataFrame([(f"T{i}", "BALANCE_SHEET") for i in range(8)], "ticker string, api_called string")

    def fetch(ticker, api_called):
        with open(log, "a") as file:
            file.write(f"{time.time()} {ticker}\n")
        if ticker == "T3":
            raise TimeoutError("no answer")
        return json.dumps({"symbol": ticker})

    answers = f"file://{tmp_path}/answers"
    for expected in (8, 9):  # the second time, as in a repeated task, only the failed call is made again
        got = payload_fetch(requests, fetch, answers, parallelism=3, min_interval=interval).collect()
        assert {r.ticker: r.fetch_error for r in got} == {f"T{i}": None if i != 3 else "TimeoutError: no answer" for i in range(8)}
        assert all(r.response_json == json.dumps({"symbol": r.ticker}) for r in got if r.ticker != "T3")
        with open(log) as file:
            calls = [line.split() for line in file]
        assert len(calls) == expected
        times = sorted(float(t) for t, _ in calls)
        assert min(b - a for a, b in zip(times, times[1:])) > 0.7 * interval
    assert len(glob.glob(f"{tmp_path}/answers/*.json")) == 7


@pytest.fixture(scope="module")
def synced(spark):
    t = Tables(spark, table_folder("sf0.001"))
    store = Store(spark, new_run_folder(spark, "vendor")).initialize(t.stock_registry, t.price_history, t.balance_history)
    tickers = sorted(r.ticker for r in t.stock_registry.where("should_fetch").collect())
    kinds = {ticker: ("fails", "limited", "empty", "good")[i % 4] for i, ticker in enumerate(tickers)}

    def fetch(ticker, api_called):
        kind = kinds[ticker]
        if kind == "fails":
            raise ConnectionError(ticker)
        if kind == "limited":
            return json.dumps({"Note": "too many calls"})
        if api_called == "BALANCE_SHEET":
            reports = [{"fiscalDateEnding": "2024-03-31", "reportedCurrency": "USD"}, {"fiscalDateEnding": "soon"}]
            return json.dumps({"symbol": ticker, "annualReports": reports if kind == "good" else []})
        day = {"1. open": "1", "2. high": "3", "3. low": "1", "4. close": "2.5", "5. volume": "7"}
        return json.dumps({"Time Series (Daily)": {"2024-06-30": day, "2024-06-31": day} if kind == "good" else {}})

    report = {(r.ticker, r.api_called): tuple(r)[2:] for r in sync.vendor_sync(store, fetch).collect()}
    return t, store, kinds, report


def test_every_request_is_reported(synced):
    _, store, kinds, report = synced
    want = {}
    for ticker, kind in kinds.items():
        for endpoint in ("TIME_SERIES_DAILY", "BALANCE_SHEET"):
            if kind in ("fails", "limited"):
                want[ticker, endpoint] = ("FETCH_FAILED" if kind == "fails" else "API_ERROR", 0, 0)
            elif kind == "good":
                want[ticker, endpoint] = ("LOADED", 1, 1)
            else:
                want[ticker, endpoint] = ("LOADED" if endpoint == "BALANCE_SHEET" else "NO_VALID_ROWS", 0, 0)
    assert {k: v[:3] for k, v in report.items()} == want
    assert all((reason is None) == (outcome == "LOADED") for outcome, _, _, reason in report.values())
    assert store.snapshot("synced_stocks").first().stocks == len(kinds)


def test_answers_are_stored_and_loaded(synced):
    t, store, kinds, _ = synced
    answered = [ticker for ticker, kind in kinds.items() if kind != "fails"]
    bronze = store.bronze().collect()
    assert sorted(r.ticker for r in bronze) == sorted(answered * 2)
    assert {r.extracted_at for r in bronze} == {dt.datetime(2024, 7, 1, 6)}
    new_day = store.gold_prices().where(F.col("price_date") == "2024-06-30").collect()
    assert {r.ticker for r in new_day} == {ticker for ticker, kind in kinds.items() if kind == "good"}
    assert store.quarantine().count() == 2 * len(new_day)
    stamps = ["stock_id", "last_price_sync_at", "last_balance_sheet_sync_at"]
    assert sorted(map(str, store.registry().select(*stamps).collect())) == sorted(map(str, t.stock_registry.select(*stamps).collect()))
