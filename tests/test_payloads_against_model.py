"""The payload jobs against the plain-Python statement of the rules, on the
small sample tables (including the one with nulls and repeated rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from folders import table_folder

import rules_model as model
from marketlake import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return table_folder(request.param)


def rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def expected(records, columns):
    return sorted((tuple(r[c] for c in columns) for r in records), key=repr)


def test_classify_payloads(spark, folder):
    want = {r["response_id"]: r["status"] for r in model.distinct_responses(folder)
            for r in [{**r, "status": model.status(r["response_json"])}]}
    got = {r.response_id: r.status for r in jobs.classify_payloads(spark, folder).collect()}
    assert got == want


def test_bronze_rows(spark, folder):
    columns = ["response_id", "api_called", "ticker", "status", "response_json"]
    assert rows(jobs.bronze_append(spark, folder), columns) == expected(model.bronze(folder), columns)


def test_flatten_prices(spark, folder):
    columns = ["response_id", "ticker", "position", "raw_date", "raw_open", "raw_high", "raw_low", "raw_close", "raw_volume"]
    assert rows(jobs.flatten_prices(spark, folder), columns) == expected(model.price_entries(folder), columns)


def test_type_prices(spark, folder):
    columns = ["response_id", "position", "price_date", "open_price", "high_price", "low_price", "close_price", "volume", "type_ok"]
    assert rows(jobs.type_prices(spark, folder), columns) == expected(model.validated_prices(folder), columns)


def test_validate_prices(spark, folder):
    columns = ["response_id", "ticker", "position", "price_date", "reject_reason"]
    assert rows(jobs.validate_prices(spark, folder), columns) == expected(model.validated_prices(folder), columns)


def test_flatten_balance_sheets(spark, folder):
    got = jobs.flatten_balance_sheets(spark, folder)
    columns = got.columns
    assert rows(got, columns) == expected(model.report_rows(folder), columns)


def test_scrub_none_strings(spark, folder):
    got = jobs.scrub_none_strings(spark, folder)
    raw = [c for c in got.columns if c.startswith("raw_")]
    want = sorted(
        (tuple([r["response_id"], r["position"]] + [r["scrubbed"][c] for c in raw]) for r in model.validated_balances(folder)),
        key=repr,
    )
    assert rows(got, ["response_id", "position"] + raw) == want


def test_type_and_validate_balance_sheets(spark, folder):
    typed = jobs.type_balance_sheets(spark, folder)
    columns = typed.columns
    assert rows(typed, columns) == expected(model.validated_balances(folder), columns)
    columns = ["response_id", "period_type", "position", "fiscal_date_ending", "reject_reason"]
    assert rows(jobs.validate_balance_sheets(spark, folder), columns) == expected(model.validated_balances(folder), columns)


def test_price_load_report(spark, folder):
    got = {r.response_id: (r.ticker, r.status, r.rows_loaded, r.rows_rejected, r.outcome)
           for r in jobs.price_load_report(spark, folder).collect()}
    assert got == model.price_load_report(folder)


def test_upsert_prices(spark, folder):
    got = {(r.stock_id, r.price_date): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
           for r in jobs.upsert_prices(spark, folder).collect()}
    assert got == model.merged_prices(folder)


def test_price_merge_changes(spark, folder):
    registry = {r["ticker"]: r["stock_id"] for r in model.load(folder, "stock_registry")}
    touched = {(v["ticker"], v["price_date"]) for v in model.validated_prices(folder) if v["reject_reason"] is None}
    values = ["open_price", "high_price", "low_price", "close_price", "volume"]
    stored = {(p["stock_id"], p["price_date"]): tuple(p[c] for c in values) for p in model.load(folder, "price_history")}
    merged = model.merged_prices(folder)
    want = {}
    for key in ((registry[ticker], day) for ticker, day in touched if ticker in registry):
        want[key] = "inserted" if key not in stored else "updated" if stored[key] != merged[key] else "unchanged"
    got = {(r.stock_id, r.price_date): r.change for r in jobs.price_merge_changes(spark, folder).collect()}
    assert len(got) == len(touched)
    assert {key: change for key, change in got.items() if key[0] in registry.values()} == want
    assert {change for key, change in got.items() if key not in want} <= {"inserted"}


def test_mark_price_synced(spark, folder):
    handled = {r[0] for r in model.price_load_report(folder).values() if r[4] in ("LOADED", "API_ERROR")}
    now = dt.datetime(2024, 7, 1, 6)
    stamps = {r["stock_id"]: r["last_price_sync_at"] for r in model.load(folder, "stock_registry")}
    want = {
        r["stock_id"]: now if r["ticker"] in handled else stamps[r["stock_id"]] and stamps[r["stock_id"]].replace(tzinfo=None)
        for r in model.load(folder, "stock_registry")
    }
    assert {r.stock_id: r.last_price_sync_at for r in jobs.mark_price_synced(spark, folder).collect()} == want


def _version(v):
    return v["extracted_at"] is not None, v["extracted_at"] or 0, v["response_id"]


def test_price_revision_history(spark, folder):
    values = ["open_price", "high_price", "low_price", "close_price", "volume"]
    entries = {}
    for v in sorted((v for v in model.validated_prices(folder) if v["reject_reason"] is None), key=_version):
        known = entries.setdefault((v["ticker"], v["price_date"]), [])
        row = tuple(v[c] for c in values)
        if not known or known[-1] != row:
            known.append(row)
    got = {}
    for r in jobs.price_revision_history(spark, folder).orderBy("revision").collect():
        got.setdefault((r.ticker, r.price_date), []).append(tuple(r[c] for c in values))
    assert got == entries


def test_latest_prices_from_responses(spark, folder):
    got = {r.ticker: (r.price_date, r.close_price, r.volume) for r in jobs.latest_prices_from_responses(spark, folder).collect()}
    tickers = {r["stock_id"]: r["ticker"] for r in model.load(folder, "stock_registry")}
    merged, want = model.merged_prices(folder), {}
    for (stock, day), row in merged.items():
        if stock in tickers and (tickers[stock] not in want or day > want[tickers[stock]][0]):
            want[tickers[stock]] = (day, row[3], row[4])
    assert {t: v for t, v in got.items() if t in tickers.values()} == want


def test_load_run_history(spark, folder):
    got = jobs.load_run_history(spark, folder).where("api_called = 'TIME_SERIES_DAILY'").collect()
    report = model.price_load_report(folder)
    assert sum(r.responses for r in got) == len(report)
    assert sum(r.rows_loaded for r in got) == sum(r[2] for r in report.values())
    assert {r.ticker for r in got if r.outcome == "LOADED"} == {r[0] for r in report.values() if r[4] == "LOADED"}
    assert all(r.reason is None for r in got if r.outcome == "LOADED")
