"""Outages and the fate of rejected entries against plain Python over the sample tables."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from folders import table_folder

import rules_model as model
from marketlake import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return table_folder(request.param)


def naive(time):
    return time and time.replace(tzinfo=None)


def version(row):
    return row["extracted_at"] is not None, row["extracted_at"] or 0, row["response_id"], row["position"]


def balance_outcomes(folder):
    return {r["response_id"]: "API_ERROR" if r["status"] == "ERROR" else "LOADED"
            for r in model.bronze(folder) if r["api_called"] == "BALANCE_SHEET"}


def test_vendor_outages(spark, folder):
    outcomes = {i: r[4] for i, r in model.price_load_report(folder).items()} | balance_outcomes(folder)
    sources = {}
    for r in model.bronze(folder):
        place = (r["extracted_at"] is not None, r["extracted_at"] or 0, r["response_id"])
        sources.setdefault((r["api_called"], r["ticker"]), []).append((place, naive(r["extracted_at"]), outcomes[r["response_id"]]))
    want = []
    for source, responses in sources.items():
        runs = [(ok, list(run)) for ok, run in groupby(sorted(responses), key=lambda r: r[2] == "LOADED")]
        outages = [(run, runs[i + 1][1][0] if i + 1 < len(runs) else None) for i, (ok, run) in enumerate(runs) if not ok]
        for number, (run, end) in enumerate(outages, 1):
            want.append((*source, number, len(run), run[0][1], end and end[1], end is None, run[-1][2]))
    got = [tuple(r) for r in jobs.vendor_outages(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[3] > 1 for r in got)


def test_quarantine_resolution(spark, folder):
    tickers = {r["stock_id"]: r["ticker"] for r in model.load(folder, "stock_registry")}
    stored = {(tickers.get(r["stock_id"]), None, r["price_date"])
              for t in ("price_history", "price_archive") for r in model.load(folder, t)}
    stored |= {(tickers.get(r["stock_id"]), r["period_type"], r["fiscal_date_ending"]) for r in model.load(folder, "balance_history")}
    entries = [("TIME_SERIES_DAILY", (v["ticker"], None, v["price_date"]), v) for v in model.validated_prices(folder)]
    entries += [("BALANCE_SHEET", (v["ticker"], v["period_type"], v["fiscal_date_ending"]), v) for v in model.validated_balances(folder)]
    valid = {}
    for api, key, v in entries:
        if v["reject_reason"] is None:
            valid.setdefault((api, key), []).append(version(v))
    want = []
    for api, key, v in entries:
        if v["reject_reason"] is None:
            continue
        others = valid.get((api, key), [])
        newer = [o for o in others if o > version(v)]
        state = ("undated" if key[2] is None else "repaired" if newer else "outdated" if others or key in stored else "missing")
        by = min(newer)[2] if state == "repaired" else None
        want.append((v["response_id"], v["position"], api, key[0], key[1], key[2], v["reject_reason"], state, by))
    got = [tuple(r) for r in jobs.quarantine_resolution(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[7] for r in got} >= {"undated", "repaired"}
