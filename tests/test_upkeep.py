"""Archiving of raw responses and merging of stocks that exist twice."""

from __future__ import annotations

import datetime as dt

import pytest
from folders import table_folder
from pyspark.sql import functions as F

import rules_model as model
from marketlake import jobs
from marketlake.operators import payloads
from marketlake.plans import ingest, sync, upkeep
from marketlake.session import new_run_folder
from marketlake.sources.tables import Tables
from marketlake.store import Store


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_archived_responses_supply_nothing(spark, name):
    folder = table_folder(name)
    newest = {}
    entries = [(("prices", v["ticker"], v["price_date"]), v) for v in model.validated_prices(folder)]
    entries += [(("balances", v["ticker"], v["fiscal_date_ending"], v["period_type"]), v) for v in model.validated_balances(folder)]
    for key, v in entries:
        if v["reject_reason"] is None:
            version = (v["extracted_at"] is not None, v["extracted_at"] or 0, v["response_id"], v["position"])
            newest[key] = max(newest.get(key, version), version)
    supplied = {}
    for version in newest.values():
        supplied[version[2]] = supplied.get(version[2], 0) + 1
    want = []
    for r in model.bronze(folder):
        n, time = supplied.get(r["response_id"], 0), r["extracted_at"] and r["extracted_at"].replace(tzinfo=None)
        live = n > 0 or (time is not None and time >= dt.datetime(2024, 7, 1))
        want.append((r["response_id"], r["api_called"], r["ticker"], n, "live" if live else "archive"))
    assert rows(jobs.archive_bronze(spark, folder)) == sorted(want, key=repr)


def test_archive_keeps_replays_and_survives_reruns(spark, sf001):
    tables = Tables(spark, sf001)
    store = jobs.new_store(spark, sf001, "archive-rerun", new_stocks=True)
    landed = payloads.bronze_rows(tables.api_responses)
    store.append_bronze(landed)
    everything = rows(store.bronze())
    first = rows(upkeep.archive_bronze(store))
    live, archived = rows(store.bronze()), rows(store.archived_bronze())
    assert archived and sorted(live + archived, key=repr) == everything
    # Neither a second run nor the same responses landed again change a table.
    store.append_bronze(landed)
    folder = store.snapshot("bronze_folder").first()
    assert rows(upkeep.archive_bronze(store)) == first
    assert (store.snapshot("bronze_folder").first(), rows(store.bronze()), rows(store.archived_bronze())) == (folder, live, archived)
    # A stop after the copy to the archive: the responses are still in Bronze, and the next run moves them.
    stopped = Store(spark, new_run_folder(spark, "archive-stop")).initialize(tables.stock_registry)
    stopped.append_bronze(landed)
    moved = store.archived_bronze().withColumn("extract_date", F.to_date("extracted_at"))
    moved.write.partitionBy("api_called", "extract_date").parquet(stopped.path("bronze_archive"))
    assert rows(upkeep.archive_bronze(stopped)) == first
    assert (rows(stopped.bronze()), rows(stopped.archived_bronze())) == (live, archived)
    sync.replay(store)
    assert rows(store.prices()) == rows(jobs.replay_price_history(spark, sf001))


def test_merged_stocks_keep_every_row(spark, sf001):
    store = jobs.new_store(spark, sf001, "duplicates", "prices", "balances", "old_prices", new_stocks=True)
    responses = Tables(spark, sf001).api_responses
    # Made up for the test: a few stocks also exist under a ticker with a space before it.
    registry = store.registry()
    twins = registry.where("stock_id % 3 = 0").withColumn("stock_id", F.col("stock_id") + 10**6)
    twins = twins.withColumn("ticker", F.concat(F.lit(" "), "ticker")).withColumn("should_fetch", F.lit(True))
    store.write_registry(registry.union(twins))
    ingest.ingest_prices(store, responses.withColumn("ticker", F.when(F.col("response_id") % 2 == 0, F.concat(F.lit(" "), "ticker")).otherwise(F.col("ticker"))))
    before = store.registry().collect()
    stocks = {}
    for r in sorted(before):
        stocks.setdefault(r.ticker.strip(" "), []).append(r)
    new_id = {r.stock_id: same[0].stock_id for same in stocks.values() for r in same}
    want = {}
    for r in store.prices_versioned().collect():
        v = r["_version"]
        version = (v["class"], v.extracted_at or dt.datetime.min, v.response_id or 0, v.position or 0, -r.stock_id)
        key = (new_id.get(r.stock_id, r.stock_id), r.price_date)
        want[key] = max(want.get(key, (version,)), (version, r.open_price, r.high_price, r.low_price, r.close_price, r.volume))
    old = {(new_id.get(r.stock_id, r.stock_id), r.price_date) for r in store.old_prices().collect()}

    upkeep.merge_duplicate_stocks(store)
    got = rows(store.prices())
    assert got == sorted((k + v[1:] for k, v in want.items()), key=repr)
    assert {(r.stock_id, r.price_date) for r in store.old_prices().collect()} == old
    merged = {r.ticker: r for r in store.registry().collect()}
    assert len(merged) < len(before) and merged.keys() == stocks.keys()
    for ticker, same in stocks.items():
        assert (merged[ticker].stock_id, merged[ticker].company_name) == (same[0].stock_id, same[0].company_name)
        assert bool(merged[ticker].should_fetch) == any(r.should_fetch for r in same)
    removed = set(new_id) - set(new_id.values())
    for facts in (store.prices(), store.balances(), store.old_prices()):
        assert not removed & {r.stock_id for r in facts.select("stock_id").distinct().collect()}

    years = rows(store.snapshot("prices_years"))
    upkeep.merge_duplicate_stocks(store)
    assert (rows(store.prices()), rows(store.snapshot("prices_years"))) == (got, years)
