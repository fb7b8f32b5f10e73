"""Jobs that write a store: reruns, replays, streams, snapshots and deletes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import payloads
from marketlake.plans import ingest, sync
from marketlake.session import new_run_folder
from marketlake.sources.tables import Tables, stream_table
from marketlake.store import Store


def of_known_stocks(tables, df):
    """Rows of stocks registered before the loads.

    Stocks created by a load take ids max(stock_id) + 1, + 2, … per run, so two
    runs that meet new tickers in another order give them other ids (and an
    orphan row whose id a new stock takes joins that stock). Rows of stocks
    that existed before do not depend on the order.
    """
    known = tables.stock_registry.select("stock_id")
    return sorted(map(tuple, df.join(known, "stock_id", "left_semi").collect()))



@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def fresh(spark, tables, name, with_facts=True):
    store = Store(spark, new_run_folder(spark, name))
    if with_facts:
        return store.initialize(tables.stock_registry, tables.price_history, tables.balance_history)
    # New stocks get ids above those of the stored facts, whether the store holds these or not.
    used = tables.price_history.select("stock_id").union(tables.balance_history.select("stock_id"))
    return store.initialize(tables.stock_registry, used_ids=used)


def test_rerun_changes_nothing(spark, tables):
    store = fresh(spark, tables, "rerun")
    ingest.ingest_prices(store, tables.api_responses)
    ingest.ingest_balance_sheets(store, tables.api_responses)
    first = (store.bronze().count(), store.quarantine().count(), sorted(map(tuple, store.prices().collect())),
             sorted(map(tuple, store.registry().collect())))
    years = [sorted(map(tuple, store.snapshot(name).collect())) for name in ("prices_years", "balances_years")]
    again = ingest.ingest_prices(store, tables.api_responses)
    ingest.ingest_balance_sheets(store, tables.api_responses)
    assert {r.change for r in again.changes.select("change").distinct().collect()} == {"unchanged"}
    assert years == [sorted(map(tuple, store.snapshot(name).collect())) for name in ("prices_years", "balances_years")]
    second = (store.bronze().count(), store.quarantine().count(), sorted(map(tuple, store.prices().collect())),
              sorted(map(tuple, store.registry().collect())))
    assert first == second
    assert store.bronze().select("response_id").distinct().count() == store.bronze().count()
    assert store.bronze().count() == payloads.bronze_rows(tables.api_responses).count()


def test_split_loads_equal_one_load(spark, tables):
    whole = fresh(spark, tables, "whole")
    ingest.ingest_prices(whole, tables.api_responses)
    split = fresh(spark, tables, "split")
    api = tables.api_responses
    for part in (2, 0, 1):  # out of order
        ingest.ingest_prices(split, api.where(F.col("response_id") % 3 == part))
    assert of_known_stocks(tables, split.prices()) == of_known_stocks(tables, whole.prices())


@pytest.mark.parametrize("endpoint", ["prices", "balances"])
def test_replay_equals_loading_into_empty_tables(spark, tables, endpoint):
    empty = fresh(spark, tables, "empty", with_facts=False)
    if endpoint == "prices":
        replayed = jobs.replay_price_history(spark, tables.folder)
        ingest.ingest_prices(empty, tables.api_responses)
        loaded = empty.prices()
    else:
        replayed = jobs.replay_balance_history(spark, tables.folder)
        ingest.ingest_balance_sheets(empty, tables.api_responses)
        loaded = empty.balances()
    assert sorted(map(tuple, replayed.collect()), key=repr) == sorted(map(tuple, loaded.collect()), key=repr)


def test_gold_snapshot_is_replaced_whole(spark, tables):
    store = fresh(spark, tables, "gold")
    before = sync.gold_refresh(store)
    old = sorted(map(tuple, before.collect()))
    ingest.ingest_prices(store, tables.api_responses)
    assert sorted(map(tuple, store.gold_prices().collect())) == old  # not refreshed yet
    after = sorted(map(tuple, sync.gold_refresh(store).collect()))
    assert after == sorted(map(tuple, jobs.views.gold_latest_prices(store.prices(), store.registry()).collect()))


def test_incremental_price_sync_stamps_due_stocks(spark, tables):
    now = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
    store = fresh(spark, tables, "incremental")
    due_before = {r.ticker for r in jobs.views.stocks_due_prices(store.registry(), now).collect()}
    result = sync.incremental_price_sync(store, tables.api_responses, now)
    report = result.prices.report
    handled = {r.ticker for r in report.where(F.col("outcome").isin("LOADED", "API_ERROR")).collect()}
    after = {r.ticker: r.last_price_sync_at for r in store.registry().collect()}
    stamped = {t for t, ts in after.items() if ts is not None and ts.replace(tzinfo=None) == now.replace(tzinfo=None)}
    assert stamped == due_before & handled
    still_due = {r.ticker for r in jobs.views.stocks_due_prices(store.registry(), now).collect()}
    assert still_due == due_before - handled


def test_delete_cascade(spark, tables):
    out = jobs.stock_delete_cascade(spark, tables.folder, ["qjx"])
    reg = tables.stock_registry
    gone = [r.stock_id for r in reg.where(F.col("ticker") == "QJX").collect()]
    expected = tables.price_history.where(~F.col("stock_id").isin(gone))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_reads_every_file_of_a_table(spark, tables, sf001):
    folder = tempfile.mkdtemp(prefix="parts-")
    tables.api_responses.repartition(3).write.parquet(os.path.join(folder, "api_responses.parquet"))
    read = stream_table(spark, folder, "api_responses")
    counted = []
    query = read.writeStream.foreachBatch(lambda rows, _: counted.append(rows.count())).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(counted) == tables.api_responses.count()


def test_stores_on_one_folder_see_each_others_writes(spark, tables):
    one = fresh(spark, tables, "shared", with_facts=False)
    other = Store(spark, one.root)
    for store, seen_by, n in ((one, other, 1), (other, one, 2), (one, other, 3)):
        store.write_snapshot("notes", spark.createDataFrame([(n,)], "n int"))
        assert [r.n for r in seen_by.snapshot("notes").collect()] == [n]


def test_full_sync_keeps_count_and_outcomes(spark, tables):
    store = fresh(spark, tables, "full")
    result = sync.full_sync(store, tables.api_responses)
    tracked = tables.stock_registry.where("should_fetch").count()
    assert result.stocks == tracked == store.snapshot("synced_stocks").first().stocks
    assert store.outcomes().count() == store.bronze().count() == store.outcomes().select("response_id").distinct().count()
