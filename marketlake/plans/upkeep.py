"""Upkeep of a store: old raw responses move to an archive, stocks that exist twice become one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import now_literal
from marketlake.operators.merge import response_version
from marketlake.operators.registry import merged_registry, renumbered_stocks
from marketlake.plans.ingest import BALANCES, PRICES, Endpoint, stage
from marketlake.store import Store

KEEP_FROM = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def rows_supplied(store: Store, endpoint: Endpoint) -> DataFrame:
    """How many keys of an endpoint's fact table have their newest valid entry in each response; others are left out."""
    key = ["ticker", *[c for c in endpoint.key if c != "stock_id"]]
    bronze = store.bronze().where(F.col("api_called") == endpoint.api_called)
    newest = endpoint.valid_rows(endpoint.validate(bronze)).groupBy(*key).agg(F.max(response_version()).alias("newest"))
    counts = newest.groupBy("newest.response_id").agg(F.count("*").alias("rows_supplied"))
    return stage(store, f"supplied-{endpoint.api_called}", counts)


def archive_bronze(store: Store, before: dt.datetime = KEEP_FROM) -> DataFrame:
    """Move responses from before a time to the archive, unless a price or balance sheet still comes from them.

    A replay of what stays in Bronze gives the same facts as one of all responses. Those without
    a time count as old. Returns one row per response of both tables: ``response_id, api_called, ticker,
    rows_supplied, tier``. No load may write to the store meanwhile. After a stop, run it again.
    """
    supplied = rows_supplied(store, PRICES).union(rows_supplied(store, BALANCES))
    recent = F.coalesce(F.col("extracted_at") >= now_literal(before), F.lit(False))
    live = store.bronze().select("response_id", "api_called", "ticker", "extracted_at").join(supplied, "response_id", "left")
    needed = F.col("rows_supplied").isNotNull() | recent
    columns = ["response_id", "api_called", "ticker", F.coalesce("rows_supplied", F.lit(0)).alias("rows_supplied")]
    tiers = stage(store, "tiers", live.select(*columns, F.when(needed, "live").otherwise("archive").alias("tier")))
    store.archive_bronze(tiers.where(F.col("tier") == "archive").select("response_id"))
    archived = store.archived_bronze().select("response_id", "api_called", "ticker", F.lit(0).cast("long"), F.lit("archive"))
    return tiers.where(F.col("tier") == "live").union(archived)


def merge_duplicate_stocks(store: Store) -> DataFrame:
    """Make one stock of those whose tickers differ only in spaces around them, with all their stored rows.

    Returns the new registry. The registry is written last, so that a run after a stop finds the same stocks again.
    """
    registry = store.registry()
    moves = stage(store, "renumbered", renumbered_stocks(registry))
    store.renumber_stocks(moves)
    return store.write_registry(merged_registry(registry))
