"""Whole loads: responses -> Bronze -> validated rows -> Silver, over all tickers.

One run handles every response of a batch at once. The batch is landed in
Bronze first (so a retry never fetches or lands twice), its entries are
validated once and staged, and every later step reads the staged rows:
rejects go to quarantine, tickers with valid data are resolved in the
registry, valid rows merge into the fact table, and a per-response report is
produced. Rerunning the same batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.tickers import default_company_name
from marketlake.operators import balances as bal
from marketlake.operators import payloads, quality
from marketlake.operators import prices as px
from marketlake.operators import registry as reg
from marketlake.operators.merge import incoming_rows
from marketlake.schemas import BALANCE_ENDPOINT, BALANCE_KEY, BALANCE_VALUES, PRICE_KEY, PRICE_VALUES, PRICES_ENDPOINT
from marketlake.store import Store


@dataclass(frozen=True)
class Endpoint:
    """How the responses of one endpoint are validated, reported and merged."""

    api_called: str
    validate: Callable[[DataFrame], DataFrame]
    valid_rows: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame]
    report: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[Store, DataFrame], DataFrame]
    key: list[str]
    values: list[str]


PRICES = Endpoint(
    PRICES_ENDPOINT, px.validated_price_entries, px.valid_price_rows, quality.price_rejects,
    quality.price_load_report, Store.merge_prices, PRICE_KEY, PRICE_VALUES,
)
BALANCES = Endpoint(
    BALANCE_ENDPOINT, bal.validated_report_rows, bal.valid_balance_rows, quality.balance_rejects,
    quality.balance_load_report, Store.merge_balances, BALANCE_KEY, BALANCE_VALUES,
)


@dataclass
class LoadResult:
    """What one load did: a report and the stored outcome per response, and the change of every touched row."""

    report: DataFrame
    outcomes: DataFrame
    changes: DataFrame


def stage(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back, so later steps do not recompute it."""
    path = store.path(f"_staging/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def land(store: Store, responses: DataFrame, append: bool = True) -> DataFrame:
    """The Bronze rows of ``responses``; appended to Bronze unless ``append`` is false."""
    rows = payloads.bronze_rows(responses)
    if append:
        return store.append_bronze(rows)
    return stage(store, "bronze-replay", rows)


def resolve(store: Store, tickers: DataFrame, now: dt.datetime | None, reactivate: bool = True) -> DataFrame:
    """Registry after creating, or reactivating, the stocks of ``tickers``; committed and re-read."""
    current = store.registry()
    if reactivate:
        updated = reg.stock_get_or_create(current, tickers, now, store.snapshot("used_ids"))
    else:
        new = tickers.select("ticker", F.concat(F.col("ticker"), F.lit(" Inc")).alias("company_name"))
        updated = reg.add_new_stocks(current, new, now, store.snapshot("used_ids"))
    return store.write_registry(updated)


def validated(store: Store, responses: DataFrame, endpoint: Endpoint, append_bronze: bool = True) -> tuple[DataFrame, DataFrame]:
    """The endpoint's responses as Bronze rows, and their entries with a verdict on each; both are stored."""
    bronze = land(store, responses.where(F.col("api_called") == endpoint.api_called), append_bronze)
    return bronze, stage(store, f"validated-{endpoint.api_called}", endpoint.validate(bronze))


def load(store: Store, bronze: DataFrame, entries: DataFrame, endpoint: Endpoint, registry: DataFrame) -> LoadResult:
    """Quarantine, report and merge entries that ``validated`` returned, for the stocks of ``registry``."""
    store.append_quarantine(endpoint.rejects(entries))
    report = stage(store, f"report-{endpoint.api_called}", endpoint.report(bronze, entries))
    outcomes = stage(store, f"outcomes-{endpoint.api_called}", quality.load_outcomes(bronze, report))
    store.append_outcomes(outcomes)
    incoming = incoming_rows(endpoint.valid_rows(entries), registry, endpoint.key, endpoint.values)
    return LoadResult(report=report, outcomes=outcomes, changes=endpoint.merge(store, incoming))


def _ingest(
    store: Store, responses: DataFrame, endpoint: Endpoint, now: dt.datetime | None, append_bronze: bool, reactivate: bool
) -> LoadResult:
    bronze, entries = validated(store, responses, endpoint, append_bronze)
    registry = resolve(store, endpoint.valid_rows(entries).select("ticker").distinct(), now, reactivate)
    return load(store, bronze, entries, endpoint, registry)


def ingest_prices(
    store: Store, responses: DataFrame, now: dt.datetime | None = None, append_bronze: bool = True, reactivate: bool = True
) -> LoadResult:
    """Daily-price load of every TIME_SERIES_DAILY response in ``responses``."""
    return _ingest(store, responses, PRICES, now, append_bronze, reactivate)


def ingest_balance_sheets(
    store: Store, responses: DataFrame, now: dt.datetime | None = None, append_bronze: bool = True, reactivate: bool = True
) -> LoadResult:
    """Balance-sheet load of every BALANCE_SHEET response in ``responses``."""
    return _ingest(store, responses, BALANCES, now, append_bronze, reactivate)


def latest_prices_from_responses(
    responses: DataFrame, registry: DataFrame, prices: DataFrame
) -> DataFrame:
    """The latest valid price of every stock once all responses are merged.

    The result of a price load and a Gold refresh as one lazy plan, with nothing
    written. The newest day of a ticker, and on that day the newest version, is the
    maximum of one struct, so stored rows and valid entries meet in one aggregate.
    """
    bronze = payloads.bronze_rows(responses, PRICES_ENDPOINT)
    valid = px.valid_price_rows(px.validated_price_entries(bronze))
    version = ["extracted_at", "response_id", "position"]
    stored = prices.join(registry.select("stock_id", "ticker"), "stock_id").select(
        "ticker",
        F.struct("price_date", *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in version], *PRICE_VALUES).alias("row"),
    )
    incoming = valid.select("ticker", F.struct("price_date", *version, *PRICE_VALUES).alias("row"))
    latest = stored.union(incoming).groupBy("ticker").agg(F.max("row").alias("row"))
    name = F.coalesce("company_name", default_company_name(F.col("ticker"))).alias("company_name")
    return latest.join(registry.select("ticker", "company_name"), "ticker", "left").select(
        "ticker", name, "row.price_date", *[f"row.{c}" for c in PRICE_VALUES]
    )
