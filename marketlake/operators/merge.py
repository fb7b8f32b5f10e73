"""Idempotent, order-independent merges of validated rows into the fact tables.

Every stored row carries a hidden version ``_version = (class, extracted_at,
response_id, position)``: class 0 for rows stored before any tracked load,
1 for rows from a response without an extraction time, 2 otherwise. Per key
the row of greatest version wins, whole (a new NULL erases an old value; no
column-wise filling). Merging the same input twice, or in any order or split,
therefore gives the same table.

The merge is one aggregation: stored and incoming rows are unioned and
grouped by key with ``max(struct(version, values))``. Incoming duplicates of
a hot key (a ticker re-delivered many times) are combined map-side before the
shuffle, so no key's rows gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import BALANCE_KEY, BALANCE_VALUES, PRICE_KEY, PRICE_VALUES

VERSION = "_version"
STORED_CLASS = 0


def stored_version() -> Column:
    """The version of rows that were stored before any tracked load."""
    return F.struct(
        F.lit(STORED_CLASS).alias("class"),
        F.lit(None).cast("timestamp").alias("extracted_at"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(None).cast("int").alias("position"),
    )


def response_version() -> Column:
    """The version of an incoming row: its response's extraction time (NULL
    ranking below any time), then response id, then position in the payload."""
    return F.struct(
        F.when(F.col("extracted_at").isNull(), F.lit(1)).otherwise(F.lit(2)).alias("class"),
        F.col("extracted_at").alias("extracted_at"),
        F.col("response_id").alias("response_id"),
        F.col("position").alias("position"),
    )


def with_stored_version(df: DataFrame) -> DataFrame:
    """Give rows without a version the lowest one."""
    if VERSION in df.columns:
        return df
    return df.withColumn(VERSION, stored_version())


def incoming_rows(valid: DataFrame, registry: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Valid rows with their stock id (by ticker) and version."""
    stocks = registry.select("ticker", "stock_id")
    return valid.join(stocks, "ticker", "inner").select(*key, *values, response_version().alias(VERSION))


def newer_keys(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose newest incoming row is newer than the stored one, or that are not stored; only keys and versions are read."""
    versions = stored.select(*key, F.col(VERSION).alias("was"), F.lit(None).cast(incoming.schema[VERSION].dataType).alias("now"))
    versions = versions.union(incoming.select(*key, F.lit(None).cast(stored.schema[VERSION].dataType), F.col(VERSION)))
    newest = versions.groupBy(*key).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    return newest.where(F.col("now").isNotNull() & (F.col("was").isNull() | (F.col("now") > F.col("was")))).select(*key)


def merge_with_changes(stored: DataFrame, incoming: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Per key: the winning row (key, values, _version) plus ``_change``.

    ``_change`` is NULL for keys without incoming rows, else 'inserted' (key not
    stored before), 'updated' (any value differs, NULL-safe) or 'unchanged'.
    """
    stored = with_stored_version(stored).select(*key, *values, VERSION).withColumn("_stored", F.lit(True))
    incoming = incoming.select(*key, *values, VERSION).withColumn("_stored", F.lit(False))
    payload = [F.col(v) for v in values]
    grouped = stored.unionByName(incoming).groupBy(*key).agg(
        F.max(F.struct(F.col(VERSION), *payload)).alias("_best"),
        F.max(F.when(F.col("_stored"), F.struct(*payload))).alias("_old"),
        F.max(F.when(~F.col("_stored"), F.lit(True))).alias("_touched"),
    )
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"_best.{v}").eqNullSafe(F.col(f"_old.{v}"))
    change = (
        F.when(F.col("_touched").isNull(), F.lit(None).cast("string"))
        .when(F.col("_old").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return grouped.select(
        *key, *[F.col(f"_best.{v}").alias(v) for v in values], F.col(f"_best.{VERSION}").alias(VERSION),
        change.alias("_change"),
    )


def merge(stored: DataFrame, incoming: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The merged table (key, values, _version), one row per key."""
    return merge_with_changes(stored, incoming, key, values).drop("_change")


def changes(merged_with_changes: DataFrame, key: list[str]) -> DataFrame:
    """key and ``change`` for every key that had an incoming row."""
    return merged_with_changes.where(F.col("_change").isNotNull()).select(*key, F.col("_change").alias("change"))


def merge_prices(stored: DataFrame, valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge valid price rows into stored prices (with versions)."""
    return merge(stored, incoming_rows(valid, registry, PRICE_KEY, PRICE_VALUES), PRICE_KEY, PRICE_VALUES)


def merge_balances(stored: DataFrame, valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Merge valid balance reports into stored balance sheets (with versions)."""
    return merge(stored, incoming_rows(valid, registry, BALANCE_KEY, BALANCE_VALUES), BALANCE_KEY, BALANCE_VALUES)
