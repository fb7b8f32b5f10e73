"""Where the jobs keep their state, as plain Parquet folders.

Layout under one root folder (shared by all executors):

- ``bronze/``, ``quarantine/``, ``outcomes/``: raw responses, rejected entries, and
  per response what its load kept and why it failed. All are append-only and
  partitioned by ``api_called`` and ``extract_date``. An append looks for keys that are stored
  already in the dates of its batch only, and leaves those rows out, so a rerun or
  a resumed stream adds nothing twice.
- ``prices/``, ``balances/``: the Silver facts with their hidden versions, in a folder per
  load and ``year``. A merge writes the years whose rows it changes once, into a new
  folder, and commits a new list of the folder that counts for each year.
- ``registry/``, ``gold_prices/``, ``gold_balances/``, the lists of years: small tables written
  as whole snapshots. A snapshot is first written completely into a new
  folder, then committed by appending one row to the table's ``_log``;
  readers take the newest committed snapshot, so they never see a partial one.
  A row may also name the micro-batch of a stream that it finishes.
- ``bronze_archive/``: responses moved out of Bronze. Moving them writes what stays in Bronze to a new
  folder, which then counts as Bronze; the old folder is left for the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.merge import VERSION, merge_with_changes, newer_keys, with_stored_version
from marketlake.schemas import (
    BALANCE_KEY,
    BALANCE_VALUES,
    BALANCES,
    BRONZE,
    GOLD_BALANCES_COLUMNS,
    GOLD_PRICES_COLUMNS,
    OUTCOMES,
    PRICE_KEY,
    PRICE_VALUES,
    PRICES,
    QUARANTINE,
    REGISTRY,
)
from marketlake.session import configure

VERSION_TYPE = T.StructType([
    T.StructField("class", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])
LOG_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("batch", T.LongType()),
])
YEAR_FOLDERS, YEAR_STRUCT = "year int, folder string", "year: int, folder: string"
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


BRONZE_STORED = _with(BRONZE, T.StructField("extract_date", T.DateType()))
QUARANTINE_STORED = _with(QUARANTINE, T.StructField("extract_date", T.DateType()))
OUTCOMES_STORED = _with(OUTCOMES, T.StructField("extract_date", T.DateType()))
PRICES_STORED = _with(PRICES, T.StructField(VERSION, VERSION_TYPE), T.StructField("year", T.IntegerType()))
BALANCES_STORED = _with(BALANCES, T.StructField(VERSION, VERSION_TYPE), T.StructField("year", T.IntegerType()))
_FIELDS = {f.name: f for f in list(REGISTRY.fields) + list(PRICES.fields) + list(BALANCES.fields)}
GOLD_PRICES = T.StructType([_FIELDS[c] for c in GOLD_PRICES_COLUMNS])
GOLD_BALANCES = T.StructType([_FIELDS[c] for c in GOLD_BALANCES_COLUMNS])


class Store:
    """The state of one lake under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    # Paths

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _staging(self, name: str) -> str:
        return self.path(f"_staging/{name}-{uuid.uuid4().hex}")

    # Creation

    def initialize(
        self,
        registry: DataFrame,
        prices: DataFrame | None = None,
        balances: DataFrame | None = None,
        used_ids: DataFrame | None = None,
        old_prices: DataFrame | None = None,
    ) -> "Store":
        """Create the folders and load the starting registry and facts.

        Starting facts get the lowest version, so any later valid response
        replaces them. New stocks get ids above those of the registry and the
        facts; ``used_ids`` names facts kept elsewhere that count as well.
        ``old_prices`` are archived prices, which loads leave alone.
        """
        self.write_registry(registry)
        given = [rows for rows in (prices, balances, used_ids, old_prices) if rows is not None]
        ids = [rows.select("stock_id") for rows in given] or [registry.select("stock_id")]
        self.write_snapshot("used_ids", reduce(DataFrame.union, ids).agg(F.max("stock_id").alias("stock_id")))
        for name, rows, schema, date_column in (
            ("prices", prices, PRICES_STORED, "price_date"),
            ("balances", balances, BALANCES_STORED, "fiscal_date_ending"),
            ("old_prices", old_prices, PRICES_STORED, "price_date"),
        ):
            if rows is not None:
                versioned = with_stored_version(rows).withColumn("year", F.year(date_column))
                self._write_years(name, versioned.select(*schema.fieldNames()), {})
        return self

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        """A folder of rows, empty as long as nothing has been written to it."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    # Append-only tables

    def _append_new(self, name: str, rows: DataFrame, schema: T.StructType, key: list[str], archive: str | None = None) -> None:
        """Append the rows whose ``key`` is not stored yet, there or in the folder ``archive``.

        The rows of one response always have the same date, so only the dates of the batch are read.
        """
        batch = rows.withColumn("extract_date", F.to_date("extracted_at")).select(*schema.fieldNames())
        dates = [r[0] for r in batch.select("extract_date").distinct().collect()]
        if not dates:
            return
        in_dates = F.col("extract_date").isin([d for d in dates if d is not None])
        if None in dates:
            in_dates = in_dates | F.col("extract_date").isNull()
        stored = self._read(name, schema).where(in_dates).select(*key)
        if archive is not None:
            stored = stored.union(self._read(archive, schema).where(in_dates).select(*key))
        fresh = batch.join(stored, key, "left_anti").dropDuplicates(key)
        # Whole dates go to one task each, large ones to several, so that files are neither many nor huge.
        spread = fresh.hint("rebalance", "api_called", "extract_date")
        spread.write.mode("append").partitionBy("api_called", "extract_date").parquet(self.path(name))

    # Bronze

    def _bronze_folder(self) -> str:
        """The folder that counts as Bronze: the first one until responses are archived."""
        return self.snapshot("bronze_folder").first().folder if self.has_snapshot("bronze_folder") else "bronze"

    def bronze(self) -> DataFrame:
        """Every stored Bronze row that is not archived."""
        return self._read(self._bronze_folder(), BRONZE_STORED).select(*BRONZE.fieldNames())

    def archived_bronze(self) -> DataFrame:
        """The responses that were moved out of Bronze."""
        return self._read("bronze_archive", BRONZE_STORED).select(*BRONZE.fieldNames())

    def archive_bronze(self, ids: DataFrame) -> None:
        """Move the responses with the given ``response_id`` to the archive.

        They are in the archive before they leave Bronze, so a stop loses none, and a new run completes the move.
        """
        if ids.isEmpty():
            return
        stored = self._read(self._bronze_folder(), BRONZE_STORED)
        moved = stored.join(ids, "response_id", "left_semi").drop("extract_date")
        self._append_new("bronze_archive", moved, BRONZE_STORED, ["response_id"])
        kept = stored.join(ids, "response_id", "left_anti").hint("rebalance", "api_called", "extract_date")
        folder = f"bronze-{uuid.uuid4().hex}"
        kept.write.partitionBy("api_called", "extract_date").parquet(self.path(folder))
        self._commit_snapshot("bronze_folder", self.spark.range(1).select(F.lit(folder).alias("folder")))

    def newest_bronze(self, n: int) -> DataFrame:
        """The whole newest dates of Bronze, as many as it takes to find ``n`` rows."""
        stored = self._read(self._bronze_folder(), BRONZE_STORED)
        # One row per date; the counts come from the files' metadata.
        days = stored.groupBy("extract_date").count().orderBy(F.col("extract_date").desc_nulls_last()).collect()
        before = list(accumulate((d["count"] for d in days), initial=0))
        newest = [d.extract_date for d, rows in zip(days, before) if rows < n]
        in_newest = F.col("extract_date").isin([d for d in newest if d is not None])
        if None in newest:
            in_newest = in_newest | F.col("extract_date").isNull()
        return stored.where(in_newest).select(*BRONZE.fieldNames())

    def append_bronze(self, rows: DataFrame) -> DataFrame:
        """Append Bronze rows whose ``response_id`` is not stored yet; returns the rows of the batch, as stored."""
        staged_path = self._staging("bronze")
        rows.select(*BRONZE.fieldNames()).write.parquet(staged_path)
        staged = self.spark.read.schema(BRONZE).parquet(staged_path)
        self._append_new(self._bronze_folder(), staged, BRONZE_STORED, ["response_id"], archive="bronze_archive")
        return staged

    # Quarantine

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_STORED).select(
            *QUARANTINE.fieldNames()
        )

    def append_quarantine(self, rows: DataFrame) -> None:
        """Append rejected rows, with their ``extracted_at``, whose ``(bronze_id, position)`` is not stored yet."""
        self._append_new("quarantine", rows, QUARANTINE_STORED, ["bronze_id", "position"])

    # Outcomes of loads

    def outcomes(self) -> DataFrame:
        """What became of every response that was loaded, one row each."""
        return self._read("outcomes", OUTCOMES_STORED).select(*OUTCOMES.fieldNames())

    def append_outcomes(self, rows: DataFrame) -> None:
        """Append the outcomes of responses that have none yet."""
        self._append_new("outcomes", rows, OUTCOMES_STORED, ["response_id"])

    # Snapshot tables

    def _log(self, name: str) -> DataFrame:
        return self._read(f"{name}/_log", LOG_SCHEMA)

    def _latest_snapshot(self, name: str) -> str:
        newest = self._log(name).orderBy(F.col("sequence").desc(), F.col("committed_at").desc()).select("snapshot").first()
        if newest is None:
            raise FileNotFoundError(f"no committed snapshot of {name} under {self.root}")
        return self.path(f"{name}/{newest[0]}")

    def _commit_snapshot(self, name: str, rows: DataFrame, stream: str | None = None, batch: int | None = None) -> str:
        """Write a snapshot, then its row in the log, numbered above all others of the log as others may write to the same store."""
        snapshot = f"snapshot-{uuid.uuid4().hex}"
        rows.write.parquet(self.path(f"{name}/{snapshot}"))
        sequence = F.coalesce(F.max("sequence") + 1, F.lit(0)).alias("sequence")
        fields = {"snapshot": F.lit(snapshot), "committed_at": F.current_timestamp(), "stream": F.lit(stream), "batch": F.lit(batch)}
        entry = self._log(name).agg(sequence).select(
            *[fields.get(f.name, F.col("sequence")).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA]
        )
        entry.write.mode("append").parquet(self.path(f"{name}/_log"))
        return snapshot

    def write_snapshot(self, name: str, rows: DataFrame, stream: str | None = None, batch: int | None = None) -> None:
        """Commit a new snapshot of a small derived table ``name``, finishing a micro-batch of a stream for it if one is named."""
        self._commit_snapshot(name, rows, stream, batch)

    def has_snapshot(self, name: str) -> bool:
        return not self._log(name).isEmpty()

    def has_finished(self, name: str, stream: str, batch: int) -> bool:
        """Whether a snapshot of ``name`` was committed for this micro-batch or a later one."""
        return not self._log(name).where((F.col("stream") == stream) & (F.col("batch") >= batch)).isEmpty()

    def snapshot(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The newest committed snapshot of ``name``."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._latest_snapshot(name))

    def registry(self) -> DataFrame:
        """The newest committed registry."""
        return self.spark.read.schema(REGISTRY).parquet(self._latest_snapshot("registry"))

    def write_registry(self, registry: DataFrame) -> DataFrame:
        """Commit a new registry snapshot and return it as stored."""
        self._commit_snapshot("registry", registry.select(*REGISTRY.fieldNames()))
        return self.registry()

    def gold_prices(self) -> DataFrame:
        return self.spark.read.schema(GOLD_PRICES).parquet(self._latest_snapshot("gold_prices"))

    def gold_balances(self) -> DataFrame:
        return self.spark.read.schema(GOLD_BALANCES).parquet(self._latest_snapshot("gold_balances"))

    def write_gold(self, gold_prices: DataFrame, gold_balances: DataFrame) -> None:
        """Commit new Gold snapshots; readers keep the previous ones until each
        new one is complete."""
        self._commit_snapshot("gold_prices", gold_prices.select(*GOLD_PRICES.fieldNames()))
        self._commit_snapshot("gold_balances", gold_balances.select(*GOLD_BALANCES.fieldNames()))

    # Facts

    def _year_folders(self, name: str) -> dict[int | None, str]:
        """The folder that counts for each year of a fact table."""
        if not self.has_snapshot(f"{name}_years"):
            return {}
        return {r.year: r.folder for r in self.snapshot(f"{name}_years", YEAR_FOLDERS).collect()}

    def _years(self, name: str, schema: T.StructType, folders: dict[int | None, str]) -> DataFrame:
        if not folders:
            return self._read(name, schema).limit(0)
        paths = [self.path(f"{name}/{f}/year={NO_YEAR if y is None else y}") for y, f in folders.items()]
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _write_years(self, name: str, rows: DataFrame, folders: dict[int | None, str]) -> str:
        """Write whole years of a fact table into a new folder and commit it for them; ``folders`` holds the others."""
        folder = f"load={uuid.uuid4().hex}"
        rows.write.partitionBy("year").parquet(self.path(f"{name}/{folder}"))
        written = self.spark.read.schema(rows.schema).parquet(self.path(f"{name}/{folder}"))
        years = {r.year: folder for r in written.select("year").distinct().collect()}
        places = F.array(*[F.struct(F.lit(y).cast("int").alias("year"), F.lit(f).alias("folder")) for y, f in (folders | years).items()])
        listed = self.spark.range(1).select(F.inline(places.cast(f"array<struct<{YEAR_STRUCT}>>")))
        self._commit_snapshot(f"{name}_years", listed)
        return folder

    def prices_versioned(self) -> DataFrame:
        return self._years("prices", PRICES_STORED, self._year_folders("prices"))

    def balances_versioned(self) -> DataFrame:
        return self._years("balances", BALANCES_STORED, self._year_folders("balances"))

    def prices(self) -> DataFrame:
        """The stored daily prices, without versions."""
        return self.prices_versioned().select(*PRICES.fieldNames())

    def balances(self) -> DataFrame:
        """The stored balance sheets, without versions."""
        return self.balances_versioned().select(*BALANCES.fieldNames())

    def old_prices(self) -> DataFrame:
        """The archived daily prices."""
        return self._years("old_prices", PRICES_STORED, self._year_folders("old_prices")).select(*PRICES.fieldNames())

    def merge_prices(self, incoming: DataFrame) -> DataFrame:
        """Merge versioned incoming price rows; returns the changes per touched key."""
        return self._merge("prices", incoming, PRICE_KEY, PRICE_VALUES, "price_date", PRICES_STORED)

    def merge_balances(self, incoming: DataFrame) -> DataFrame:
        """Merge versioned incoming balance rows; returns the changes per touched key."""
        return self._merge("balances", incoming, BALANCE_KEY, BALANCE_VALUES, "fiscal_date_ending", BALANCES_STORED)

    def _merge(
        self, name: str, incoming: DataFrame, key: list[str], values: list[str], date_column: str, schema: T.StructType
    ) -> DataFrame:
        """Write the years in which an incoming row is newer than the stored one; other years stay as they are."""
        year = F.year(date_column).alias("year")
        folders = self._year_folders(name)
        stored = self._years(name, schema, folders)
        newer = newer_keys(stored, incoming, key)
        years = [r[0] for r in newer.select(year).distinct().collect()]
        unchanged = incoming.where(~year.isin(years)).select(*key).distinct().withColumn("change", F.lit("unchanged"))
        if not years:
            return unchanged
        touched = self._years(name, schema, {y: f for y, f in folders.items() if y in years})
        merged = merge_with_changes(touched.drop("year"), incoming.where(year.isin(years)), key, values)
        others = {y: f for y, f in folders.items() if y not in years}
        folder = self._write_years(name, merged.withColumn("year", year).hint("rebalance", "year"), others)
        result = self.spark.read.parquet(self.path(f"{name}/{folder}"))
        return result.where(F.col("_change").isNotNull()).select(*key, F.col("_change").alias("change")).union(unchanged)

    def delete_stocks(self, ids: DataFrame) -> None:
        """Remove the given stock ids from the registry and both fact tables,
        rewriting only the years that held their rows and dropping years left empty."""
        self.write_registry(self.registry().join(ids, "stock_id", "left_anti"))
        for name, schema in (("prices", PRICES_STORED), ("balances", BALANCES_STORED)):
            folders = self._year_folders(name)
            stored = self._years(name, schema, folders)
            years = [r[0] for r in stored.join(ids, "stock_id", "left_semi").select("year").distinct().collect()]
            if years:
                touched = self._years(name, schema, {y: f for y, f in folders.items() if y in years})
                kept = touched.join(ids, "stock_id", "left_anti").hint("rebalance", "year")
                self._write_years(name, kept, {y: f for y, f in folders.items() if y not in years})

    def renumber_stocks(self, moves: DataFrame) -> None:
        """Give the rows of each ``stock_id`` in ``moves`` the id ``new_id``, in all fact tables.

        Where several rows get the same key, the newest version stays, then the row of the smallest old id.
        Only years that hold rows to move are written.
        """
        for name, schema, key in (
            ("prices", PRICES_STORED, PRICE_KEY), ("balances", BALANCES_STORED, BALANCE_KEY), ("old_prices", PRICES_STORED, PRICE_KEY),
        ):
            folders = self._year_folders(name)
            stored = self._years(name, schema, folders)
            years = [r[0] for r in stored.join(moves, "stock_id", "left_semi").select("year").distinct().collect()]
            if not years:
                continue
            touched = self._years(name, schema, {y: f for y, f in folders.items() if y in years}).join(moves, "stock_id", "left")
            values = [c for c in schema.fieldNames() if c not in (*key, VERSION)]
            row = F.struct(VERSION, (-F.col("stock_id")).alias("order"), *values).alias("row")
            new_key = [F.coalesce("new_id", "stock_id").alias("stock_id"), *key[1:]]
            best = touched.select(*new_key, row).groupBy(*key).agg(F.max("row").alias("row"))
            merged = best.select(*[c if c in key else F.col(f"row.{c}").alias(c) for c in schema.fieldNames()])
            self._write_years(name, merged.hint("rebalance", "year"), {y: f for y, f in folders.items() if y not in years})
