"""A landing folder of raw responses, one JSON document per file.

Layout: ``<root>/api_called=<endpoint>/ticker=<raw ticker>/<response_id>.json``
with Hive-style escaping of the folder values. Bodies are read whole (multi-line
ones stay one row) and decoded as UTF-8. The folder values stay strings, so a
ticker such as ``000488`` keeps its zeros. An empty file is still a response (an
ERROR one).

A landing folder holds very many small files. Tasks list the ticker folders and
then read the files, dealt evenly, so that neither the number of tasks nor the
driver's memory grows with the number of files. Stores that only Spark opens are
read with its ``binaryFile`` source, which lists all files on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.jsontext import top_level_keys
from marketlake.schemas import BALANCE_ENDPOINT, PRICES_ENDPOINT

FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary, api_called string, ticker string"
)
_ID_FROM_NAME = r"^([0-9]+)\.json$"
_FROM_PATH = r"api_called=([^/]*)/ticker=([^/]*)/([0-9]+)\.json$"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
CONTENT_SCHEMA = "response_id long, api_called string, ticker string, content binary"
# A task hands on what it has read once it holds this much.
BYTES_AT_ONCE = 4 << 20


def _percent_decode(text: Column) -> Column:
    """Undo one level of %XX escaping, keeping '+' as a plus sign."""
    return F.try_url_decode(F.regexp_replace(text, r"\+", "%2B"))


def payload_symbol(api_called: Column, body: Column) -> Column:
    """The symbol a payload names for itself: 'Meta Data'.'2. Symbol' for prices,
    top-level 'symbol' for balance sheets; NULL when absent or not an object."""
    is_object = top_level_keys(body).isNotNull()
    symbol = (
        F.when(api_called == PRICES_ENDPOINT, F.get_json_object(body, "$['Meta Data']['2. Symbol']"))
        .when(api_called == BALANCE_ENDPOINT, F.get_json_object(body, "$.symbol"))
    )
    return F.when(is_object, symbol)


def _listable(root: str) -> bool:
    """Whether tasks can list the folder themselves; patterns and other stores are left to Spark."""
    try:
        files, path = FileSystem.from_uri(root)
        return files.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _read_by_tasks(spark: SparkSession, root: str) -> DataFrame:
    """``response_id, api_called, ticker, content`` of every file named by an id."""

    def below(folders: DataFrame, kind: FileType, prefix: str = "") -> DataFrame:
        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, _ = FileSystem.from_uri(root)
            for batch in batches:
                for folder in batch.column(0).to_pylist():
                    found = files.get_file_info(FileSelector(folder))
                    paths = [f.path for f in found if f.type == kind and f.base_name.startswith(prefix)]
                    yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

        return folders.mapInArrow(entries, "path string")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(root)
        schema = pa.schema({"response_id": pa.int64(), "api_called": pa.string(), "ticker": pa.string(), "content": pa.binary()})

        def value(folder: str) -> str | None:
            plain = re.sub("%([0-9A-Fa-f]{2})", lambda code: chr(int(code[1], 16)), folder)
            return None if plain == _NULL_FOLDER else plain

        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                named = re.search(_FROM_PATH, path)
                if named is None or int(named[3]) >= 1 << 63:
                    continue
                with files.open_input_file(path) as file:
                    body = file.read()
                rows.append((int(named[3]), value(named[1]), value(named[2]), body))
                held += len(body)
                if held >= BYTES_AT_ONCE:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    # A number given outright is kept: the few bytes of the paths say nothing about the work of reading.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = spark.createDataFrame([(FileSystem.from_uri(root)[1],)], "path string")
    tickers = below(below(top, FileType.Directory, "api_called="), FileType.Directory, "ticker=")
    paths = below(tickers.repartition(tasks, "path"), FileType.File)
    return paths.repartition(tasks, "path").mapInArrow(contents, CONTENT_SCHEMA)


def _read_by_spark(spark: SparkSession, root: str) -> DataFrame:
    """The same rows through Spark's file source.

    It skips zero-length files, so the files that its listing knows but the scan
    did not return are added back without content.
    """
    files = spark.read.format("binaryFile").schema(FILE_SCHEMA).load(root)
    response_id = F.regexp_extract(F.col("_metadata.file_name"), _ID_FROM_NAME, 1).try_cast("bigint")
    rows = files.select(response_id.alias("response_id"), "api_called", "ticker", "content").where("response_id is not null")
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "uri string")
    parts = [F.regexp_extract(_percent_decode(F.col("uri")), _FROM_PATH, i) for i in (1, 2, 3)]
    named = listed.select(
        parts[2].try_cast("bigint").alias("response_id"),
        _percent_decode(parts[0]).alias("api_called"),
        _percent_decode(parts[1]).alias("ticker"),
        F.lit(b"").alias("content"),
    ).where("response_id is not null")
    return rows.unionByName(named.join(rows.select("response_id"), "response_id", "left_anti"))


def read_payload_files(spark: SparkSession, root: str, include_empty_files: bool = True) -> DataFrame:
    """``response_id, api_called, ticker, payload_symbol, response_json``: one row per file named by an id; other files are left out."""
    rows = _read_by_tasks(spark, root) if _listable(root) else _read_by_spark(spark, root)
    if not include_empty_files:
        rows = rows.where(F.length("content") > 0)
    return rows.withColumn("response_json", F.decode(F.col("content"), "UTF-8")).select(
        "response_id",
        "api_called",
        "ticker",
        payload_symbol(F.col("api_called"), F.col("response_json")).alias("payload_symbol"),
        "response_json",
    )
