"""Column expressions and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_folder

# ASCII white space: the blank and the five control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"

# A map of ids holds one bit for each hash; all executors get its 8 MB, in rows of 4 kB.
MAP_BITS, MAP_ROW_BITS = 1 << 26, 1 << 15


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space, as an array."""
    return F.array_remove(F.split(text, SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def fold(folds: int) -> Column:
    """Deals documents into folds by a checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def maybe_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, and a few others whose hash falls on a marked bit.

    Put before a join on ``doc_id``, so that texts without a partner are not
    shuffled. The map has a fixed size: the more ids it holds, the more other
    rows pass, and the join still decides.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))
    map_row, bit = F.floor(slot / MAP_ROW_BITS).alias("map_row"), slot % MAP_ROW_BITS
    marks = ids.filter("doc_id is not null").groupBy(map_row).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.select("*", map_row).join(F.broadcast(marks), "map_row")
    return placed.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    What was computed is then kept whatever executor is lost, and later steps
    start from the files instead of repeating the work.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
