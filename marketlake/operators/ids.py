"""Consecutive ids in sort order without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window moves every row into a
single partition. Instead, rows are grouped into buckets by a prefix of the
sort key: a prefix preserves the key's binary order, so ranks within a bucket
plus the number of rows in all earlier buckets give the global rank. Only the
per-bucket counts (one row per distinct prefix) are ranked globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, key: str, start: Column, name: str = "rank", prefix_len: int = 2) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, … in ascending binary order of ``key``.

    ``key`` must be unique and non-NULL; ``start`` is a scalar column (for
    example a max over another table, joined in as one row).
    """
    bucket = F.substring(F.col(key), 1, prefix_len)
    with_bucket = df.withColumn("_bucket", bucket)
    within = with_bucket.withColumn(
        "_within", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(key)))
    )
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = within.join(F.broadcast(offsets), "_bucket", "inner")
    return ranked.select(
        *df.columns,
        (start + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_within")).cast("bigint").alias(name),
    )
