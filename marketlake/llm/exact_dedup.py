"""Exact deduplication as a stateful stream of text digests.

Documents are equal when their texts are identical after every run of ASCII
white space has become one blank. A stream over the digests keeps one state row
per digest on disk, without expiry: the smallest document id, where its content
lies, and how many documents share the digest. Texts behind a digest seen more
than once are compared in full, so that a collision never removes a document.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import SPACES, documents, stored, whole_text
from marketlake.session import new_run_folder

ARRIVALS = "digest binary, doc_id long, place string"

# State on disk; each of its many small stores takes up what it holds, not space in advance.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(column: str = "text") -> Column:
    return F.regexp_replace(whole_text(column), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def digest_state(spark: SparkSession, arrivals: str, folder: str) -> DataFrame:
    """Run the stream over the tables of ``digest, doc_id, place`` in ``arrivals`` to its end.

    ``folder`` holds the stream's state and the rows it has changed, batch by
    batch; a later run with the same folders goes on with the tables that are new.
    Returns one row per digest: ``digest, keep`` (smallest id and its place), ``group_size``.
    """
    source = spark.readStream.schema(ARRIVALS).parquet(arrivals)
    first = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "place")
    state = source.groupBy("digest").agg(F.min(first).alias("keep"), F.count("*").alias("group_size"))
    changed = f"{folder}/changed"

    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{changed}/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    latest = spark.read.schema(state.schema).parquet(changed).groupBy("digest")
    return latest.agg(F.min("keep").alias("keep"), F.max("group_size").alias("group_size"))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, keep_place``.

    The document with the smallest id of equal texts stays; ``keep_place`` names
    the file that holds it. Null texts equal empty ones. Rows that repeat both id
    and text count in ``group_size`` but are one document and come back as one
    row; null ids stay only where no copy has an id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "exact_dedup")
    texts = docs.select("doc_id", normalised().alias("text"), F.input_file_name().alias("place"))
    texts = texts.select("doc_id", "place", "text", digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("sha"))
    texts.select("digest", "doc_id", "place", "sha").write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.schema(f"{ARRIVALS}, sha binary").parquet(f"{folder}/arrivals")
    state = stored(digest_state(spark, f"{folder}/arrivals", folder), "exact_dedup_state")

    # Every hit is compared in full: equal texts collapse before the shuffle, so a large group of copies is one row a task.
    hits = texts.drop("place").join(state.filter("group_size > 1").select("digest"), "digest", "left_semi")
    by_text = hits.groupBy("digest", "text", "sha").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_size"))
    per_digest = by_text.groupBy("digest").agg(
        F.count("*").alias("n"), F.collect_list(F.struct("sha", "own_id", "own_size")).alias("texts")
    )
    clashes = per_digest.filter("n > 1").select(F.inline("texts"))

    found = arrivals.dropDuplicates(["doc_id", "sha"]).join(state, "digest").join(clashes, "sha", "left")
    clashed = F.col("own_size").isNotNull()
    keep_id = F.when(clashed, F.col("own_id")).otherwise(F.col("keep.doc_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("own_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        F.when(~clashed, F.col("keep.place")).alias("keep_place"),
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of repeated rows one stays."""
    kept = deduplicate(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_sha"))
    own = docs.withColumn("kept_sha", sha256(normalised()))
    match = own["doc_id"].eqNullSafe(kept["kept_id"]) & (own["kept_sha"] == kept["kept_sha"])
    return own.join(kept, match, "left_semi").dropDuplicates(["doc_id", "kept_sha"]).select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document of a folder."""
    return deduplicate(documents(spark, folder))
