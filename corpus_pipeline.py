"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with their columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from marketlake.llm.common import documents, stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 %.

    With 48 bands of 8 rows a pair at a similarity of 0.8 is compared with probability 0.9998.
    """
    return near_dedup.keep_one_each(docs, length=5, percent=80, bands=48, rows=8)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, repeated or left out so that every source nearly meets its share of words."""
    return mixing.mix(docs, whole_texts=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, cut into sequences of fixed length."""
    return packing.pack(docs, packing.vocabulary_path())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored before the next one starts."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline_stage")
    return STAGES[-1][1](spark, docs, folder)
