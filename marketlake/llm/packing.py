"""Concatenate and cut: pack tokenised documents into fixed windows.

Pass one tokenises every document once and stores its ids with its offset inside
the partition. Pass two adds up the partition totals, which gives each document
its place in one endless row of tokens, and cuts that row into windows.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import documents, stored

WINDOW_TOKENS = 1024
END_ID = 0
ID_BYTES = 4
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How byte-level vocabularies of this kind cut a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a file of ranks, loaded once in each worker."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding(
            path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
        )
    return _encodings[path]


def token_ids(vocabulary: tiktoken.Encoding, text: str | None) -> array[int]:
    """Ids of a whole text; special tokens written out in it count as such."""
    text = text or ""
    if any(token in text for token in SPECIAL_TOKENS):
        return array("I", vocabulary.encode(text, allowed_special="all"))
    return array("I", vocabulary.encode_ordinary(text))


def tokenised(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Ids of every document, ended by ``end_id``, with its place in its partition."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        end = array("I", [end_id])
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.iloc[i : i + 256]
                ids = [(token_ids(encoding(vocabulary), text) + end).tobytes() for text in rows.text]
                ends = list(accumulate((len(own) // ID_BYTES for own in ids), initial=before))
                yield pd.DataFrame(
                    {"doc_id": rows.doc_id.to_numpy(), "part": part, "place": ends[:-1], "ids": ids}
                ).assign(doc_tokens=np.diff(ends))
                before = ends[-1]

    # Ids and texts pass through pandas as objects, so a null id stays null.
    plain = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    rows = plain.mapInPandas(encode, "doc_id string, part int, place long, ids binary, doc_tokens long")
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document in a window.

    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; ``ids`` are
    little-endian 32-bit. Every window but the last one is full. A document
    longer than a window, or across its end, comes in several pieces. Null and
    empty texts are their end token alone, repeated rows are packed each time,
    and an empty table gives no rows.
    """
    tokens = stored(tokenised(docs, vocabulary), "tokens", compression="zstd")
    # One row per partition of the first pass, however many documents there are.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    placed = tokens.join(F.broadcast(offsets), "part").withColumn("first", F.col("base") + F.col("place"))
    sequence = F.sequence(F.floor(F.col("first") / window), F.floor((F.col("first") + F.col("doc_tokens") - 1) / window))

    def piece(k: Column) -> Column:
        start = F.greatest(k * window - F.col("first"), F.lit(0))
        length = F.least((k + 1) * window - F.col("first"), F.col("doc_tokens")) - start
        ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            k.alias("sequence_id"),
            (F.col("first") + start - k * window).alias("offset"),
        )

    pieces = placed.select("doc_id", "doc_tokens", F.inline(F.transform(sequence, piece)))
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def vocabulary_path() -> str:
    """The vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents of a folder, each with a checksum of its ids."""
    pieces = pack(documents(spark, folder), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
