"""Find license notices by diagonal voting.

All rolling word runs of a text are looked up among those of known notices, and
the ones found are joined with their positions in the notices. Hits that lie on
one diagonal (position in the text less position in the notice) vote together,
neighbouring diagonals are merged so that a changed word does not split a notice,
and the words of each span are then compared.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import documents
from marketlake.llm.hashing import byte_array, gap_table, prefix_hashes, run_hashes, stretch_hashes, word_bounds

# Words are runs of letters and digits; every byte beyond ASCII belongs to a word.
GAPS = gap_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

# Words of a run; a shorter notice is one run.
RUN_WORDS = 5
NEAR_DIAGONALS = 3
LEAST_LIKENESS = 0.8

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of well-known notices, by label.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "all rights reserved no part of this publication may be reproduced"),
    ("all-rights-reserved", "all rights reserved"),
)


class Words:
    """The words of a text with their hashes."""

    def __init__(self, text: str | None) -> None:
        self.data = byte_array(text, lower=True)
        self.starts, self.ends = word_bounds(self.data, GAPS)
        self.hashes = stretch_hashes(prefix_hashes(self.data), self.starts, self.ends)

    def __getitem__(self, part: slice) -> list[bytes]:
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[part], self.ends[part], strict=True)]

    def places(self, phrase: Words) -> list[int]:
        """Starts of the phrase, its words standing in a row."""
        size = len(phrase.hashes)
        likely = np.flatnonzero(run_hashes(self.hashes, size) == run_hashes(phrase.hashes, size))
        return [int(i) for i in likely if self[i : i + size] == phrase[:]]


def notice_runs() -> list[tuple[int, int, int, int]]:
    """Notice, length, position and hash of every run of the notices."""
    rows = []
    for notice, (_, text) in enumerate(NOTICES):
        words = Words(text).hashes
        length = min(RUN_WORDS, len(words))
        runs = run_hashes(words, length).view(np.int64)
        rows += [(notice, length, place, int(run)) for place, run in enumerate(runs)]
    return rows


def shared_runs(texts: pd.Series) -> pd.DataFrame:
    """Starts and hashes of the runs that a text has in common with any notice.

    Most texts have none, so that next to nothing leaves the task.
    """
    known: dict[int, set[int]] = {}
    for _, length, _, run in notice_runs():
        known.setdefault(length, set()).add(run)
    by_length = [(length, np.array(sorted(runs))) for length, runs in known.items()]
    rows = []
    for text in texts:
        words, starts, found = Words(text).hashes, [], []
        for length, of_notices in by_length:
            runs = run_hashes(words, length).view(np.int64)
            nearest = np.searchsorted(of_notices[:-1], runs)
            at = np.flatnonzero(of_notices[nearest] == runs)
            starts.append(at)
            found.append(runs[at])
        rows.append((np.concatenate(starts), np.concatenate(found)))
    return pd.DataFrame(rows, columns=["at", "run"])


def voted_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: for every document with votes, notice and words of each likely span."""
    shared = docs.select("doc_id", F.pandas_udf(shared_runs, "at array<int>, run array<long>")("text").alias("runs"))
    runs = shared.select("doc_id", F.inline(F.arrays_zip("runs.at", "runs.run")))
    notices = docs.sparkSession.createDataFrame(notice_runs(), "notice int, length int, place int, run long")
    hits = runs.join(F.broadcast(notices), "run")
    diagonals = hits.withColumn("diagonal", F.col("at") - F.col("place")).groupBy("doc_id", "notice", "length", "diagonal")
    votes = diagonals.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    # Short notices that follow each other directly are as far apart as they are long, and stay apart.
    near = F.least(F.lit(NEAR_DIAGONALS), F.col("length") - 1)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > near, F.lit(True))
    merged = votes.withColumn("band", F.sum(apart.cast("int")).over(order)).groupBy("doc_id", "notice", "band")
    spans = merged.agg(F.min("first").alias("first"), F.max(F.col("last") + F.col("length")).alias("end"))
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("notice", "first", "end"))).alias("spans"))


RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "notices array<struct<label: string, first_word: long, end_word: long, likeness: double>>"
)


def verified(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Count the phrases of each text and compare its spans with the notices word by word."""
    phrases = [(Words(phrase), label) for phrase, label in PHRASES.items()]
    notices = [(label, Words(text)[:]) for label, text in NOTICES]
    rows = []
    for text, own in zip(texts, spans, strict=True):
        words = Words(text)
        places = {label: words.places(phrase) for phrase, label in phrases}
        starts, base = sorted(sum(places.values(), [])), {label for label, found in places.items() if found}
        found = []
        for span in own if own is not None else []:
            label, expected = notices[span["notice"]]
            likeness = SequenceMatcher(None, expected, words[span["first"] : span["end"]], autojunk=False).ratio()
            found.append({"label": label, "first_word": span["first"], "end_word": span["end"], "likeness": likeness})
        sure = [f for f in found if f["likeness"] >= LEAST_LIKENESS]
        ends = (starts[0], starts[-1]) if starts else (None, None)
        score = 1.0 if base else max((f["likeness"] for f in found), default=0.0)
        labels = base | {f["label"] for f in sure}
        rows.append((len(words.hashes), len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score, sure))
    names = [part.split()[0] for part in RESULT.split(", ")[:7]]
    out = pd.DataFrame(rows, columns=[*names, "notices"])
    return out.astype({"first_word": "Int64", "last_word": "Int64"})


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, phrase counts, labels and verified notices of every row.

    Null and empty texts have no words, no labels and score 0. Rows that share an
    id are scanned each with its own text, against the spans found under that id.
    """
    texts = docs.select("doc_id", "text")
    check = F.pandas_udf(verified, RESULT)
    found = texts.join(voted_spans(texts), "doc_id", "left").select("doc_id", check("text", "spans").alias("scan"))
    return found.select("doc_id", "scan.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and notices of every document of a folder."""
    return scan(documents(spark, folder)).drop("notices")
