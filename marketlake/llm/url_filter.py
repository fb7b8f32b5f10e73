"""Judge URLs by host and path rules held in a sorted array of digests.

A rule fits its host and all subdomains if the path starts with the rule's path;
the longest fitting rule decides. Rules are stored as sorted 64-bit xxhash keys
beside their full strings. Workers map the files into memory, look all candidate
keys of a batch up by binary search, and compare the strings of every hit.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Rules in one file; longer lists are cut into several files, so the driver holds one part at a time.
FILE_RULES = 1_000_000

_open_files: dict[str, tuple[np.ndarray, ...]] = {}


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _save(folder: str, rules: list[tuple[str, str]]) -> str:
    """Write one sorted file of digests, verdicts and strings."""
    keys = np.array([xxhash.xxh64_intdigest(rule) for rule, _ in rules], dtype=np.uint64)
    order = np.argsort(keys, kind="stable")
    text = [rules[i][0].encode() for i in order]
    path = os.path.join(folder, f"rules-{uuid.uuid4().hex}")
    np.save(f"{path}-keys.npy", keys[order])
    np.save(f"{path}-block.npy", np.array([rules[i][1] == "block" for i in order]))
    np.save(f"{path}-ends.npy", np.cumsum([0, *map(len, text)]))
    np.save(f"{path}-text.npy", np.frombuffer(b"".join(text), dtype=np.uint8))
    return path


PARTS = ("keys", "block", "ends", "text")


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]], file_rules: int = FILE_RULES) -> list[str]:
    """Send the rules (``host/path``, verdict) to all workers; returns the names of the files."""
    folder, names, part = tempfile.mkdtemp(prefix="url-rules-"), [], []

    def send() -> None:
        path = _save(folder, part)
        for kind in PARTS:
            spark.sparkContext.addFile(f"{path}-{kind}.npy")
        names.append(os.path.basename(path))
        part.clear()

    for rule in rules:
        part.append(rule)
        if len(part) == file_rules:
            send()
    if part:
        send()
    return names


def _mapped(name: str) -> tuple[np.ndarray, ...]:
    if name not in _open_files:
        _open_files[name] = tuple(np.load(SparkFiles.get(f"{name}-{kind}.npy"), mmap_mode="r") for kind in PARTS)
    return _open_files[name]


def candidate_rules(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every rule that could fit: the host and its parent domains, with each stored length of path."""
    while host:
        for length in lengths:
            if length <= len(path):
                yield host + path[:length]
        host = host.partition(".")[2]


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule. Pages that no rule fits get the verdict ``otherwise`` and a null rule.
    Repeated rows are judged alike; other columns play no part.
    """
    rules = list(rules)
    lengths = sorted({len(rule) - rule.index("/") for rule, _ in rules})
    names = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def matched(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best: list[tuple[str | None, str]] = [(None, otherwise)] * len(hosts)
        found = [(i, c) for i, (h, p) in enumerate(zip(hosts, paths, strict=True)) for c in candidate_rules(h, p, lengths)]
        digests = np.array([xxhash.xxh64_intdigest(c) for _, c in found], dtype=np.uint64)
        for name in names:
            keys, block, ends, text = _mapped(name)
            at, last = np.searchsorted(keys, digests, "left"), np.searchsorted(keys, digests, "right")
            for hit in np.flatnonzero(last > at):
                i, candidate = found[hit]
                for k in range(at[hit], last[hit]):
                    if text[ends[k] : ends[k + 1]].tobytes() == candidate.encode() and len(candidate) > len(best[i][0] or ""):
                        best[i] = candidate, "block" if block[k] else "allow"
        return pd.DataFrame(best, columns=["rule", "verdict"])

    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return split.withColumn("match", matched("host", "path")).select("page_id", "host", "path", "match.rule", "match.verdict")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of a folder."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
