"""Remove passages that occur earlier in the corpus, found by sorting suffixes.

Every byte of a 100-byte string that also starts earlier is removed. Only strings
that may repeat are sorted:

1. The 32-byte run with the smallest hash inside a 100-byte string is its anchor;
   equal strings have equal anchors. Neighbouring strings with one anchor form a
   block, of which there is about one for 35 bytes.
2. A block that equals a block of an earlier document is repeated as a whole. Blocks
   are equal if the hashes of their anchors and cryptographic digests of their bytes are.
3. Where different blocks share an anchor, their strings may still be equal. Such
   blocks meet in one task, which sorts the suffixes by merging; two of them are
   compared by their first bytes, then by binary search over prefix hashes, and equal
   ones byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import documents, stored
from marketlake.llm.hashing import MIX_1, byte_array, mix, prefix_hashes, powers

STRING_BYTES = 100
ANCHOR_BYTES = 32
LOW_HALF = np.uint64(0xFFFFFFFF)

# Blocks whose strings a task sorts together; an anchor with more blocks is sorted in parts,
# and what is left of the parts is compared as whole strings.
SORTED_BLOCKS = 4096


class Blocks(NamedTuple):
    """Runs of string starts ``first`` .. ``end`` that share an anchor, with a hash of it and a digest of the whole content."""

    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def blocks_of(data: np.ndarray) -> Blocks:
    n = len(data) - STRING_BYTES + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return Blocks(none, none, none, none)
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    anchors = (sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * powers(len(sums))[1][: len(at)] * MIX_1
    # Smallest hash first, then leftmost: what is chosen depends on the content of the string alone.
    least, width = (anchors & ~LOW_HALF) | at.astype(np.uint64), 1
    wanted = STRING_BYTES - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    chosen = (least & LOW_HALF).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    end = np.append(first[1:], n)
    text = data.tobytes()
    content = [hashlib.blake2b(text[f:e], digest_size=8).digest() for f, e in zip(first.tolist(), (end + STRING_BYTES - 1).tolist())]
    return Blocks(first, end, mix(anchors[chosen[first]]).view(np.int64), np.frombuffer(b"".join(content), dtype=np.int64))


class Suffixes:
    """Suffixes of a buffer, compared over their first ``STRING_BYTES`` bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.data, self.sums = data, prefix_hashes(data)
        self.down = powers(len(self.sums))[1]
        # The first eight bytes of every suffix as one number, in the order of the bytes.
        heads = np.zeros(len(data) + 7, dtype=np.uint8)
        heads[: len(data)] = data
        self.heads = np.ndarray(len(data), dtype=">u8", buffer=heads, strides=(1,)).astype(np.uint64)

    def _hash(self, at: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.down[at]

    def string_hashes(self, at: np.ndarray) -> np.ndarray:
        return self._hash(at, STRING_BYTES)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning, found by binary search."""
        same, step = np.zeros(len(a), dtype=np.int64), 64
        while step:
            fits = np.flatnonzero(same + step <= STRING_BYTES)
            left, right = a[fits] + same[fits], b[fits] + same[fits]
            same[fits[self._hash(left, step) == self._hash(right, step)]] += step
            step //= 2
        return same

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether each suffix of ``a`` sorts before that of ``b``; equal ones where ``ties`` is set."""
        head_a, head_b = self.heads[a], self.heads[b]
        ahead = head_a < head_b
        alike = np.flatnonzero(head_a == head_b)
        a, b = a[alike], b[alike]
        same = self.common(a, b)
        inside = np.minimum(same, STRING_BYTES - 1)
        ahead[alike] = np.where(same == STRING_BYTES, ties[alike], self.data[a + inside] < self.data[b + inside])
        return ahead

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Order of the suffixes at ``starts``, equal ones in the order given.

        A mergesort that merges all pairs of runs of one width at once: the place
        of a suffix is its own rank plus its rank in the other run.
        """
        order, n, width = np.arange(len(starts)), len(starts), 1
        while width < n:
            at = np.arange(n)
            run = at // width
            other = (run ^ 1) * width
            low, high = np.minimum(other, n), np.minimum(other + width, n)
            begin, right = low.copy(), (run & 1).astype(bool)
            while True:
                open_ = np.flatnonzero(low < high)
                if not len(open_):
                    break
                middle = (low[open_] + high[open_]) // 2
                ahead = self.before(starts[order[middle]], starts[order[open_]], right[open_])
                low[open_[ahead]] = middle[ahead] + 1
                high[open_[~ahead]] = middle[~ahead]
            place = np.minimum(run & ~1, run) * width + at % width + low - begin
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        return order

    def repeated(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted order, and which of its entries equal the one before them byte by byte."""
        order = self.sort(starts)
        if not len(order):
            return order, np.zeros(0, dtype=bool)
        strings = np.lib.stride_tricks.sliding_window_view(self.data, STRING_BYTES)
        ordered = starts[order]
        same = np.append(False, self.common(ordered[1:], ordered[:-1]) == STRING_BYTES)
        likely = np.flatnonzero(same)
        same[likely] = (strings[ordered[likely]] == strings[ordered[likely - 1]]).all(axis=1)
        return order, same


def document_blocks(texts: pd.Series) -> pd.DataFrame:
    """Distinct blocks of each text, and whether the text has them more than once."""
    found = []
    for text in texts:
        own = blocks_of(byte_array(text))
        content, once, count = np.unique(own.content, return_index=True, return_counts=True)
        found.append((own.anchor[once], content, count > 1))
    return pd.DataFrame(found, columns=["anchor", "content", "again"])


def open_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchor, start and bytes of the blocks named in ``open``, at their first occurrence in each text."""
    for batch in batches:
        rows = []
        for doc_id, text, contents in zip(batch.doc_id, batch.text, batch.open, strict=True):
            data = byte_array(text)
            own = blocks_of(data)
            _, once = np.unique(own.content, return_index=True)
            for i in once[np.isin(own.content[once], contents)]:
                block = data[own.first[i] : own.end[i] + STRING_BYTES - 1].tobytes()
                rows.append((int(own.anchor[i]), doc_id, int(own.first[i]), block))
        yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "data"])


def repeated_ranges(blocks: pd.DataFrame, complete: bool) -> pd.DataFrame:
    """Ranges of string starts that repeat an earlier string of these blocks.

    If the blocks of an anchor are not complete, the strings that do not repeat an
    earlier one come back as well, each by itself with its bytes, to be compared
    with those of the other parts.
    """
    blocks = blocks.sort_values(["doc_id", "start"], kind="stable")
    buffer = Suffixes(np.frombuffer(b"".join(blocks.data), dtype=np.uint8))
    size = blocks.data.str.len().to_numpy()
    counts = size - STRING_BYTES + 1
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.repeat(np.cumsum(size) - size, counts) + inside
    ids, starts = np.repeat(blocks.doc_id.to_numpy(), counts), np.repeat(blocks.start.to_numpy(), counts) + inside
    # A string whose hash stands alone has no equal; only the others are sorted.
    _, group, count = np.unique(buffer.string_hashes(places), return_inverse=True, return_counts=True)
    likely = np.flatnonzero(count[group] > 1)
    order, same = buffer.repeated(places[likely])
    later = np.sort(likely[order[same]])
    later_ids, later_starts = ids[later], starts[later]
    cut = np.flatnonzero((np.diff(later_ids) != 0) | (np.diff(later_starts) != 1)) + 1
    first, last = np.append(0, cut)[: len(later)], np.append(cut, len(later))[: len(later)] - 1
    ranges = pd.DataFrame({"string": None, "doc_id": later_ids[first], "start": later_starts[first], "end": later_starts[last] + 1})
    if complete:
        return ranges
    new = np.delete(np.arange(len(places)), later)
    strings = [buffer.data[p : p + STRING_BYTES].tobytes() for p in places[new]]
    return pd.concat([ranges, pd.DataFrame({"string": strings, "doc_id": ids[new], "start": starts[new], "end": starts[new] + 1})])


def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through blocks in the order of their anchors, so many at a time as can be sorted together."""
    waiting, cut_anchor = [], None

    def flush(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for complete, part in rows.groupby(rows.anchor != cut_anchor):
            yield repeated_ranges(part, complete)

    for batch in batches:
        for i in range(0, len(batch), SORTED_BLOCKS):
            waiting.append(batch.iloc[i : i + SORTED_BLOCKS])
            if sum(map(len, waiting)) < SORTED_BLOCKS:
                continue
            rows = pd.concat(waiting)
            last = rows.anchor.iloc[-1]
            done, rest = rows[rows.anchor != last], rows[rows.anchor == last]
            if len(done):
                yield from flush(done)
            if len(rest) >= SORTED_BLOCKS:
                cut_anchor = last
                yield from flush(rest)
                rest = rest[:0]
            waiting = [rest]
    if sum(map(len, waiting)):
        yield from flush(pd.concat(waiting))


def covered_bytes(data: np.ndarray, seen: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the bytes inside repeated strings: those of blocks in ``seen``, of a block's later
    occurrences in the same text, and those that start in ``starts`` .. ``ends``."""
    own = blocks_of(data)
    _, once = np.unique(own.content, return_index=True)
    again = np.ones(len(own.first), dtype=bool)
    again[once] = False
    again |= np.isin(own.content, seen)
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, own.first[again], 1)
    np.add.at(edges, own.end[again] + STRING_BYTES - 1, -1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + STRING_BYTES - 1, -1)
    return np.cumsum(edges[:-1]) > 0


RESULT = "n_bytes long, n_removed long, n_spans long, kept binary"


def remaining(texts: pd.Series, *repeats: pd.Series) -> pd.DataFrame:
    """What is left of each text."""
    none, rows = np.zeros(0, dtype=np.int64), []
    for text, *known in zip(texts, *repeats, strict=True):
        data = byte_array(text)
        if known[0] is None:  # no string of the text occurs twice
            rows.append((len(data), 0, 0, data.tobytes()))
            continue
        gone = covered_bytes(data, *(none if own is None else own for own in known))
        spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
        rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` holds the bytes that remain.

    Strings are judged on the input, never across documents, and the smaller id
    comes first. Null texts count as empty; texts under 100 bytes stay whole. Rows
    that share an id are one document and do not remove each other's text; a row
    with a null id stays whole.
    """
    texts = docs.select("doc_id", "text")
    find = F.pandas_udf(document_blocks, "anchor array<long>, content array<long>, again array<boolean>")
    named = texts.filter("doc_id is not null").select("doc_id", find("text").alias("own"))
    blocks = named.select("doc_id", F.inline(F.arrays_zip("own.anchor", "own.content", "own.again")))
    # One exchange by anchor serves both questions. A document has a block once, however often it repeats it.
    by_anchor, by_block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    judged = blocks.repartition("anchor").select(
        "doc_id",
        "content",
        "again",
        (F.min("doc_id").over(by_block) < F.col("doc_id")).alias("seen"),
        (F.min("content").over(by_anchor) != F.max("content").over(by_anchor)).alias("open"),
    )
    of_document = judged.filter("seen or open or again").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("seen"), F.col("content"))).alias("seen"),
        F.collect_list(F.when(F.col("open") & ~F.col("seen"), F.col("content"))).alias("open"),
        F.max("again").alias("again"),
    )
    found = stored(of_document, "repeated_blocks")

    unsettled = texts.join(found.filter("size(open) > 0").select("doc_id", "open"), "doc_id")
    blocks = unsettled.mapInPandas(open_blocks, "anchor long, doc_id long, start long, data binary")
    dealt = blocks.repartition("anchor").sortWithinPartitions("anchor")
    ranges = stored(dealt.mapInPandas(settle, "string binary, doc_id long, start long, end long"), "repeated_ranges")

    place = F.struct("doc_id", "start")
    parts = ranges.filter("string is not null")
    firsts = parts.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = parts.join(firsts, "string").filter(place != F.col("first")).select("doc_id", "start", "end")
    again = ranges.filter("string is null").select("doc_id", "start", "end").union(later)
    starts = again.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    known = found.select("doc_id", "seen", "again").join(starts, "doc_id", "left")
    known = known.filter("size(seen) > 0 or again or starts is not null").drop("again")
    left = texts.join(known, "doc_id", "left")
    cut = F.pandas_udf(remaining, RESULT)
    return left.select("doc_id", cut("text", "seen", "starts", "ends").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal leaves of every document of a folder, as counts and a digest."""
    cut = remove_repeats(documents(spark, folder))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
