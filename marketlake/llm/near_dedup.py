"""Near-duplicate detection with circulant MinHash.

Two fixed permutations make a whole signature: the first scatters the shingles
over a ring of positions, the second ranks the positions, and coordinate k reads
the ranks k places further on. Equal bands of the signature propose candidates;
candidates are linked only if their full shingle sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, maybe_among, stored
from marketlake.llm.components import connected_components
from marketlake.llm.hashing import byte_array, mix, run_hashes, word_hashes

SHINGLE_WORDS = 3
PERCENT = 85

# With 48 bands of 12 rows a pair at a similarity of 0.85 shares a band with probability 0.9994.
BANDS, ROWS = 48, 12
RING = 1 << 20

# Shingles that one task compares at once; larger groups of candidates are cut into blocks.
UNIT_SHINGLES = 2_000_000


@cache
def permutations(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation and the ranks, wrapped so that every shift is one slice of ``width``."""
    seeded = np.random.default_rng(20240607)
    scatter, ranks = (seeded.permutation(RING).astype(np.uint32) for _ in range(2))
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:width]]), width)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct word runs; a shorter text is one run, an empty one none."""
    words = word_hashes(byte_array(text, lower=True))
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    scatter, shifted = permutations(bands * rows)
    places = scatter[shingles & np.uint64(RING - 1)]
    signature = np.full(bands * rows, RING, dtype=np.uint32)
    for i in range(0, len(places), 512):
        np.minimum(signature, shifted[places[i : i + 512]].min(axis=0), out=signature)
    ranks = signature.reshape(bands, rows).astype(np.uint64)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        key = mix(key * np.uint64(RING + 7) + ranks[:, i] + np.uint64(1))
    return key.view(np.int64)


def _profiles(batches: Iterator[pd.DataFrame], length: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text, length) for text in batch.text]
        yield pd.DataFrame(
            {
                "doc_id": batch.doc_id,
                "n_shingles": [len(s) for s in sets],
                "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "set_b": [int(mix(s ^ np.uint64(RING)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "bands": [band_keys(s, bands, rows) if len(s) else None for s in sets],
            }
        )


def _sets(batches: Iterator[pd.DataFrame], length: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text, length) for text in batch.text]
        yield batch.drop(columns="text").assign(
            shingles=[s.view(np.int64) for s in sets], bands=[band_keys(s, bands, rows) for s in sets]
        )


def _incidence(sets: list[np.ndarray], shared: np.ndarray) -> np.ndarray:
    found = np.zeros((len(sets), len(shared)), dtype=np.float32)
    for row, own in zip(found, sets, strict=True):
        row[np.flatnonzero(np.isin(shared, own, assume_unique=True))] = 1
    return found


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs whose sets reach the similarity, counted on the full sets."""
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))
    common = np.rint(_incidence(left, shared) @ _incidence(right, shared).T).astype(np.int64)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return np.nonzero(100 * common >= percent * (sizes - common))


def links_in_unit(ids: np.ndarray, sets: list[np.ndarray], bands: np.ndarray, percent: int) -> dict[int, int]:
    """For every document linked to another one, a smaller linked id; larger components form a tree.

    Documents that already hang together are not compared again, and no pair is listed.
    """
    parent = np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen: set[bytes] = set()
    for keys in bands.T:
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        for members in np.split(order, cuts):
            if len(members) < 2 or members.tobytes() in seen or len({root(i) for i in members}) == 1:
                continue
            seen.add(members.tobytes())
            step = max(2, int((3e7 / max(1, np.mean([len(sets[i]) for i in members]))) ** 0.5))
            blocks = [members[i : i + step] for i in range(0, len(members), step)]
            for a, left in enumerate(blocks):
                for right in blocks[a:]:
                    if len({root(i) for i in (*left, *right)}) == 1:
                        continue
                    alike = similar_pairs([sets[i] for i in left], [sets[j] for j in right], percent)
                    for i, j in zip(*alike, strict=True):
                        one, two = root(left[i]), root(right[j])
                        if one != two:
                            low, high = (one, two) if ids[one] < ids[two] else (two, one)
                            parent[high] = low
    return {int(ids[i]): int(ids[root(i)]) for i in range(len(ids)) if root(i) != i}


def _unit_links(unit: pd.DataFrame, percent: int) -> pd.DataFrame:
    sets = [s.view(np.uint64) for s in unit.shingles]
    links = links_in_unit(unit.doc_id.to_numpy(), sets, np.stack(unit.bands.to_list()), percent)
    return pd.DataFrame({"u": list(links), "v": list(links.values())}, dtype="int64")


def _links(docs: DataFrame, groups: DataFrame, length: int, percent: int, bands: int, rows: int) -> DataFrame:
    """Verified links between the documents of each candidate group (``doc_id, n_shingles, grp``).

    Small groups share units of work; a large group is dealt into blocks, and
    every two blocks meet in one unit, so that no pair is missed and no task
    holds more than two blocks.
    """
    sizes = groups.groupBy("grp").agg(F.sum("n_shingles").alias("shingles"))
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    units = max(1, 4 * total // UNIT_SHINGLES)
    dealt = groups.join(sizes, "grp").withColumn("blocks", F.ceil(F.col("shingles") * 2 / F.lit(UNIT_SHINGLES)).cast("int"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.concat_ws("-", "grp", F.least(other, block), F.greatest(other, block)),
    )
    shared = F.array(F.pmod(F.xxhash64("grp"), F.lit(units)).cast("string"))
    dealt = dealt.select("doc_id", F.when(F.col("blocks") > 1, pairs).otherwise(shared).alias("units"))
    texts = maybe_among(docs.select("doc_id", "text"), groups).join(dealt, "doc_id")
    shingled = partial(_sets, length=length, bands=bands, rows=rows)
    sets = texts.mapInPandas(shingled, "doc_id long, units array<string>, shingles array<long>, bands array<long>")
    by_unit = sets.select("doc_id", "shingles", "bands", F.explode("units").alias("unit")).groupBy("unit")

    def linked(unit: pd.DataFrame) -> pd.DataFrame:
        return _unit_links(unit, percent)

    return by_unit.applyInPandas(linked, "u long, v long")


def near_duplicates(
    docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Texts are linked if their sets of runs of ``length`` words agree to ``percent``.
    A pair at similarity s is compared with probability 1 - (1 - s**rows)**bands, so
    a lower percentage needs fewer rows or more bands.

    Null and empty texts have no shingles and are linked with nothing. Rows with
    equal shingle sets are linked through one representative, so that copies are
    neither compared nor listed in pairs. Rows that share an id are one node; a
    null id takes the component of its copies.
    """
    profiles = stored(
        docs.select("doc_id", "text").mapInPandas(
            partial(_profiles, length=length, bands=bands, rows=rows),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "near_profiles",
    )
    same = ["n_shingles", "set_a", "set_b"]
    own = profiles.filter("n_shingles > 0")
    first = own.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    distinct = own.join(first, same).filter("doc_id = first_id").select("doc_id", "n_shingles", "bands")
    keyed = stored(distinct.select("doc_id", "n_shingles", F.explode("bands").alias("band")), "near_bands")
    leaders = keyed.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    proposed = keyed.join(leaders.filter("leader < last"), "band").select(F.col("doc_id").alias("u"), F.col("leader").alias("v"))
    groups = connected_components(proposed)
    members = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))
    members = members.union(groups.select("component", "component").distinct())
    sizes = own.select("doc_id", "n_shingles").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    candidates = stored(members.join(sizes, "doc_id"), "near_groups")
    links = connected_components(_links(docs, candidates, length, percent, bands, rows))
    linked = profiles.join(first, same, "left").join(links, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return linked.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one_each(
    docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """The documents without those that a smaller id of their group stands for; see ``near_duplicates``."""
    found = near_duplicates(docs, length, percent, bands, rows)
    dropped = stored(found.filter("not kept").select("doc_id").distinct(), "near_dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document of a folder."""
    return near_duplicates(documents(spark, folder))
