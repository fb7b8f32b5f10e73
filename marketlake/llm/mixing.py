"""Mix sources to target weights with a small minimum-cost flow.

Documents are first added up by the set of sources that they belong to. A flow
over those few sums sends words to the quotas of the sources; each further
repetition of the same words costs more, so repeats come last. The flow is then
turned back into documents by a seeded order.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import documents, stored, whole_text, words_of

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 7

# Slots of the seeded order; only the documents of one slot per pattern are ever sorted.
SLOTS = 4096

Pattern = tuple[str | None, ...]


def source_order(source: str | None) -> tuple[bool, str]:
    """Sources by code point, null last."""
    return source is None, source or ""


def share_out(sizes: Mapping[str | None, int], weights: Sequence[int] = WEIGHTS, most: int = MAX_REPEATS) -> dict[str | None, float]:
    """Split all words over the sources by weight, none above ``most`` times its size.

    What a full source cannot take is shared again by weight until no source is
    above its limit. Weights go round in the order of the sources.
    """
    order = sorted(sizes, key=source_order)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_sources, left = list(order), float(sum(sizes.values()))
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        share = {s: left * weight[s] / total for s in open_sources}
        full = [s for s in open_sources if share[s] > most * sizes[s]]
        if not full:
            return targets | share
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route(capacity: Mapping[Pattern, int], quotas: Mapping[str | None, int], most: int = MAX_REPEATS) -> dict[tuple[Pattern, str | None], int]:
    """Words that each pattern of sources gives to each source at the least cost.

    Copy number k of a pattern's words costs k, so words are repeated only where
    a quota cannot be met otherwise. Augments along the cheapest path, found over
    patterns and sources; both are few.
    """
    flow = {(p, s): 0 for p in capacity for s in p if s in quotas}
    used, left = dict.fromkeys(capacity, 0), dict(quotas)
    members: dict[str | None, list[Pattern]] = {}
    for p, s in flow:
        members.setdefault(s, []).append(p)

    def cheapest() -> list[tuple[Pattern, str | None]] | None:
        """Alternating steps from a pattern with words left to a source with room."""
        queue = [
            (used[p] // size, i, p, [])
            for i, (p, size) in enumerate(capacity.items())
            if size and used[p] < most * size
        ]
        heapq.heapify(queue)
        seen, tie = set(), len(queue)
        while queue:
            cost, _, p, path = heapq.heappop(queue)
            if p in seen:
                continue
            seen.add(p)
            for s in (s for s in p if (p, s) in flow):
                if left[s] > 0:
                    return [*path, (p, s)]
                for other in members[s]:  # takes over what another pattern gives, which then goes elsewhere
                    if other not in seen and flow[other, s] > 0:
                        tie += 1
                        heapq.heappush(queue, (cost, tie, other, [*path, (p, s), (other, s)]))
        return None

    while path := cheapest():
        start = path[0][0]
        room = capacity[start] - used[start] % capacity[start]
        step = min([room, left[path[-1][1]], *(flow[edge] for edge in path[1::2])])
        for i, edge in enumerate(path):
            flow[edge] += step if i % 2 == 0 else -step
        used[start] += step
        left[path[-1][1]] -= step
    return flow


def planned(docs: DataFrame, sources: Column | None = None, seed: int = SEED) -> DataFrame:
    """Every row as struct ``doc``, with ``size``, ``whole`` copies and ``part`` of the words of one more.

    ``sources`` is the array of sources of a row; by default the one in ``source``,
    null being a source of its own. ``targets`` and ``source_sizes`` follow that
    array. The documents of a pattern are drawn in an order that depends on seed,
    id and text alone, so reruns agree, and at most one of them is taken in part.
    Repeated rows each count, texts that are null or empty have size 0, and an
    empty table gives no rows. Texts are not shuffled.
    """
    spark = docs.sparkSession
    pattern = F.sort_array(sources) if sources is not None else F.array("source")
    drawn = F.xxhash64(F.lit(seed), "doc_id", whole_text())
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.to_json(pattern).alias("pattern"),
        F.size(words_of(whole_text())).cast("long").alias("size"),
        drawn.alias("drawn"),
        F.pmod(drawn, F.lit(SLOTS)).alias("slot"),
    )
    slots = stored(sized.groupBy("pattern", "slot").agg(F.sum("size").alias("slot_size")), "mixing_slots")

    # The driver sees one row per pattern of sources.
    keys = {r[0]: tuple(json.loads(r[0])) for r in slots.select("pattern").distinct().collect()}
    capacity = {keys[r[0]]: r[1] for r in slots.groupBy("pattern").agg(F.sum("slot_size")).collect()}
    sizes: dict[str | None, int] = {}
    for p, size in capacity.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + size
    targets = share_out(sizes)
    sent = dict.fromkeys(capacity, 0)
    for (p, _), words in route(capacity, {s: int(t + 0.5) for s, t in targets.items()}).items():
        sent[p] += words
    plan = spark.createDataFrame(
        [(k, *divmod(sent[p], max(capacity[p], 1)), [sizes[s] for s in p], [targets[s] for s in p]) for k, p in keys.items()],
        "pattern string, whole long, rest long, source_sizes array<long>, targets array<double>",
    )

    # Slots are taken in turn; the one in which the rest is used up is the only one whose documents are sorted.
    upto = F.sum("slot_size").over(Window.partitionBy("pattern").orderBy("slot"))
    last = slots.withColumn("upto", upto).join(F.broadcast(plan), "pattern").filter("upto >= rest and upto - slot_size < rest")
    last = last.select("pattern", F.col("slot").alias("last_slot"), (F.col("rest") - F.col("upto") + F.col("slot_size")).alias("room"))
    plan = plan.join(F.broadcast(last), "pattern", "left")
    found = sized.join(F.broadcast(plan), "pattern")

    inside = Window.partitionBy("pattern").orderBy("drawn").rowsBetween(Window.unboundedPreceding, -1)
    sorted_slot = found.filter("slot = last_slot").withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("room") - F.col("ahead")))
    others = found.filter("last_slot is null or slot != last_slot")
    whole_slot = F.when(F.col("slot") < F.col("last_slot"), F.col("size")).otherwise(0)
    columns = ["doc", "size", "source_sizes", "targets", "whole"]
    return others.select(*columns, whole_slot.alias("part")).union(sorted_slot.select(*columns, part.alias("part")))


def mix(docs: DataFrame, sources: Column | None = None, seed: int = SEED, whole_texts: bool = False) -> DataFrame:
    """The mixed documents with the columns of ``docs``: repeated ones several times, others not at all.

    A document taken in part keeps its first words, with single blanks between them.
    With ``whole_texts`` it is taken whole if at least half of it is due, else left,
    and targets are met up to half of one document.
    """
    text, part = F.col("doc.text"), F.col("part")
    if whole_texts:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(0)
    cut = F.array_join(F.slice(words_of(text), F.lit(1), part.cast("int")), " ")
    last = F.when(part == 0, F.array().cast("array<string>")).otherwise(F.array(F.when(part == F.col("size"), text).otherwise(cut)))
    copies = F.concat(F.array_repeat(text, F.col("whole").cast("int")), last)
    rows = planned(docs, sources, seed).select("doc", F.explode(copies).alias("copy"))
    return rows.select(*[F.col("copy").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of a folder the mix takes, beside its source's size and target."""
    return planned(documents(spark, folder)).select(
        "doc.doc_id",
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
    )
