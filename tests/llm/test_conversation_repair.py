"""The cheapest repair against a plain search, and conversations made up to be odd."""

from __future__ import annotations

import hashlib
import heapq
from itertools import product

import pytest

from marketlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, edits string, place string, is_turn int"


def plain_edits(turns: str) -> tuple[int, str]:
    """The first way to the end when the cheapest, then least, edits are always tried first."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, due))
        if i < len(turns):
            own, extra = turns[i].lower(), int(turns[i].isupper())
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if own != "-":
                heapq.heappush(heap, (cost + extra + 2, edits + "R", i + 1, due))
            if own == due or own == "s" and last == "":
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, own))


def test_search_finds_the_least_of_the_cheapest_edits():
    for length in range(6):
        for turns in map("".join, product("-suoSUA", repeat=length)):
            assert repair.cheapest_edits(turns) == plain_edits(turns), turns


def test_long_conversations_take_time_in_proportion():
    turns = "s" + "uauuaaUA-" * 20_000
    cost, edits = repair.cheapest_edits(turns)
    assert cost == repair.least_costs(turns)[repair.AFTER_SYSTEM][1]
    assert sum(edits.count(edit) for edit in "DKR") == len(turns)


@pytest.fixture(scope="module")
def report(spark):
    # Made-up chat turns, damaged on purpose.
    turns = {
        1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So."), (5, "user", "And")],
        2: [(None, None, None), (None, "user", " \n")],
        3: [(0, "user", "x" * 300_000), (1, "assistant", "Yes!"), (1, "assistant", "Yes!")],
        4: [(3, "assistant", "Late."), (2, "user", "Hm?\n"), (2, "tool", "42.")],
        None: [(0, "user", "No id.")],
    }
    rows = [(c, t, role, text, "clash", "clash", 7) for c, own in turns.items() for t, role, text in own]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = repair.find_edits(conversations)
    left = repair.repaired_turns(conversations, found).collect()
    return {r.conv_id: r for r in repair.repair_report(conversations).collect()}, left


def test_faults_and_edits(report):
    rows, _ = report
    assert {c: tuple(r[1:8]) for c, r in rows.items()} == {
        1: (2, 0, 0, 1, 0, 3, "KKKD"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 1, 1, 1, 4, "KKD"),
        4: (0, 0, 0, 0, 1, 3, "DKK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }


def test_repaired_turns_and_digests(report):
    rows, left = report
    texts = {c: [f"{r.role}:{r.text}" for r in sorted(left, key=lambda r: r.place) if r.conv_id == c] for c in rows}
    assert texts[1] == ["system:Be brief.", "user:Why?", "assistant:So."]
    assert texts[4] == ["user:Hm?\n", "assistant:Late."]
    assert texts[None] == ["user:No id.", "assistant:"]
    for conv_id, row in rows.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(texts[conv_id]).encode()).hexdigest()


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
