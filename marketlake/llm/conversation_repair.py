"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Blank and repeated turns have to go; other turns may
be kept, given another role or deleted, and empty turns may be inserted. The
cheapest edits are found by iterative-deepening A*: a depth-first search tries
the edits in ASCII order of their letters, under a cost bound that grows by the
least amount some path fell short until one reaches the end. States that failed are remembered with the budget
they failed with, so none is searched twice for the same budget. The first path
found is therefore the answer, and the least in ASCII order of those that cost
the same.

The search sees one character per turn. Texts are streamed past the edits it
found, in the order of the turns, so that no conversation is held in memory whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

# Where a conversation stands: nothing yet, or after a turn of this role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
SOUND_ENDS = (START, AFTER_ASSISTANT)
NEXT_ROLE = ("user", "user", "assistant", "user")
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
MAY_FOLLOW = ({"s", "u", ""}, {"u"}, {"a"}, {"u", ""})  # by state; "" is the end

# One character per turn: its role's initial, upper case if its text is truncated.
DOOMED, OTHER_ROLE = "-", "o"
WHITE_SPACE = " \t\n\v\f\r"
ROWS_AT_ONCE = 1024


def _moves(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open at a turn in a state: letter, turns used up, next state, cost."""
    then = AFTER[NEXT_ROLE[state][0]]
    moves = [(INSERT, 0, then, INSERT_COST)]
    if turn:
        moves.insert(0, (DELETE, 1, state, DELETE_COST))
    if turn and turn != DOOMED:
        role, extra = turn.lower(), TRUNCATED_COST * turn.isupper()
        if role in MAY_FOLLOW[state]:
            moves.append((KEEP, 1, AFTER[role], extra))
        moves.append((REROLE, 1, then, REROLE_COST + extra))
    return moves


MOVES = {turn: [_moves(turn, state) for state in range(4)] for turn in ["", DOOMED, *"suaoSUAO"]}


def least_costs(turns: str) -> list[array]:
    """A lower bound, by state and turn, for the cost of repairing the rest.

    Doomed turns cost a deletion and truncated ones their surcharge. Every run of
    neighbours that may not follow each other needs an edit for each two of its
    places, as one edit touches at most two. A system turn can be followed only
    while nothing has been kept before it.
    """
    n = len(turns)
    bounds = [array("q", bytes(8 * (n + 1))) for _ in range(4)]
    for states, leaders in (((START,), "sua"), ((AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT), "ua")):
        fixed, later, run, first = 0, 0, 0, ""
        for i in range(n, -1, -1):
            turn = turns[i] if i < n else ""
            if turn == DOOMED:
                fixed += DELETE_COST
            elif turn:
                role = turn.lower()
                fixed += TRUNCATED_COST * turn.isupper()
                if role in leaders and first in MAY_FOLLOW[AFTER[role]]:
                    later, run = later + (run + 1) // 2, 0
                else:
                    run += 1
                first = role
            for state in states:
                breaks = run + (first not in MAY_FOLLOW[state])
                bounds[state][i] = fixed + INSERT_COST * (later + (breaks + 1) // 2)
    return bounds


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound."""
    n, least = len(turns), least_costs(turns)
    failed = [array("q", [-1]) * (n + 1) for _ in range(4)]
    bound = least[START][0]
    while True:
        edits: list[str] = []
        place, state, budget, needed = 0, START, bound, None
        open_moves = [(place, state, budget, iter(MOVES[turns[0] if n else ""][state]))]
        while open_moves:
            place, state, budget, moves = open_moves[-1]
            if place == n and state in SOUND_ENDS:
                return bound - budget, "".join(edits)
            for letter, used, then, cost in moves:
                left, at = budget - cost, place + used
                short = max(least[then][at], failed[then][at] + 1) - left
                if short > 0:
                    needed = short if needed is None else min(needed, short)
                else:
                    edits.append(letter)
                    open_moves.append((at, then, left, iter(MOVES[turns[at] if at < n else ""][then])))
                    break
            else:
                failed[state][place] = budget
                open_moves.pop()
                if edits:
                    edits.pop()
        bound += needed


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)


def _turns(conversations: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Every conversation in one partition, its turns in order; equal turn numbers by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _conv_schema(conversations: DataFrame, columns: str) -> tuple[StructType, pa.Schema]:
    """A schema that starts with the conversation id, for Spark and for Arrow."""
    schema = conversations.select("conv_id").schema
    for column in columns.split(", "):
        schema = schema.add(*column.split(" "))
    return schema, to_arrow_schema(schema)


def find_edits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits``. A turn counts
    under its first fault: no visible character, role and text as in an earlier
    turn, or a last visible character other than ``.``, ``!`` and ``?``. ``gaps``
    counts turn numbers that are missing between the first and the last, ``illegal`` the
    neighbours whose roles may not follow each other. ``edits`` has a letter for
    every turn and insertion: D delete, I insert, K keep, R other role.

    Null turn numbers come first and null roles and texts count as empty. Rows with the same turn
    number are ordered by role and text. An empty table gives no rows.
    """
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    ended = visible.endswith(".") | visible.endswith("!") | visible.endswith("?")
    fault = F.when(visible == "", F.lit("blank")).when(~ended, F.lit("truncated"))
    # The length keeps a role and a text apart from any other split of the same characters.
    key = F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
    turns = _in_order(_turns(conversations)).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), key.alias("key")
    )
    schema, arrow = _conv_schema(
        conversations, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
    )

    def summary(conv_id, numbers: list, codes: list[str], faults: dict[str, int], illegal: int) -> tuple:
        low, high, distinct = numbers
        gaps = high - low + 1 - distinct if distinct else 0
        cost, edits = cheapest_edits("".join(codes))
        return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            current = None
            for conv_id, turn, initial, fault, key in _rows(batches):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        yield summary(*current)
                    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
                    numbers, codes, seen, before = [None, None, 0], [], set(), None
                    current = [conv_id, numbers, codes, faults, 0]
                if turn is not None and turn != numbers[1]:
                    numbers[:] = [turn if numbers[2] == 0 else numbers[0], turn, numbers[2] + 1]
                if fault != "blank" and key in seen:
                    fault = "duplicate"
                seen.add(key)
                if fault:
                    faults[fault] += 1
                if before is not None and before + initial not in ("su", "ua", "au"):
                    current[4] += 1
                before = initial
                code = initial if initial in AFTER else OTHER_ROLE
                codes.append(DOOMED if fault in ("blank", "duplicate") else code.upper() if fault else code)
            if current is not None:
                yield summary(*current)

        return _batches(found(), arrow)

    return turns.mapInArrow(search, schema)


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns that ``found``, a result of ``find_edits``, leaves: ``conv_id, place, edit, role, text``.

    ``place`` numbers the turns of a conversation from 0. The turns of one conversation
    lie in one partition, in order. Conversations with no turn left give no rows.
    """
    lines = _turns(conversations).withColumn("is_turn", F.lit(True))
    edits = found.select(
        "conv_id",
        F.lit(None).cast("long").alias("turn"),
        F.lit("").alias("role"),
        F.col("edits").alias("text"),
        F.lit(False).alias("is_turn"),
    )
    rows = _in_order(lines.unionByName(edits), "is_turn").select("conv_id", "is_turn", "role", "text")
    schema, arrow = _conv_schema(conversations, "place long, edit string, role string, text string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            edits, at, place, state = "", 0, 0, START
            conversation = None

            def inserted() -> Iterator[tuple]:
                nonlocal at, place, state
                while at < len(edits) and edits[at] == INSERT:
                    role = NEXT_ROLE[state]
                    yield conversation, place, INSERT, role, ""
                    at, place, state = at + 1, place + 1, AFTER[role[0]]

            for conv_id, is_turn, role, text in _rows(batches):
                if not is_turn:  # the edits come before the turns of their conversation
                    conversation, edits, at, place, state = conv_id, text, 0, 0, START
                    yield from inserted()
                    continue
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    role = NEXT_ROLE[state] if edit == REROLE else role
                    yield conv_id, place, edit, role, text
                    place, state = place + 1, AFTER[role[0]]
                yield from inserted()

        return _batches(turns(), arrow)

    return rows.mapInArrow(apply, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of each conversation of ``repaired_turns``."""
    schema, arrow = _conv_schema(repaired, "repaired_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            current, lines = None, None
            for conv_id, place, role, text in _rows(batches):
                if place == 0:
                    if lines is not None:
                        yield current, lines.hexdigest()
                    current, lines = conv_id, hashlib.sha256()
                else:
                    lines.update(b"\n")
                lines.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            if lines is not None:
                yield current, lines.hexdigest()

        return _batches(digests(), arrow)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """The faults and edits of every conversation with a digest of what the repair leaves.

    A conversation with nothing left has the digest of an empty text.
    """
    found = find_edits(conversations)
    digests = conversation_digests(repaired_turns(conversations, found)).withColumnRenamed("conv_id", "of")
    return found.join(digests, found["conv_id"].eqNullSafe(digests["of"]), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )
