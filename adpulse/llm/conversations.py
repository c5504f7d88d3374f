"""Repair of conversations whose turns are missing, repeated, empty, cut off or in the wrong role.

A repaired conversation alternates user and assistant turns, ends with the assistant
and may begin with a system turn. The cheapest edits that give one are found by
divide and conquer: cost vectors over the four states a conversation can be in run
forward over one half and backward over the other, the state where they meet best
splits the problem, and each half is solved the same way, in space linear in its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import written

BLANKS = " \t\n\v\f\r"
#: Costs of edits; keeping a turn is free.
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
#: Faults of a turn, of which the first counts, and initials of roles; a turn's kind is 4 * fault + initial.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INITIALS = "sua"
#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or reroled turn takes in each state, which is also the next state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert at the end of a conversation in each state.
CLOSING = (0, 2, 1, 0)
_FAR = 1 << 40

#: Cost and order of the best edits that lead to each state; costs are relative to the least.
Front = tuple[tuple[int, int], ...]


@cache
def _step(kind: int, state: int) -> tuple[tuple[int, str], ...]:
    """Cheapest cost and edits, for each following state, of passing one turn: inserts before it, then its own edit."""
    fault, initial = divmod(kind, 4)
    best = [(_FAR, "")] * 4
    for inserts in range(3):
        ways = [(DELETE, "D", state)]
        if fault not in (BLANK, DUPLICATE):
            late = CUT_OFF if fault == TRUNCATED else 0
            ways.append((REROLE + late, "R", NEXT[state]))
            if initial + 1 == NEXT[state] or initial + 1 == SYSTEM and state == START:
                ways.append((late, "K", initial + 1))
        for cost, edit, after in ways:
            best[after] = min(best[after], (inserts * INSERT + cost, "I" * inserts + edit))
        state = NEXT[state]
    return tuple(best)


def _relative(cost: int, least: int) -> int:
    return cost - least if cost < _FAR // 2 else _FAR


@cache
def _forward(front: Front, kind: int) -> Front:
    """Move a front past one turn.

    The edits that reach different states never begin with one another, so their
    ASCII order follows from the order before this turn and the edits at it.
    """
    ways = [min((cost + more, order, edits) for (cost, order), (more, edits) in zip(front, [_step(kind, x)[after] for x in range(4)]))
            for after in range(4)]
    least = min(cost for cost, _, _ in ways)
    places = sorted(way[1:] for way in ways)
    return tuple((_relative(cost, least), places.index((order, edits))) for cost, order, edits in ways)


@cache
def _backward(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Least cost from each state before a turn to the end, relative to the best state."""
    before = [min(more + cost for (more, _), cost in zip(_step(kind, state), costs)) for state in range(4)]
    return tuple(_relative(cost, min(before)) for cost in before)


def _solve(kinds: memoryview, state: int, ends: tuple[int, ...]) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits of some turns from ``state``, given the cost of each end state; and that state."""
    if len(kinds) == 1:
        _, edits, after = min((cost + end, edits, after) for after, ((cost, edits), end) in enumerate(zip(_step(kinds[0], state), ends)))
        return edits, after
    half = len(kinds) // 2
    front = tuple((0 if x == state else _FAR, x) for x in range(4))
    for kind in kinds[:half]:
        front = _forward(front, kind)
    costs = ends
    for kind in reversed(kinds[half:]):
        costs = _backward(costs, kind)
    _, _, middle = min((cost + rest, order, x) for x, ((cost, order), rest) in enumerate(zip(front, costs)))
    first, _ = _solve(kinds[:half], state, tuple(0 if x == middle else _FAR for x in range(4)))
    second, after = _solve(kinds[half:], middle, ends)
    return first + second, after


def cheapest_edits(kinds: bytes) -> str:
    """Initials of the edits (Delete, Insert, Keep, Rerole) that repair a conversation at least cost, the ASCII-least of such."""
    if not kinds:
        return ""
    edits, state = _solve(memoryview(kinds), START, tuple(INSERT * x for x in CLOSING))
    return edits + "I" * CLOSING[state]


def edit_cost(kinds: bytes, edits: str) -> int:
    """What the edits of a conversation cost, cut-off turns that stay included."""
    own = [edit for edit in edits if edit != "I"]
    kept = sum(edit != "D" and kind // 4 == TRUNCATED for kind, edit in zip(kinds, own))
    return INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D") + CUT_OFF * kept


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and edits of each conversation, from turns sorted by conversation and order; keeps one byte a turn."""
    fields = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds, turns, last, id_type = bytearray(), [0, None, None], None, None

    def told(conversation: object) -> tuple:
        audit = cheapest_edits(bytes(kinds))
        faults = [sum(kinds.count(4 * fault + initial) for initial in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        legal = sum((one % 4, two % 4) in ((0, 1), (1, 2), (2, 1)) for one, two in zip(kinds, kinds[1:]))
        count, least, most = turns
        gaps = most - least + 1 - count if count else 0
        return conversation, gaps, *faults, len(kinds) - 1 - legal, edit_cost(kinds, audit), audit

    for batch in batches:
        id_type, found = batch.schema.field("conv_id").type, []
        for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "said", "kind", "first"))):
            conversation, turn, said, kind, first = row
            if last and last[0] != conversation:
                found.append(told(last[0]))
                kinds, turns, last = bytearray(), [0, None, None], None
            if turn is not None and turn != turns[2]:
                turns = [turns[0] + 1, turn if turns[1] is None else turns[1], turn]
            again = not first or last is not None and last[1:3] == (turn, said)
            kinds.append(kind % 4 + 4 * DUPLICATE if again and kind // 4 != BLANK else kind)
            last = row
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(values, id_type if name == "conv_id" else None) for name, values in zip(fields, zip(*found))], fields)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([value], id_type if name == "conv_id" else None) for name, value in zip(fields, told(last[0]))], fields)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation; its edits come before its turns, which pass one by one."""
    conversation = digest = id_type = None
    edits, place, state, lines = "", 0, START, 0

    def say(role: str, text: str) -> None:
        nonlocal lines
        digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
        lines += 1

    def insert() -> None:
        nonlocal place, state
        while edits[place:place + 1] == "I":
            state, place = NEXT[state], place + 1
            say(ROLES[state], "")

    for batch in batches:
        id_type, found = batch.schema.field("conv_id").type, []
        for own, audit, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                if digest:
                    insert()
                    found.append((conversation, digest.hexdigest()))
                conversation, digest, edits, place, state, lines = own, hashlib.sha256(), audit, 0, START, 0
                continue
            insert()
            edit, place = edits[place], place + 1
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
            say(role if edit == "K" else ROLES[state], text)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], id_type), pa.array([x for _, x in found])], ["conv_id", "repaired_sha256"])
    if digest:
        insert()
        yield pa.RecordBatch.from_arrays([pa.array([conversation], id_type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def _kind() -> Column:
    """A turn's kind as far as the turn itself tells it."""
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(shown == "", BLANK).when(F.substring(shown, -1, 1).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    return 4 * fault + F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(3)


def repair(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Per conversation: missing turn numbers (gaps); blank, duplicate and truncated turns,
    each counted under its first fault; neighbours whose roles do not follow one another
    (illegal); the least cost of a repair, its edits in order (audit) and a digest of the
    repaired text. A null role or text counts as one space, and turns without a number
    come first. Turns with equal numbers are put in order by a digest of role and text,
    so repeated rows stand together. Null ids form one conversation; no rows give no
    rows. Other columns are ignored.

    A digest of a whole text runs through it from start to end, so one task reads all
    turns of a conversation, one batch at a time; besides, it holds one letter a turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))))
    # A message is new where it stands first. The place makes the join key, as one message may fill a conversation.
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(F.min(place).alias("_place"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")) & F.col("turn").eqNullSafe(F.col("_place.turn"))
    marked = rows.select("conv_id", "turn", "said", _kind().cast("int").alias("kind")).join(firsts, same, "left")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "said"]
    marked = marked.select("conv_id", "turn", "said", "kind", F.col("_said").isNotNull().alias("first"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    plans = written(spark, marked.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_plan, f"conv_id {id_type}, {counts}, audit string"), "conversation-edits")

    heads = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("said"), F.lit("").alias("role"), F.lit("").alias("text"))
    texts = heads.unionByName(rows.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "said", "role", "text"))
    texts = texts.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:]).select("conv_id", "audit", "role", "text")
    digests = texts.mapInArrow(_digest, f"conv_id {id_type}, repaired_sha256 string").withColumnRenamed("conv_id", "_conv")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
