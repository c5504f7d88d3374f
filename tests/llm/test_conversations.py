"""Conversation repair against a shortest-path search over whole conversations."""

import hashlib
import heapq
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.llm.conversations import cheapest_edits, edit_cost, repair

SCHEMA = "conv_id long, turn long, role string, text string"
ALLOWED = re.compile(r"s?(ua)*u?")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """All repaired prefixes in order of cost, then of edits; the first whole one wins."""
    marks = faults(turns)
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, place, said = heapq.heappop(heap)
        roles = "".join(role[:1] for role, _ in said)
        if (place, roles[-1:]) in done:
            continue
        done.add((place, roles[-1:]))
        if place == len(turns) and roles[-1:] in ("", "a"):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in said)
        ways = [("I", 3, 0, (role, "")) for role in ("user", "assistant")]
        if place < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", place + 1, said))
            role, text = turns[place]
            if marks[place] not in ("blank", "duplicate"):
                late = 3 if marks[place] == "truncated" else 0
                ways += [("K", late, 1, (role, text)), *(("R", 3 + late, 1, (other, text)) for other in ("user", "assistant"))]
        for edit, more, step, turn in ways:
            if turn[0][:1] in "sua" and ALLOWED.fullmatch(roles + turn[0][:1]):
                heapq.heappush(heap, (cost + more, audit + edit, place + step, (*said, turn)))


TURNS = st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", " "]), st.sampled_from(["Yes.", "No! ", "and so", " \n", "", "a.b?"])), max_size=8)


@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_edits_are_the_first_of_the_cheapest(turns):
    number = {"": 0, "blank": 1, "duplicate": 2, "truncated": 3}
    kinds = bytes(4 * number[fault] + "sua ".index(role[0]) for fault, (role, _) in zip(faults(turns), turns))
    cost, audit, _ = cheapest(turns)
    assert (edit_cost(kinds, cheapest_edits(kinds)), cheapest_edits(kinds)) == (cost, audit)


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: one conversation each without faults, with every fault, and with nothing to save.
    said = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 1, "user", "Hello there"), (2, 4, "user", "One."), (2, 5, "user", "One."), (2, 7, "assistant", "Two"), (2, 8, "assistant", None),
            (3, None, None, None), (3, None, "assistant", "x."), (None, 1, "user", "ok."), (None, 2, "assistant", "é" * 5000 + "."), (4, 1, "user", "")]
    return said


def test_repair_equals_the_search(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("audit", F.lit(1)).withColumn("_conv", F.lit(2))
    found = {row["conv_id"]: row for row in repair(spark, turns.repartition(3)).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conversation, row in found.items():
        own = [(turn, role or " ", " " if text is None else text) for name, turn, role, text in rows if name == conversation]
        if conversation == 3:  # no turn has a number; the repair decides the order by itself
            assert (row["blank"], row["gaps"]) == (1, 0) and row["audit"] in ("DIK", "IKD")
            continue
        own.sort()
        marks, numbers = faults([x[1:] for x in own]), [x[0] for x in own]
        cost, audit, text = cheapest([x[1:] for x in own])
        roles = "".join(x[1][0] for x in own)
        assert [row[x] for x in ("blank", "duplicate", "truncated")] == [marks.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert row["illegal"] == sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:]))
        assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_no_turns_give_no_rows(spark):
    assert repair(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_message_repeated_all_through_is_deleted_but_once(spark):
    turns = spark.range(2000).selectExpr("7L as conv_id", "id div 2 as turn", "'user' as role", "'Again.' as text")
    row = repair(spark, turns).first()
    assert (row["duplicate"], row["gaps"], row["cost"], row["audit"]) == (1999, 0, 4 * 1999 + 3, "K" + "D" * 1999 + "I")
