"""Conversation repair against a uniform-cost search over all edits."""

import hashlib
import heapq
import random

import pytest

from meterline.llm.conversation_repair import cheapest_edits, edited_turns, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_by_trying_all(marks):
    """(cost, edits) of the best repair: the queue is ordered by cost, then by the edits as text."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, state = heapq.heappop(queue)
        if at == len(marks) and state in ("", "a"):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        due = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
        heapq.heappush(queue, (cost + 2, edits + "I", at, due))
        if at < len(marks):
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state))
            role, broken = marks[at].lower(), marks[at].isupper()
            if role not in " =":
                heapq.heappush(queue, (cost + 2 + broken, edits + "R", at + 1, due))
                if role == due or (role == "s" and state == ""):
                    heapq.heappush(queue, (cost + broken, edits + "K", at + 1, role))


@pytest.mark.parametrize("longest", [1, 3, 9, 70, 200])
def test_search_finds_the_first_of_the_cheapest_repairs(longest):
    draw = random.Random(longest)
    for _ in range(300):
        marks = "".join(draw.choice(" =suauauaoSUAO") for _ in range(draw.randint(1, longest)))
        assert cheapest_edits(marks) == cheapest_by_trying_all(marks)[1], marks


def test_long_conversations_take_time_in_proportion():
    draw = random.Random(3)
    marks = "".join(draw.choice(" =uaUAos") if draw.random() < 0.1 else "ua"[i % 2] for i in range(20_000))
    edits = cheapest_edits(marks)
    assert sum(e != "I" for e in edits) == len(marks)


# Chat turns below are made up for these tests.
def report(spark, rows, schema=SCHEMA):
    return {r["conv_id"]: r.asDict() for r in repair_report(spark.createDataFrame(rows, schema)).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_on_small_conversations(spark):
    found = report(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "and then"),
        (3, 5, "assistant", "Late."), (3, 1, "user", " \n\t"), (3, None, "user", "First?"),
        (4, None, None, None), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ])
    clean = dict(gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0)
    assert found[1] == clean | dict(conv_id=1, audit="KKK", repaired_sha256=digest("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert found[2] == clean | dict(conv_id=2, gaps=2, duplicate=1, truncated=1, illegal=1, cost=4, audit="KDK",
                                    repaired_sha256=digest("user:Hi!", "assistant:and then"))
    assert found[3] == clean | dict(conv_id=3, gaps=3, blank=1, illegal=1, cost=3, audit="KDK", repaired_sha256=digest("user:First?", "assistant:Late."))
    assert found[4] == clean | dict(conv_id=4, blank=1, cost=3, audit="D", repaired_sha256=digest(""))
    assert found[None]["audit"] == "KK"


def test_very_long_text_and_hot_conversation(spark):
    long = "word " * 200_000 + "end."
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)] + [(8, 0, "user", long)]
    found = report(spark, rows)
    assert found[7]["audit"] == "K" * 3000 and found[7]["cost"] == 0
    assert found[8]["audit"] == "KI" and found[8]["repaired_sha256"] == digest("user:" + long, "assistant:")


def test_empty_table_and_clashing_columns(spark):
    assert report(spark, []) == {}
    rows = spark.createDataFrame([("c", 1, "user", "Hi!", "x", "y")], "conv string, n long, who string, said string, role string, mark string")
    edits = edited_turns(rows, "conv", "n", "who", "said").collect()
    assert [(e["conv"], e["edit"], e["role"], e["text"]) for e in edits] == [("c", "K", "user", "Hi!"), ("c", "I", "assistant", "")]
