"""Repair conversations so that user and assistant take turns, at the least cost.

A conversation is in order when its roles read: at most one system turn, then pairs of a user and
an assistant turn; an empty one is in order too. Four edits lead there. Keeping a turn (K) costs
nothing, giving it the role that is due (R) 2, deleting it (D) 3, and inserting an empty turn of the
role that is due (I) 2. Blank turns and repeats of an earlier turn must go. A turn that breaks off,
with no ``.``, ``!`` or ``?`` at its end, costs 1 more unless it is deleted. Among the cheapest
repairs the one whose edits come first in ASCII order is taken.

Iterative-deepening A* finds it: a depth-first search tries the edits in ASCII order under a bound
on the cost, and the bound rises to the least cost that it cut off. A table keeps what each failed
state needs at least, so no state is searched twice under the same bound. The first path that ends
in order is the answer.

Turns are read in their order, null turn numbers first; equal numbers go by role and then by a digest
of role and text. A null role or text counts as one space, so a turn without text is blank, and one
without a role never stays as it is. Conversations whose id is null form one conversation. Repeated
rows are repeats of a turn. Each conversation is streamed through one task, which keeps a mark and a
digest for each of its turns, never their texts. An empty table gives an empty result; columns other
than the four named ones are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORDS

#: What a turn may be followed by: the role that is due after each state.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
BLANK, REPEATED = " ", "="
#: Turns searched at a time; later ones are settled first.
BLOCK = 64


def moves(mark: str, state: str) -> list[tuple[str, int, int, str]]:
    """Edits possible at a turn, in ASCII order: (edit, cost, turns taken, state after it).

    ``mark`` is the turn's first letter of its role (``o`` for others), in upper case if it breaks
    off, ``BLANK`` or ``REPEATED``, or empty after the last turn.
    """
    due, found = DUE[state], []
    if mark:
        found.append(("D", COST["D"], 1, state))
    found.append(("I", COST["I"], 0, due))
    if mark.isalpha():
        role, broken = mark.lower(), int(mark.isupper())
        if role == due or role == "s" and not state:
            found.append(("K", COST["K"] + broken, 1, role))
        found.append(("R", COST["R"] + broken, 1, due))
    return found


_MOVES = {(mark, state): moves(mark, state) for mark in ["", BLANK, REPEATED, *"suaoSUAO"] for state in DUE}
#: The least that a turn costs in any state.
_LEAST = {mark: min(cost for edit, cost, taken, _ in sum((_MOVES[mark, s] for s in DUE), []) if taken)
          for mark in [BLANK, REPEATED, *"suaoSUAO"]}


def _first_path(marks: str, low: dict, start: int, state: str, bound: int, stop: int):
    """First path from ``start`` to ``stop`` within ``bound``: (edits, state, what is left), or None.

    ``low`` tells what each state needs at least to reach the end. Failed states raise it.
    """
    last, edits = len(marks), []
    path = [[start, state, bound, iter(_MOVES[marks[start : start + 1], state]), 0, float("inf")]]
    while path:
        here = path[-1]
        at, state, left = here[:3]
        for edit, cost, taken, after in here[3]:
            needs = cost + low[at + taken][after]
            if needs > left:
                here[5] = min(here[5], needs)
                continue
            edits.append(edit)
            if at + taken == stop and (stop < last or after in ("", "a")):
                return "".join(edits), after, left - cost
            path.append([at + taken, after, left - cost, iter(_MOVES[marks[at + taken : at + taken + 1], after]), cost, float("inf")])
            break
        else:
            low[at][state] = here[5]
            path.pop()
            if path:
                edits.pop()
                path[-1][5] = min(path[-1][5], here[4] + here[5])
    return None


@lru_cache(maxsize=1 << 14)
def cheapest_edits(marks: str) -> str:
    """The cheapest edits that bring the marked turns in order, first in ASCII order.

    Long conversations are searched in blocks, the last one first: the table then knows what the
    later turns cost, and a search ends where the next block begins.
    """
    low = [dict.fromkeys(DUE, 0) for _ in range(len(marks) + 1)]
    starts = range(0, len(marks), BLOCK)
    for start in reversed(starts):
        stop = min(start + BLOCK, len(marks))
        least = min(low[stop].values())
        for at in reversed(range(start, stop)):
            least += _LEAST[marks[at]]
            low[at] = dict.fromkeys(DUE, least)
        for state in DUE if start else [""]:
            while not _first_path(marks, low, start, state, low[start][state], stop):
                pass
    found, state, left = "", "", low[0][""]
    for start in starts:
        edits, state, left = _first_path(marks, low, start, state, left, min(start + BLOCK, len(marks)))
        found += edits
    return found


_EDITED = pa.schema([("conv", pa.string()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
                     ("mark", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit conversations whose turns come twice in a row: first their marks, then their texts."""
    conv, marks, seen, edits, at, state = None, [], set(), "", 0, ""

    def inserted(out: list) -> None:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            at, state = at + 1, DUE[state]
            out.append((conv, "I", None, None, None, ROLES[state], ""))

    for batch in batches:
        out = []
        for key, has_text, turn, role, digest, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not has_text:
                if key != conv:
                    inserted(out)
                    conv, marks, seen, edits = key, [], set(), ""
                marks.append(REPEATED if mark != BLANK and digest in seen else mark)
                seen.add(digest)
                continue
            if not edits:
                edits, at, state, row = cheapest_edits("".join(marks)), 0, "", iter(marks)
            inserted(out)
            edit, mark, new_role = edits[at], next(row), role
            at += 1
            if edit == "R":
                state = DUE[state]
                new_role = ROLES[state]
            elif edit == "K":
                state = mark.lower()
            out.append((conv, edit, turn, role, mark, new_role, text))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * len(_EDITED), _EDITED)], schema=_EDITED)
    out = []
    inserted(out)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _EDITED)], schema=_EDITED)


def edited_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit, the edits of a conversation in order within one partition.

    ``edit`` is K, R, D or I; ``role`` and ``text`` are those of the repaired turn (of a deleted one,
    the old ones); ``turn`` and ``old_role`` are null for inserted turns. ``mark`` tells the old
    turn's fault, as in ``moves``. Ids come as text in ``conv``.
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(F.col(conv_id).cast("string").alias("conv"), F.col(turn).cast("long").alias("turn"),
                        filled(role).alias("role"), filled(text).alias("text"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    first = F.left("role", F.lit(1))
    letter = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    mark = (F.when(~F.col("text").rlike(WORDS), BLANK)
            .when(end.isin(".", "!", "?"), letter).otherwise(F.upper(letter)))
    rows = rows.withColumns({"digest": F.xxhash64("role", "text"), "mark": mark})
    twice = F.explode(F.array(F.struct(F.lit(False).alias("has_text"), F.lit(None).cast("string").alias("text")),
                              F.struct(F.lit(True).alias("has_text"), F.col("text"))))
    key = ["conv", "has_text", "turn", "role", "digest"]
    return (rows.select("conv", "turn", "role", "digest", "mark", twice.alias("part"))
            .select("conv", "part.has_text", "turn", "role", "digest", "mark", "part.text")
            .repartition("conv").sortWithinPartitions(*key)
            .mapInArrow(_edited, "conv string, edit string, turn long, old_role string, mark string, role string, text string"))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = pa.schema([("conv", pa.string()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Report:
    """What is told of one conversation, taken from its edits one after another."""

    def __init__(self, conv: str | None):
        self.conv, self.count, self.audit = conv, dict.fromkeys(COUNTS, 0), []
        self.before = self.first_turn = self.last_turn = None
        self.turns, self.text, self.started = 0, hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, old_role: str | None, mark: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.count["cost"] += COST[edit]
        if edit != "I":
            self.count["blank"] += mark == BLANK
            self.count["duplicate"] += mark == REPEATED
            self.count["truncated"] += mark.isupper()
            self.count["cost"] += mark.isupper() and edit != "D"
            self.count["illegal"] += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
            if turn is not None and turn != self.last_turn:
                self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
                self.turns += 1
        if edit != "D":
            self.text.update(f"{chr(10) if self.started else ''}{role}:{text}".encode("utf-8", "replace"))
            self.started = True

    def row(self) -> tuple:
        if self.turns:
            self.count["gaps"] = self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv, *self.count.values(), "".join(self.audit), self.text.hexdigest())


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None
    for batch in batches:
        out = []
        for key, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or key != report.conv:
                if report:
                    out.append(report.row())
                report = _Report(key)
            report.add(*edit)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _REPORT)], schema=_REPORT)
    if report:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(report.row(), _REPORT)], schema=_REPORT)


def repair_report(turns: DataFrame, conv_id: str = "conv_id", **names: str) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` adjacent turns whose
    roles can't follow each other. Each turn counts for its first fault: blank, duplicate or
    truncated. ``repaired_sha256`` is that of the repaired ``role:text`` lines.
    """
    kind = turns.schema[conv_id].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    # Nothing is shuffled in between, so the edits of a conversation still come in order.
    report = edited_turns(turns, conv_id, **names).mapInArrow(_reported, f"conv string, {counts}, audit string, repaired_sha256 string")
    return report.select(F.col("conv").cast(kind).alias(conv_id), *COUNTS, "audit", "repaired_sha256")
