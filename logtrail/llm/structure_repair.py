"""Repairing the structure of conversations at the least cost.

A good conversation has an optional system turn and then pairs of user and assistant
turns. Dynamic programming over the rows keeps, for each role that may come last, the
cheapest edits so far. Their sequences share prefixes: each is a node that links to the
one before it. Nodes also know their ancestors 1, 2, 4, ... steps up and a rolling hash of
all edits up to them, so two sequences of equal cost are compared by a search for their
longest common prefix, not letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_ROLES = {"u": "user", "a": "assistant"}
#: The role that has to follow each role; a conversation may also start with a system turn.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_SPACE = " \t\n\x0b\x0c\r"


class EditHistory:
    """Sequences of edits (single letters) that share their prefixes. Node 0 is the empty one."""

    def __init__(self, modulus: int = (1 << 61) - 1, base: int = 1_000_003):
        self.modulus, self.base = modulus, base
        self.letter, self.depth, self.hash, self.up, self.same = [""], [0], [0], [[]], [0]

    def extend(self, node: int, letter: str) -> int:
        ancestors, k = [node], 0
        while k < len(self.up[ancestors[k]]):
            ancestors.append(self.up[ancestors[k]][k])
            k += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.base + ord(letter)) % self.modulus)
        self.up.append(ancestors)
        self.same.append(len(self.same))
        return len(self.up) - 1

    def _prefix(self, node: int, depth: int) -> int:
        away = self.depth[node] - depth
        while away:
            k = away.bit_length() - 1
            node, away = self.up[node][k], away - (1 << k)
        return node

    def _known(self, node: int) -> int:
        """The node that stands for all that were found to hold the same sequence."""
        while self.same[node] != node:
            self.same[node] = node = self.same[self.same[node]]
        return node

    def _verified(self, a: int, b: int) -> tuple[int, int] | None:
        """The first nodes at which two sequences of equal length and hash differ after all, or None.

        What was compared once isn't compared again, so all comparisons together take
        about as many steps as there are nodes.
        """
        found, equal = None, []
        while (a_known := self._known(a)) != (b_known := self._known(b)):
            if self.letter[a] != self.letter[b]:
                found, equal = (a, b), []
            else:
                equal.append((a_known, b_known))
            a, b = self.up[a][0], self.up[b][0]
        for a, b in equal:
            self.same[self._known(a)] = self._known(b)
        return found

    def less(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in the order of strings."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._prefix(a, depth), self._prefix(b, depth)
        if self.hash[x] != self.hash[y]:
            for k in reversed(range(len(self.up[x]))):  # the longest common prefix ends above the last step that differs
                if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                    x, y = self.up[x][k], self.up[y][k]
            differ = self._verified(self.up[x][0], self.up[y][0]) or (x, y)
        else:
            differ = self._verified(x, y)
        if differ is None:
            return self.depth[a] < self.depth[b]
        return self.letter[differ[0]] < self.letter[differ[1]]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


class Turn(NamedTuple):
    role: str
    text: str
    #: blank, duplicate, truncated or none
    fault: str


def with_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """The first fault of each (role, text), in their order."""
    seen, turns = set(), []
    for role, text in rows:
        visible = text.rstrip(_SPACE)
        if not visible:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    return turns


def cheapest_edits(turns: list[Turn], history: EditHistory | None = None) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: Keep, Rerole, Delete or Insert; of equal ones the least string.

    Neither of two sequences that cost the same for the same rows can be the start of the
    other, so the least one stays the least whatever follows.
    """
    history = history or EditHistory()

    def offer(best: dict, last: str, cost: int, node: int, letter: str) -> None:
        if last not in best or cost < best[last][0]:
            best[last] = cost, history.extend(node, letter)
        elif cost == best[last][0] and history.less(new := history.extend(node, letter), best[last][1]):
            best[last] = cost, new

    def with_insertions(best: dict) -> dict:
        best = dict(best)
        for _ in range(2):  # a third insertion in a row repeats a role that was cheaper to have
            for last, (cost, node) in list(best.items()):
                offer(best, _NEXT[last], cost + INSERT, node, "I")
        return best

    best = {"": (0, 0)}
    for turn in turns:
        after: dict = {}
        extra = TRUNCATED if turn.fault == "truncated" else 0
        for last, (cost, node) in with_insertions(best).items():
            offer(after, last, cost + DELETE, node, "D")
            if turn.fault in ("blank", "duplicate"):
                continue
            initial = turn.role[:1]
            if initial == _NEXT[last] or (initial == "s" and last == ""):
                offer(after, initial, cost + extra, node, "K")
            offer(after, _NEXT[last], cost + REROLE + extra, node, "R")
        best = after
    ends = [end for last, end in with_insertions(best).items() if last in ("", "a")]
    least = ends[0]
    for end in ends[1:]:
        if end[0] < least[0] or (end[0] == least[0] and history.less(end[1], least[1])):
            least = end
    return least[0], history.text(least[1])


def apply_edits(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn after the edits."""
    out, rows, last = [], iter(turns), ""
    for edit in audit:
        turn = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        role = turn.role if edit == "K" else _ROLES[_NEXT[last]]
        out.append((role, turn.text if turn else ""))
        last = role[:1]
    return out


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SCHEMA = ", ".join(f"{c} long" for c in _COUNTS) + ", audit string, repaired array<struct<role: string, text: string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repaired(rows: list[dict]) -> dict:
    turns = with_faults([(r["role"], r["text"]) for r in rows])
    numbers = {r["turn"] for r in rows} - {None}
    initials = [t.role[:1] for t in turns]
    cost, audit = cheapest_edits(turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: sum(t.fault == fault for t in turns) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = dict.fromkeys(_COUNTS, pa.int64()) | {"audit": pa.string(), "repaired": _TURNS}
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            made = [_repaired(rows) for rows in batch.column(1).to_pylist()]
            columns = [pa.array([m[name] for m in made], kind) for name, kind in types.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", *types])


def repair_conversations(turns: DataFrame, present: Column | None = None) -> DataFrame:
    """Find the faults of every conversation and repair its structure at the least cost.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Rows are taken
    by turn (null first), then role and text. A null role or text counts as empty, and rows
    with a null conv_id form one conversation. Where ``present`` is given and isn't true, a
    row only says that its conversation exists.

    Returns conv_id; gaps, turn numbers missing between the first and the last; rows that are
    blank, duplicate or truncated, each counted for its first fault; illegal, neighbours that may
    not follow each other; cost; audit, a letter for every edit; and repaired, the turns after
    them. A conversation is one value, so it has to fit in a task's memory.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    found = row if present is None else F.when(present, row)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(found)).alias("turns"))
    return grouped.mapInArrow(_repair, f"conv_id {dict(turns.dtypes)['conv_id']}, {_SCHEMA}")
