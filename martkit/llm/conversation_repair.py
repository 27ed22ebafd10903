"""Repair of conversations whose turns were dropped, doubled, emptied, cut off or mislabelled.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in
alternation. The cheapest edits are found in one pass over a conversation's turns: for each role that the
repaired part may end with, the best edits so far survive. Survivors hang in one tree of edits, and as soon
as all of them go back to the same edit, everything up to it is final and leaves the memory.

Edits: K keeps a turn, R gives it the other role (cost 2), D deletes it (3), I inserts an empty turn (2).
Blank and repeated turns must go; a truncated turn that stays costs 1. Among equally cheap repairs, the
one whose letters come first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
NAMES = {"u": "user", "a": "assistant"}
# The role that comes next, by the first letter of the role before it ("": none yet).
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
# What closes a conversation that ends with this role.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
# Any repair can be continued like any other one for at most this much more, so dearer ones are given up.
DETOUR = 5


def fault(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate (said before with the same role) or truncated."""
    said = text.rstrip(SPACES)
    if not said:
        return "blank"
    if repeated:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


class _Edit:
    """A node of the tree of edits; `uses` counts the edits and survivors that come directly after it."""

    __slots__ = ("after", "letter", "turn", "role", "uses")

    def __init__(self, after: _Edit | None, letter: str, turn: dict | None, role: str | None):
        self.after, self.letter, self.turn, self.role, self.uses = after, letter, turn, role, 0
        if after is not None:
            after.uses += 1


class Repairer:
    """Finds the edits of one conversation. `add` takes the next turn; it and `finish` return final edits.

    A survivor is (cost, rank, last edit). Ranks order the survivors by all their letters. Before each turn's
    own letter only I can have been added, so no survivor's letters begin another's, and comparing ranks and
    then the new letters compares the complete texts.
    """

    def __init__(self) -> None:
        self.root = _Edit(None, "", None, None)
        self.root.uses = 1
        self.survivors = {"": (0, 0, self.root)}

    def add(self, turn: dict) -> list[_Edit]:
        own, late = turn["role"][:1], turn["fault"] == "truncated"
        best: dict[str, tuple] = {}

        def offer(end: str, cost: int, rank: int, letters: str, before: str) -> None:
            if end not in best or (cost, rank, letters) < best[end][:3]:
                best[end] = (cost, rank, letters, before)

        for before, (cost, rank, _) in self.survivors.items():
            offer(before, cost + COSTS["D"], rank, "D", before)
            if turn["fault"] in ("blank", "duplicate"):
                continue
            if own == "s" and before == "":
                offer("s", cost + late, rank, "K", before)
            end = before
            for inserted in ("", "I", "II")[: 3 if before in ("", "s") else 2]:
                end = NEXT[end]
                letter = "K" if own == end else "R"
                offer(end, cost + late + COSTS["I"] * len(inserted) + COSTS[letter], rank, inserted + letter, before)

        limit = min(cost for cost, *_ in best.values()) + DETOUR
        ranked = sorted((found[1:3], end) for end, found in best.items() if found[0] <= limit)
        earlier, self.survivors = self.survivors, {}
        for rank, (_, end) in enumerate(ranked):
            cost, _, letters, before = best[end]
            self.survivors[end] = (cost, rank, self._grow(earlier[before][2], before, letters, turn))
        for _, _, node in earlier.values():
            self._release(node)
        return self._final()

    def finish(self) -> list[_Edit]:
        """The edits that were still open, with the turns that have to be added at the end."""
        total = lambda end: (self.survivors[end][0] + COSTS["I"] * len(CLOSING[end]), self.survivors[end][1])
        end = min(self.survivors, key=total)
        earlier, self.survivors = self.survivors, {}
        self.survivors[end] = (0, 0, self._grow(earlier[end][2], end, CLOSING[end], None))
        for _, _, node in earlier.values():
            self._release(node)
        return self._final()

    @staticmethod
    def _grow(node: _Edit, end: str, letters: str, turn: dict | None) -> _Edit:
        """Adds the edits `letters` after `node`, where the repaired part ends with the role `end`."""
        for letter in letters:
            if letter == "K":
                role = turn["role"]
            elif letter == "D":
                role = None
            else:
                end = NEXT[end]
                role = NAMES[end]
            node = _Edit(node, letter, None if letter == "I" else turn, role)
        node.uses += 1
        return node

    def _release(self, node: _Edit) -> None:
        node.uses -= 1
        while node.uses == 0 and node is not self.root:
            node = node.after
            node.uses -= 1

    def _final(self) -> list[_Edit]:
        """Moves the root to the last edit that all survivors share; returns the edits up to there."""
        if self.root.uses > 1:
            return []
        _, _, node = next(iter(self.survivors.values()))
        path = []
        while node is not self.root:
            path.append(node)
            node = node.after
        shared = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.after = None
            shared.append(self.root)
        return shared


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation: conv_id, turn, fault, edit, old_role, role, text.

    `turns` has conv_id, turn (nulls first), role and text; other columns are ignored. There is a row for
    each of its rows and one for each inserted turn (old_role null); role is null where a turn is deleted.
    Null roles and texts count as empty, a null conv_id is a conversation of its own, and turns with the
    same number are taken by role and text. Rows of a conversation lie together, in its order.

    A conversation is read as a stream by one task, since each edit depends on those before it. Held in
    memory are the turns whose edits are still open, mostly two or three.
    """
    told = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    told = told.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    told = told.sortWithinPartitions("conv_id", "turn", "role", "text")
    empty = lambda name: F.lit(None).cast("string").alias(name)
    out = turns.select("conv_id", "turn", *map(empty, ("fault", "edit", "old_role", "role", "text"))).schema
    return told.mapInArrow(_edit_rows, out)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types, held = {}, []
    names = ["conv_id", "turn", "fault", "edit", "old_role", "role", "text"]

    def rows() -> Iterator[dict]:
        for batch in batches:
            types.update(zip(batch.schema.names, batch.schema.types, strict=True))
            yield from batch.to_pylist()

    def packed() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        kinds = [types["conv_id"], types["turn"], *[pa.string()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    def row(conv_id: object, e: _Edit) -> tuple:
        turn = e.turn or {"turn": None, "fault": None, "role": None, "text": ""}
        return conv_id, turn["turn"], turn["fault"], e.letter, turn["role"], e.role, turn["text"]

    size = 0
    for conv_id, conversation in groupby(rows(), key=lambda r: r["conv_id"]):
        repairer = Repairer()
        for turn in conversation:
            turn["fault"] = fault(turn["text"], turn["repeated"])
            held += [row(conv_id, e) for e in repairer.add(turn)]
            size += len(turn["text"])
            if held and (len(held) >= 10_000 or size >= 4_000_000):
                yield packed()
                held, size = [], 0
        held += [row(conv_id, e) for e in repairer.finish()]
    if held:
        yield packed()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of what `repair_turns` returned.

    gaps (missing turn numbers), blank, duplicate and truncated turns, illegal (neighbours whose roles do
    not follow each other), cost, audit (the edits' letters) and repaired_sha256, the digest of the repaired
    `role:text` lines. Reads the edits as a stream, in the order in which they lie.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = edits.select(
        "conv_id",
        *[F.lit(None).cast("long").alias(c) for c in counts],
        *[F.lit(None).cast("string").alias(c) for c in ("audit", "repaired_sha256")],
    ).schema

    arrow = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        found = ({"conv_id": key} | summary(own) for key, own in groupby(rows, key=lambda r: r["conv_id"]))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=arrow)

    return edits.mapInArrow(report, schema)


def summary(edits: Iterator[dict]) -> dict:
    """What `repair_report` tells of one conversation, from its edits in order."""
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, letters, first, last, turns, role, lines = hashlib.sha256(), [], None, None, 0, None, 0
    for e in edits:
        letters.append(e["edit"])
        found["cost"] += COSTS[e["edit"]] + (e["fault"] == "truncated" and e["edit"] != "D")
        if e["edit"] != "I":
            if e["fault"]:
                found[e["fault"]] += 1
            if role is not None:
                found["illegal"] += role[:1] + e["old_role"][:1] not in ("su", "ua", "au")
            role = e["old_role"]
            if e["turn"] is not None and e["turn"] != last:
                first, last, turns = e["turn"] if first is None else first, e["turn"], turns + 1
        if e["role"] is not None:
            digest.update(f"{chr(10) if lines else ''}{e['role']}:{e['text']}".encode())
            lines += 1
    found["gaps"] = last - first + 1 - turns if turns else 0
    return found | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()}
