"""Repair damaged conversations: the cheapest edits that make the speakers alternate again.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are sent to tasks by conversation and sorted there, and each task reads them as one stream: between Arrow batches
it carries only the best edits so far for each place in that pattern, so one huge conversation needs little memory.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs where it stays.
TRUNCATED_COST = 5
#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The place that a kept turn leads to, by the place before it and the initial of its role.
STEPS = {(START, "s"): AFTER_SYSTEM, (AFTER_USER, "a"): AFTER_ASSISTANT} | {
    (place, "u"): AFTER_USER for place in (START, AFTER_SYSTEM, AFTER_ASSISTANT)
}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
#: Edits are packed and compressed in blocks of so many turns.
BLOCK = 1 << 16
SPACES = " \t\n\x0b\x0c\r"

PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Best(NamedTuple):
    """The best edits that end in one place: their cost, and their rank among those of all places as text."""

    cost: int
    rank: int


class Move(NamedTuple):
    """How one place is reached over a turn: from where, by which edits, and what they write before the turn's text."""

    source: int
    edits: str
    inserted: tuple[str, ...]
    role: str | None  # None keeps the turn's role
    written: bool


def due_role(place: int) -> str:
    return "assistant" if place == AFTER_USER else "user"


def with_inserts(place: int) -> Iterator[tuple[int, tuple[str, ...]]]:
    """The place itself and those reached by one or two inserted turns; more lead nowhere new."""
    inserted: tuple[str, ...] = ()
    yield place, inserted
    for _ in range(2):
        role = due_role(place)
        place, inserted = STEPS[place, role[0]], (*inserted, role)
        yield place, inserted


@cache
def advance(best: tuple[Best | None, ...], initial: str, faulty: bool, truncated: bool) -> tuple:
    """(best edits, moves, common cost) after one more turn.

    Only differences of cost matter, so few distinct arguments occur and the cache answers nearly every turn. Edits that
    have covered the same turns are never the beginning of one another, so ranks alone order them as text.
    """
    found: dict[int, tuple[int, int, str, Move]] = {}

    def offer(place: int, cost: int, rank: int, move: Move) -> None:
        offered = (cost, rank, move.edits, move)
        if place not in found or offered[:3] < found[place][:3]:
            found[place] = offered

    for source, so_far in enumerate(best):
        if so_far is None:
            continue
        for place, inserted in with_inserts(source):
            cost, edits = so_far.cost + COSTS[INSERT] * len(inserted), INSERT * len(inserted)
            offer(place, cost + COSTS[DELETE], so_far.rank, Move(source, edits + DELETE, inserted, None, False))
            if faulty:
                continue
            cost += TRUNCATED_COST * truncated
            if (place, initial) in STEPS:
                offer(STEPS[place, initial], cost + COSTS[KEEP], so_far.rank, Move(source, edits + KEEP, inserted, None, True))
            role = due_role(place)
            offer(STEPS[place, role[0]], cost + COSTS[REROLE], so_far.rank, Move(source, edits + REROLE, inserted, role, True))
    least = min(x[0] for x in found.values())
    order = sorted(found, key=lambda place: found[place][1:3])
    after = tuple(Best(found[p][0] - least, order.index(p)) if p in found else None for p in range(4))
    return after, tuple(found[p][3] if p in found else None for p in range(4)), least


class Trail:
    """The moves of every turn so far: two bytes each, compressed block by block."""

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.blocks: list[bytes] = []
        self.latest = array("H")

    def add(self, moves: tuple) -> None:
        self.latest.append(self.numbers.setdefault(moves, len(self.numbers)))
        if len(self.latest) == BLOCK:
            self.blocks.append(zlib.compress(self.latest.tobytes(), 1))
            self.latest = array("H")

    def edits_to(self, place: int) -> str:
        kinds, parts = list(self.numbers), []
        for block in (*self.blocks, None)[::-1]:
            numbers = self.latest if block is None else array("H", zlib.decompress(block))
            letters = []
            for number in reversed(numbers):
                move = kinds[number][place]
                letters.append(move.edits[::-1])
                place = move.source
            parts.append("".join(letters)[::-1])
        return "".join(reversed(parts))


class Conversation:
    """Follows one conversation turn by turn."""

    def __init__(self) -> None:
        self.best: tuple[Best | None, ...] = (Best(0, 0), None, None, None)
        self.digests = [hashlib.sha256(), None, None, None]
        self.trail = Trail()
        self.cost = self.blank = self.duplicate = self.truncated = self.illegal = self.n_turns = 0
        self.first_turn = self.last_turn = self.last_initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.last_initial is not None:
            self.illegal += self.last_initial + initial not in LEGAL_NEIGHBOURS
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.n_turns += 1
            self.last_turn = turn
            if self.first_turn is None:
                self.first_turn = turn
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        self.best, moves, cost = advance(self.best, initial, fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += cost
        self.trail.add(moves)
        self.digests = [m and self._extended(m, role, text) for m in moves]

    def _extended(self, move: Move, role: str, text: str):
        written = [f"{r}:" for r in move.inserted]
        if move.written:
            written.append(f"{move.role or role}:{text}")
        digest = self.digests[move.source]
        if not written:
            return digest  # digests are copied before they grow, so places may share one
        digest = digest.copy()
        lead = "\n" if move.source != START else ""
        digest.update((lead + "\n".join(written)).encode("utf-8", "replace"))
        return digest

    def plan(self) -> tuple:
        ends = []
        for place, so_far in enumerate(self.best):
            for end, inserted in with_inserts(place) if so_far else ():
                if end in (START, AFTER_ASSISTANT):
                    ends.append((so_far.cost + COSTS[INSERT] * len(inserted), so_far.rank, INSERT * len(inserted), place, inserted))
        cost, _, edits, place, inserted = min(ends)
        digest = self._extended(Move(place, edits, inserted, None, False), "", "")
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal)
        return (*counts, self.cost + cost, self.trail.edits_to(place) + edits, digest.hexdigest())


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault, if any; conversations stay whole and in order within a task.

    Both the search for duplicates and the final order use the one shuffle by conversation.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    bare = F.trim("text", F.lit(SPACES))
    fault = (
        F.when(bare == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    numbered = turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    return numbered.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair, as counts, edits and a digest of the repaired turns.

    turns has conv_id, turn, role and text; other columns are ignored. A turn's first fault counts: blank (no text),
    duplicate (role and text stand earlier) or truncated (no closing mark). Blank and duplicate turns must go. The audit
    lists the edits in order: K keeps a turn, R gives it the role due, D deletes it, I inserts an empty turn; of equally
    cheap ones the first in ASCII order is taken. gaps counts the turn numbers missing between the first and the last,
    illegal the neighbours whose roles cannot follow each other. repaired_sha256 is that of the `role:text` lines.

    A null role or text is one space. Turns without a number come first, and those of one number are ordered by role and
    text. Very long texts are taken whole. A null conv_id is a conversation of its own; an empty table gives no rows.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation = None, None
        for batch in batches:
            ready = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv_id != current:
                    if conversation:
                        ready.append((current, *conversation.plan()))
                    current, conversation = conv_id, Conversation()
                conversation.add(*turn)
            yield as_batch(ready)
        if conversation:
            yield as_batch([(current, *conversation.plan())])

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {PLAN}"
    as_batch = batch_builder(turns, schema)
    return sorted_turns(turns).select("conv_id", "turn", "role", "text", "fault").mapInArrow(follow, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repairs that plan_repairs found for them: conv_id, position (from 1), turn, role, text, edit.

    Inserted turns have no turn number. Each plan is sent to the task of its conversation and read before its turns.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, at, place, position = None, "", 0, START, 0

        def until_turn_is_used() -> Iterator[tuple]:
            nonlocal at, place, position
            while at < len(edits):
                edit = edits[at]
                at += 1
                if edit == DELETE:
                    return
                written = (None, due_role(place), "") if edit == INSERT else (turn, role if edit == KEEP else due_role(place), text)
                place, position = STEPS[place, written[1][:1]], position + 1
                yield (current, position, *written, edit)
                if edit != INSERT:
                    return

        for batch in batches:
            ready = []
            for conv_id, audit, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                ready += until_turn_is_used()  # before a plan: the turns inserted at the end of the conversation before
                if audit is not None:
                    current, edits, at, place, position = conv_id, audit, 0, START, 0
            yield as_batch(ready)
        yield as_batch(list(until_turn_is_used()))

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_id}, position long, turn long, role string, text string, edit string"
    as_batch = batch_builder(turns, schema)
    ordered = sorted_turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "copy")
    first = plans.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("copy", "int"))))
    rows = ordered.unionByName(first).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text", "copy")
    return rows.drop("copy").mapInArrow(apply, schema)


def batch_builder(df: DataFrame, schema: str):
    """A function that turns row tuples into a record batch of the given schema; usable inside tasks."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def build(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(arrow)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return build
