"""Repair conversations whose turns are missing, repeated, cut off or in the wrong role.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn. Each turn can be kept, given another role or deleted, and
turns can be inserted; each edit has a cost. The cheapest repair is a shortest
path through a lattice of (turns read, what may follow), found by an auction:
nodes carry prices, the path grows along an arc that its price pays for, and
otherwise the price of its end rises and the path shrinks. The final prices show
which arcs lie on cheapest paths, and of these repairs the alphabetically first
is taken.

Long conversations are solved in blocks from the last to the first. A block only
needs the cost of going on from its end, so time grows in proportion to the turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.text import ROWS_AT_ONCE, stored

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
TURNS_PER_BLOCK = 24

# What may follow: anything (start), a user turn after the system turn, an assistant turn, another pair or the end.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
FOLLOWS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
           (AFTER_USER, "a"): AFTER_PAIR, (AFTER_PAIR, "u"): AFTER_USER}
ADDED_ROLE = ("user", "user", "assistant", "user")
LEGAL_PAIRS = ("su", "ua", "au")
WHITE = " \t\n\x0b\f\r"
END = -1


def arcs(turns: str, node: int, ends: tuple[int, ...], last: bool) -> list[tuple[str, int, int]]:
    """Edits possible at a node of the lattice, 4 * turns read + state: letter, cost and next node.

    A turn is its role's initial: upper case if it is cut off, ``-`` if it has to go.
    """
    at, state = divmod(node, 4)
    added = FOLLOWS[state, ADDED_ROLE[state][0]]
    found = []
    if at == len(turns):
        found.append(("", ends[state], END))
        if not last:
            return found
    else:
        turn = turns[at]
        found.append(("D", DELETE, node + 4))
        if turn != "-":
            extra = CUT_OFF * turn.isupper()
            if (state, turn.lower()) in FOLLOWS:
                found.append(("K", KEEP + extra, 4 * (at + 1) + FOLLOWS[state, turn.lower()]))
            found.append(("R", REROLE + extra, 4 * (at + 1) + added))
    found.append(("I", INSERT, 4 * at + added))
    return found


@lru_cache(100_000)
def solve_block(turns: str, ends: tuple[int, ...], last: bool) -> list[tuple[int, str, int]]:
    """For each state at the start of a block: cost of the cheapest repair, its edits and the state at the end.

    ``ends`` is the cost of going on from each state at the end of the block.
    """
    lattice = [arcs(turns, node, ends, last) for node in range(4 * len(turns) + 4)]
    prices = [0] * (len(lattice) + 1)  # the last one, of END, stays 0
    for origin in range(4):
        path = [origin]
        while path[-1] != END:
            node = path[-1]
            offer, head = min((cost + prices[to], to) for _, cost, to in lattice[node])
            if prices[node] < offer:
                prices[node] = offer
                if node != origin:
                    path.pop()
            else:
                path.append(head)

    leads: dict[int, bool] = {END: True}

    def tight(node: int) -> list[tuple[str, int]]:
        """Edits at a node that some cheapest repair makes."""
        found = [(letter, to) for letter, cost, to in lattice[node] if prices[node] == cost + prices[to]]
        for _, to in found:
            if to not in leads:
                leads[to] = bool(tight(to))
        return [(letter, to) for letter, to in found if leads[to]]

    solved = []
    for origin in range(4):
        node, edits = origin, ""
        while True:
            letter, head = min(tight(node))
            if head == END:
                break
            edits, node = edits + letter, head
        solved.append((prices[origin], edits, node % 4))
    return solved


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) of the cheapest repair; of equally cheap ones the alphabetically first."""
    never = 1_000_000
    ends, total, blocks = (0, never, never, 0), 0, []
    starts = range(0, len(turns), TURNS_PER_BLOCK) or [0]
    for start in reversed(starts):
        solved = solve_block(turns[start : start + TURNS_PER_BLOCK], ends, start == starts[-1])
        blocks.append(solved)
        least = min(cost for cost, *_ in solved)
        ends, total = tuple(cost - least for cost, *_ in solved), total + least
    state, edits = START, []
    for solved in reversed(blocks):
        _, part, state = solved[state]
        edits.append(part)
    return total + ends[START], "".join(edits)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one blank, and the last character that isn't white space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role, text).withColumn("last", F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)))


ORDER = ("turn", "role", "text")


class _Review:
    """Fault counts of one conversation while its turns pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.seen = conv_id, [], set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before = None
        self.distinct, self.first, self.latest = 0, None, None

    def add(self, turn: int | None, initial: str, last: str, digest: bytes) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.distinct, self.latest = self.distinct + 1, turn
        self.illegal += self.before is not None and self.before + initial not in LEGAL_PAIRS
        self.before = initial
        code = initial if initial in ("s", "u", "a") else "x"
        if not last:
            self.blank, code = self.blank + 1, "-"
        elif digest in self.seen:
            self.duplicate, code = self.duplicate + 1, "-"
        elif last not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self.seen.add(digest)
        self.codes.append(code)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                *cheapest_repair("".join(self.codes)))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are taken by number, those without one first, and equal numbers by
    role and text. Each turn has at most one fault: ``blank`` without a
    character that isn't white space, ``duplicate`` if role and text came
    before, ``truncated`` if it doesn't end in a full stop, exclamation or
    question mark. ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles may not follow each other. ``audit`` lists the edits. Null
    roles and texts count as one blank; rows without conv_id are one
    conversation; an empty table gives no rows. A task holds a few dozen bytes
    for each turn of one conversation, never the texts.
    """
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in PLAN.split(", ")])
    ordered = _in_order(turns).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "last",
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        review = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if review is None or conv_id != review.conv_id:
                    if review:
                        done.append(review.row())
                    review = _Review(conv_id)
                review.add(*turn)
            yield _batch(done, schema)
        if review:
            yield _batch([review.row()], schema)

    return ordered.mapInArrow(run, PLAN)


class _Repair:
    """Applies a list of edits to the turns of one conversation while they pass by."""

    def __init__(self, conv_id: int | None, edits: str):
        self.conv_id, self.edits, self.at, self.place, self.state = conv_id, edits, 0, 0, START

    def _give(self, role: str, text: str, edit: str) -> tuple:
        self.state = FOLLOWS[self.state, role[0]]
        self.place += 1
        return self.conv_id, self.place, role, text, edit

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._give(ADDED_ROLE[self.state], "", "I")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            yield self._give(role if edit == "K" else ADDED_ROLE[self.state], text, edit)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 1), role, text and the edit that made each turn.

    ``plans`` comes from ``plan_repairs`` of the same turns. A conversation's
    turns leave one task in order, one after the other, so that a later step
    without a shuffle can read them as a stream.
    """
    edits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _in_order(turns).select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long"), "role", "text")
    ordered = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER)
    names = ("place", "role", "text", "edit")
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *((n, pa.string()) for n in names[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                done = []
                for conv_id, part, _, role, text in zip(*(c.to_pylist() for c in whole.slice(start, ROWS_AT_ONCE).columns)):
                    if part:
                        done += repair.turn(role, text)
                    else:
                        done += repair.inserted() if repair else ()
                        repair = _Repair(conv_id, text)
                yield _batch(done, schema)
        if repair:
            yield _batch(list(repair.inserted()), schema)

    return ordered.mapInArrow(run, "conv_id long, place long, role string, text string, edit string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines ``role:text``: conv_id, repaired_sha256.

    Reads the turns in the order in which ``repaired_turns`` gives them.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _batch(done, schema)
        if digest:
            yield _batch([(current, digest.hexdigest())], schema)

    return repaired.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns, one row per conversation.

    A conversation of which no turn is left has the digest of an empty text.
    """
    plans = stored(plan_repairs(turns), "conversation-repairs")
    found = digests(repaired_turns(turns, plans))
    key = plans["conv_id"].eqNullSafe(found["conv_id"])
    return plans.join(found, key, "left").select(
        plans["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
