"""Repair the structure of conversations: turns that alternate between user and assistant, at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import SPACES
from tessera.session import ship_package

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# What has been said so far: nothing, the system's turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that a repaired conversation needs next, and the role it has.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Cost of completing a conversation after its last row. It may end empty or with an assistant's turn.
END = (0, 2 * INSERT, INSERT, 0)
# How the planner sees a row: one that has to go, or its role's initial and whether the text breaks off.
GONE = 0
INITIALS = "sua"

EDIT_COLUMNS = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "fault": pa.string(),
                "edit": pa.string(), "new_role": pa.string(), "cost": pa.int64()}
AUDIT_COLUMNS = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
                 "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def row_code(role: str, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return GONE
    return 2 + 2 * (INITIALS.find(role[0]) + 1 if role else 0) + (fault == "truncated")


def _options(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a row: (edit, cost, state after it), by the edit's letter."""
    yield "D", DELETE, state
    if code != GONE:
        role, broken = (code >> 1) - 1, code & 1
        if role == NEXT[state] or role == SYSTEM and state == START:
            yield "K", broken * TRUNCATED, role
        yield "R", REROLE + broken * TRUNCATED, NEXT[state]


@lru_cache(maxsize=None)
def cost_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost of the rest of a conversation from before a row on, for each state, given that from after it on."""
    costs = [min(cost + after[then] for _, cost, then in _options(code, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs above the least one: only differences matter, and there are few such vectors."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=None)
def edits_at(code: int, after: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, int, str | None], ...], int]:
    """The edits (letter, cost, role) up to and including a row's own on the cheapest way on, of equally cheap
    ones the first by letter; and the state after them."""
    costs, edits = cost_before(code, after), []
    while True:
        tight = [o for o in _options(code, state) if o[1] + after[o[2]] == costs[state]]
        then = NEXT[state]
        if INSERT + costs[then] == costs[state] and not (tight and tight[0][0] == "D"):
            edits.append(("I", INSERT, ROLES[then]))
            state = then
            continue
        edit, cost, then = tight[0]
        edits.append((edit, cost, ROLES[then] if edit == "R" else None))
        return tuple(edits), then


def plan_edits(codes: bytearray) -> Iterator[tuple[tuple[str, int, str | None], ...]]:
    """For each row the edits up to and including its own, then those after the last row.

    The way back through the conversation keeps the cost vector of every n-th row alone, n being the square root
    of the number of rows; the way forward works out the vectors between two of them once more."""
    block = isqrt(len(codes)) + 1
    saved, after = [], END
    for i in range(len(codes) - 1, -1, -1):
        if i == len(codes) - 1 or (i + 1) % block == 0:
            saved.append(after)
        after = _relative(cost_before(codes[i], after))
    state = START
    for start in range(0, len(codes), block):
        rows = codes[start:start + block]
        vectors = [saved.pop()]
        for code in reversed(rows[1:]):
            vectors.append(_relative(cost_before(code, vectors[-1])))
        for code in rows:
            edits, state = edits_at(code, vectors.pop(), state)
            yield edits
    last = []
    while END[state]:
        state = NEXT[state]
        last.append(("I", INSERT, ROLES[state]))
    yield tuple(last)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of conversations whose rows come twice in a row: first without texts, to plan, then with them."""
    conv, codes, plan = None, bytearray(), None

    def rest() -> Iterator[tuple]:
        for edit, cost, role in next(plan, ()) if plan else ():
            yield conv, None, None, "", None, edit, role, cost

    for conv_id, filled, turn, role, text, fault in rows:
        if not filled:
            if plan:
                yield from rest()
                codes, plan = bytearray(), None
            conv = conv_id
            codes.append(row_code(role, fault))
            continue
        plan = plan or plan_edits(codes)
        *inserted, (edit, cost, new_role) = next(plan)
        for letter, price, added in inserted:
            yield conv, None, None, "", None, letter, added, price
        yield conv, turn, role, text, fault, edit, new_role or (role if edit == "K" else None), cost
    yield from rest()


def _stream(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, pa.DataType],
            size: int = 512) -> DataFrame:
    """Pass the rows of each partition through ``function``, one after the other; ``size`` rows are held at a time."""
    ship_package(df.sparkSession)
    schema = pa.schema(columns)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, size).columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = function(rows(batches))
        while held := list(islice(out, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    return df.mapInArrow(run, ", ".join(f"{c} {'long' if t == pa.int64() else 'string'}" for c, t in columns.items()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that turn each conversation of ``turns`` (conv_id, turn, role, text) into an optional system turn
    and pairs of user and assistant turns, or nothing, at the least cost.

    Rows are ordered by turn (null first), role and text. A row's ``fault`` is *blank* (white space alone),
    *duplicate* (role and text occurred before in the conversation) or *truncated* (doesn't end in ``. ! ?``).
    ``edit`` says what becomes of it: K keep (free), R give it the ``new_role`` (2), D delete (3; blank rows and
    duplicates have to go), I insert an empty turn (2). A truncated row that stays costs 1 more. Of equally cheap
    ways the one whose letters come first is taken. A conversation's edits lie in one partition, in order;
    ``new_role`` and ``text`` of all but D are the repaired conversation.

    Null roles and texts count as empty, rows without a conversation as one conversation; repeated rows are
    duplicates. Other columns are left out. One task walks through a conversation: it holds a byte for each row
    and the texts of one batch."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    text = F.rtrim(F.col("text"), F.lit(SPACES.decode()))
    fault = (F.when(text == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(text, F.lit(1)).isin(*".!?"), "truncated"))
    judged = rows.withColumn("place", place).withColumn("seen", seen).withColumn("fault", fault)
    twice = judged.select("conv_id", "place", "turn", "role", "text", "fault", F.explode(F.array(F.lit(False), F.lit(True))).alias("filled"))
    ordered = twice.sortWithinPartitions("conv_id", "filled", "place").select(
        "conv_id", "filled", "turn", "role", F.when(F.col("filled"), F.col("text")).alias("text"), "fault")
    return _stream(ordered, _repair, EDIT_COLUMNS)


class _Audit:
    """What one conversation's edits add up to."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first, self.last = 0, None, None
        self.illegal = self.cost = 0
        self.initial: str | None = None
        self.letters: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.letters.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first, self.last = turn if self.first is None else self.first, turn
            if fault:
                self.faults[fault] += 1
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
        if edit != "D":
            self.digest.update(self.joint + f"{new_role}:{text}".encode())
            self.joint = b"\n"

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, edits in groupby(rows, itemgetter(0)):
        audit = _Audit()
        for _, *edit in edits:
            audit.add(*edit)
        yield conv_id, *audit.result()


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`' result, whose partitions it has to read as
    they are: missing turn numbers (``gaps``), rows by fault, neighbouring rows whose roles don't follow each
    other (``illegal``), total ``cost``, the edits' letters (``audit``) and the digest of the repaired
    conversation's ``role:text`` lines. No edits give no row."""
    return _stream(edits, _audits, AUDIT_COLUMNS)
