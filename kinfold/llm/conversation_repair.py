"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn.  Turns may be kept, given to the user or
the assistant, deleted, or inserted without text.  The cheapest repair is
found by weighted interval parsing: the grammar's symbols say at which place of
the form a span begins and at which it ends, a span of one turn gets the cheapest
edit for every symbol, closed over insertions before and after it, and longer
spans are combined from shorter ones, bottom-up by length.  Since
every place of the form is a symbol, each cut of a span is a rule of the
grammar and one cut in the middle finds the best parse, so the work grows with
the number of turns instead of its cube.

Turns are numbered by range partitioning, parsed in blocks of ``_BLOCK`` turns
spread over the cluster, and only the blocks' cells meet per conversation: 16
letters a turn, where the answer itself has one.

Defined cases: null roles and texts count as empty; turns are ordered by
number, nulls first, equal numbers by role and text; a table without rows gives
no repairs; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.ordering import with_positions

KEEP, GIVE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5  # for a turn that stays although its text breaks off
_BLOCK = 4096

# Places in a conversation: at its start, after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = _PLACES = range(4)
_MOVES = {"s": [(_START, _SYSTEM)], "u": [(_START, _USER), (_SYSTEM, _USER), (_ASSISTANT, _USER)], "a": [(_USER, _ASSISTANT)]}
_ROLES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: for every symbol the least cost, then the least audit."""
    best: Cell = {}
    for (begin, middle), (cost, audit) in left.items():
        for end in _PLACES:
            other = right.get((middle, end))
            if other is not None:
                found = cost + other[0], audit + other[1]
                if (begin, end) not in best or found < best[begin, end]:
                    best[begin, end] = found
    return best


def _insertions() -> Cell:
    """What insertions alone can do between two turns."""
    one: Cell = {move: (INSERT, "I") for role in _ROLES for move in _MOVES[role]} | {(p, p): (0, "") for p in _PLACES}
    return _joined(one, one)


@lru_cache(maxsize=None)
def _turn_cell(kind: str) -> Cell:
    """The cell of one turn; ``kind`` as in ``_kind``."""
    edits: Cell = {(p, p): (DELETE, "D") for p in _PLACES}
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        for role in _ROLES:
            edits |= {move: (GIVE + extra, "R") for move in _MOVES[role]}
        edits |= {move: (KEEP + extra, "K") for move in _MOVES.get(kind.lower(), [])}
    return _joined(_joined(_insertions(), edits), _insertions())


def _combined(cells: list[Cell]) -> Cell:
    """Cells of neighbouring spans combined bottom-up, doubling the span each time."""
    while len(cells) > 1:
        pairs = [_joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


@lru_cache(maxsize=20_000)
def _short_cell(kinds: str) -> Cell:
    return _combined([_turn_cell(kind) for kind in kinds])


def parse(kinds: str) -> Cell:
    """The cell of a span of turns given by their kinds; short spans recur and are remembered."""
    return _combined([_short_cell(kinds[i:i + 8]) for i in range(0, len(kinds), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and audit of a whole conversation with this cell."""
    return min(cell[_START, end] for end in (_START, _ASSISTANT) if (_START, end) in cell)


_CELLS = "array<struct<begin: int, end: int, cost: long, audit: string>>"


def _block_cells(kinds: pd.Series) -> pd.Series:
    return kinds.map(lambda k: [(*places, *value) for places, value in parse(k).items()])


def _cheapest_repair(blocks: pd.Series) -> pd.DataFrame:
    cells = blocks.map(lambda own: _combined([{(c["begin"], c["end"]): (c["cost"], c["audit"]) for c in b["cells"]} for b in own]))
    return pd.DataFrame([cheapest(c) for c in cells], columns=["cost", "audit"])


_INK = r"[^\x20\x09-\x0D]"


def _kind(role: Column, fault: Column) -> Column:
    """One letter a turn: its role's initial, upper-case if its text breaks off, or ``-`` if it must go."""
    initial = F.substring(role, 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(letter)).otherwise(letter)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at``: ``at`` numbers all turns in the order of their conversations."""
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return with_positions(clean, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")], "at")


def turn_faults(numbered: DataFrame) -> DataFrame:
    """``conv_id, at, turn, role, fault, new_turn, illegal`` for every numbered turn.

    ``fault`` is the first that applies: ``blank``, ``duplicate`` (role and text
    occurred before) or ``truncated`` (no end of sentence), else null.
    ``new_turn`` marks the first row of a turn number, ``illegal`` a role that may not follow the one before.
    """
    rows = numbered.select("conv_id", "at", "turn", "role", F.sha2("text", 256).alias("digest"),
                           (~F.col("text").rlike(_INK)).alias("blank"),
                           (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    before = rows.select((F.col("at") + 1).alias("at"), F.col("conv_id").alias("other"), F.col("turn").alias("turn_before"),
                         F.substring("role", 1, 1).alias("initial_before"))
    same = F.col("conv_id").eqNullSafe(F.col("other"))
    pair = F.concat("initial_before", F.substring("role", 1, 1))
    return rows.join(firsts, "at", "left").join(before, "at", "left").select(
        "conv_id", "at", "turn", "role",
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated").alias("fault"),
        (F.col("turn").isNotNull() & ~(same & F.col("turn").eqNullSafe(F.col("turn_before")))).alias("new_turn"),
        (same & ~pair.isin("su", "ua", "au")).alias("illegal"))


def repairs(numbered: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of the cheapest repair and its ``audit``.

    ``audit`` has a letter for each edit, in order: K keep, R give to the other
    role, D delete, I insert.  ``first`` is the number of the conversation's first turn.
    """
    sums = {"blank": F.col("fault") == "blank", "duplicate": F.col("fault") == "duplicate",
            "truncated": F.col("fault") == "truncated", "illegal": F.col("illegal"), "turns": F.col("new_turn")}
    kinds = F.array_join(F.sort_array(F.collect_list(F.struct("at", _kind(F.col("role"), F.coalesce("fault", F.lit(""))).alias("kind"))))["kind"], "")
    blocks = turn_faults(numbered).groupBy("conv_id", F.floor(F.col("at") / _BLOCK).alias("block")).agg(
        kinds.alias("kinds"), F.min("at").alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *[F.count_if(c).alias(name) for name, c in sums.items()])
    whole = blocks.withColumn("cells", F.pandas_udf(_block_cells, _CELLS)("kinds")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "cells"))).alias("blocks"), F.min("first").alias("first"),
        F.min("low").alias("low"), F.max("high").alias("high"), *[F.sum(name).alias(name) for name in sums])
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))
    return whole.withColumn("repair", F.pandas_udf(_cheapest_repair, "cost long, audit string")("blocks")).select(
        "conv_id", "first", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply audits to turns that arrive in order; the audit comes with a conversation's first turn."""
    audit, at, place, number = "", 0, _START, 0
    for batch in batches:
        out: list[tuple] = []

        def put(conv: object, turn: object, role: str, text: str, edit: str) -> None:
            nonlocal place, number
            place = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}[role[:1]]
            number += 1
            out.append((conv, number, turn, role, text, edit))

        def insertions(conv: object) -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                put(conv, None, "assistant" if place == _USER else "user", "", "I")
                at += 1

        for conv, turn, role, text, new in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if new is not None:
                audit, at, place, number = new, 0, _START, 0
            insertions(conv)
            edit = audit[at]
            at += 1
            if edit == "K":
                put(conv, turn, role, text, edit)
            elif edit == "R":
                put(conv, turn, "assistant" if place == _USER else "user", text, edit)
            insertions(conv)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 6, _EDITED)], schema=_EDITED)


_EDITED = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                     ("text", pa.string()), ("edit", pa.string())])


def repaired_turns(numbered: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the repairs ``found``: ``conv_id, number`` (from 1), ``turn`` (null if inserted), ``role, text, edit``.

    A conversation's turns pass through one task in order, a batch at a time.
    """
    audits = found.select(F.col("first").alias("at"), "audit")
    return numbered.join(audits, "at", "left").repartition("conv_id").sortWithinPartitions("conv_id", "at").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", "audit").mapInArrow(
        _edited, "conv_id long, number long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired turns for every ``conv_id`` of ``conversations``.

    A conversation without turns has no faults and an empty repair.
    """
    from kinfold.session import materialize

    numbered = numbered_turns(turns)
    found = materialize(repairs(numbered))
    line = F.struct("number", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repaired_turns(numbered, found).groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(line))["line"], "\n").alias("repaired"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").join(found, "conv_id", "left").join(texts, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
