"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation may open with one system message; then user and
assistant take turns, and the assistant has the last word. Damaged ones are
repaired by keeping, re-labelling, deleting and inserting messages. Of the
cheapest repairs the one whose audit (K, R, D and I in order) comes first in
ASCII is taken, so results never depend on how the work is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.edit_prefixes import Prefixes

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Cost of leaving a truncated message in the conversation.
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = " \t\n\x0b\x0c\r"

# What the repaired conversation ends with so far -> the role of the next message that is not a system message.
_NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_COMPLETE = ("", "a")
_LEGAL_PAIRS = {"su", "ua", "au"}
# Conversations in a batch of results.
_BATCH = 1000

_RESULT = pa.schema(
    [
        ("conv_id", pa.int64()),
        *[(name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")],
        ("audit", pa.string()),
        ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ]
)
_RESULT_DDL = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, messages array<struct<role:string,text:string>>"
)


def _inserts(end: str) -> Iterator[tuple[str, str]]:
    """Insertions that can pay off after ``end``, with what the conversation then ends with."""
    seen, inserted = set(), ""
    while end not in seen:
        seen.add(end)
        yield inserted, end
        end, inserted = _NEXT[end][0], inserted + INSERT


@lru_cache(maxsize=None)
def _steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """(end before, end after, cost, edits) of every way to deal with one message, insertions before it included."""
    steps = []
    for before in _NEXT:
        for inserted, end in _inserts(before):
            cost = COST[INSERT] * len(inserted)
            steps.append((before, end, cost + COST[DELETE], inserted + DELETE))
            if fault in (BLANK, DUPLICATE):
                continue
            left_in = cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
            steps.append((before, _NEXT[end][0], left_in + COST[REROLE], inserted + REROLE))
            if initial == _NEXT[end][0] or (initial == "s" and end == ""):
                steps.append((before, initial, left_in + COST[KEEP], inserted + KEEP))
    return steps


def cheapest_audit(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the best repair of messages given as (initial of the role, fault).

    Every partial audit ends with the edit of a message, and never with an
    insertion, so none is the beginning of another one for the same messages:
    the first of several equally cheap ones stays the first however they go on.
    """
    audits = Prefixes()
    best = {"": (0, 0)}
    for initial, fault in messages:
        offers: dict[str, list[tuple[int, int, str]]] = {}
        for before, after, cost, edits in _steps(initial, fault):
            if before in best:
                so_far, node = best[before]
                offers.setdefault(after, []).append((so_far + cost, node, edits))
        best = {end: _first_of_cheapest(audits, ways) for end, ways in offers.items()}
    ways = [
        (cost + COST[INSERT] * len(inserted), node, inserted)
        for before, (cost, node) in best.items()
        for inserted, end in _inserts(before)
        if end in _COMPLETE
    ]
    cost, node = _first_of_cheapest(audits, ways)
    return cost, audits.text(node)


def _first_of_cheapest(audits: Prefixes, ways: list[tuple[int, int, str]]) -> tuple[int, int]:
    least = min(way[0] for way in ways)
    return least, audits.least([audits.append(node, edits) for cost, node, edits in ways if cost == least])


def apply_audit(audit: str, messages: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired (role, text) messages."""
    repaired, end, waiting = [], "", iter(messages)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(waiting)
        if edit == DELETE:
            continue
        repaired.append((role if edit == KEEP else _NEXT[end], text))
        end = repaired[-1][0][0]
    return repaired


def find_faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text) message, if any."""
    seen: set[tuple[str, str]] = set()
    faults: list[str | None] = []
    for message in messages:
        words = message[1].rstrip(_SPACE)
        faults.append(BLANK if not words else DUPLICATE if message in seen else None if words[-1] in ".!?" else TRUNCATED)
        seen.add(message)
    return faults


def _repair(conv_id: int, rows: list[tuple[int | None, str, str]]) -> dict[str, object]:
    turns = {turn for turn, _, _ in rows if turn is not None}
    messages = [(role, text) for _, role, text in rows]
    initials = [role[:1] for role, _ in messages]
    faults = find_faults(messages)
    cost, audit = cheapest_audit(list(zip(initials, faults)))
    return {
        "conv_id": conv_id,
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "messages": [{"role": role, "text": text} for role, text in apply_audit(audit, messages)],
    }


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a partition whose rows lie in order."""
    done: list[dict[str, object]] = []
    current, rows = None, []
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != current and rows:
                done.append(_repair(current, rows))
                rows = []
                if len(done) == _BATCH:
                    yield pa.RecordBatch.from_pylist(done, schema=_RESULT)
                    done = []
            current = conv_id
            rows.append(tuple(row))
    if rows:
        done.append(_repair(current, rows))
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=_RESULT)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One repaired conversation per conv_id of ``rows`` (conv_id, turn, role, text).

    Messages are taken by turn, those without a turn first; messages of one turn
    by role and text. A null role or text counts as one space, so such a message
    is re-labelled or deleted. Repeated rows are duplicates and get deleted. Rows
    without a conv_id belong to no conversation and are left out, as are further
    columns. Returns conv_id; ``gaps``, the turns missing between the first and
    the last; the number of messages whose first fault is ``blank``,
    ``duplicate`` or ``truncated``; ``illegal`` neighbours by role; ``cost`` and
    ``audit`` of the repair; and the repaired ``messages``.

    A conversation is one row of the result, so one task repairs it whole.
    """

    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    known = rows.where(F.col("conv_id").isNotNull())
    columns = known.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), text("role"), text("text"))
    in_order = columns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return in_order.mapInArrow(_repair_sorted, _RESULT_DDL)
