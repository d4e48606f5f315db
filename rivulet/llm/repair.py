"""Repairing the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn. Only the first letters of roles count:
``(s?(ua)+)?``. The edits, and what they cost:

* ``K`` keep a turn: 0
* ``R`` give a turn the role user or assistant: 2
* ``D`` delete a turn: 3; blank and repeated turns must be deleted
* ``I`` insert an empty turn of the user or assistant anywhere: 2

A truncated turn that isn't deleted costs 1 more. Of the cheapest repairs the
one whose letters come first in ASCII order is made.

What is left to pay depends on the role before a turn and the turns from there
on, so costs are worked out backwards and edits chosen forwards. To do both in
one pass over a conversation of any length, its rows come sorted in a stream:
first without texts from the last to the first, then with texts from the first
to the last. Of n turns only every sqrt(n)-th cost vector is kept on the way
back; on the way forward each stretch between two of them is worked out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"

#: States name the role before: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)

#: What may follow by insertion or a new role, by state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "", "user", "assistant")

#: Cost from each state when no turns are left: what must be inserted.
END = (0, 4, 2, 0)

_STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_MUST_GO = ("blank", "duplicate")


def find_faults(rows: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name their first fault.

    ``rows`` (conv_id, turn, role, text) are ordered by turn, null first; rows
    of one turn by role and text. ``fault`` is ``blank`` (no visible character),
    ``duplicate`` (role and text of an earlier row), ``truncated`` (doesn't end
    in ``.``, ``!`` or ``?``) or null. A null role or text is one space.
    """
    space = F.lit(" ")
    own = rows.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), space).alias(c) for c in ("role", "text")),
    ).repartition("conv_id")
    by_turn = F.asc_nulls_first("turn")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    visible = F.rtrim("text", F.lit(BLANKS))
    return own.withColumns({"copy": copy, "place": place.cast("long")}).select(
        "conv_id", "place", "turn", "role", "text",
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")
        .alias("fault"),
    )


def _choices(state: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in ASCII order: letter, cost and the state after it."""
    yield "D", 3, state
    if fault in _MUST_GO:
        return
    more = fault == "truncated"
    kept = _STATE_OF.get(role[:1])
    if kept == NEXT[state] or (kept == SYSTEM and state == NONE):
        yield "K", more, kept
    yield "R", 2 + more, NEXT[state]


@lru_cache(100_000)
def _costs(after: tuple, role: str, fault: str | None) -> tuple:
    """Least cost from each state before a turn, given those after it."""
    own = [min(cost + after[to] for _, cost, to in _choices(s, role, fault)) for s in range(4)]
    user, assistant = min(own[USER], 2 + own[ASSISTANT]), min(own[ASSISTANT], 2 + own[USER])
    return min(own[NONE], 2 + user), min(own[SYSTEM], 2 + user), user, assistant


def _edits(turns: list[tuple], after: tuple, state: int) -> Iterator[tuple]:
    """Edits of a stretch of turns (role, fault, ...) from ``state`` on, with
    the costs ``after`` it: letter, role afterwards, turn, state."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(_costs(costs[-1], turn[0][:1], turn[1]))
    costs.reverse()
    for i, turn in enumerate(turns):
        while True:
            left = costs[i][state]
            options = [o for o in _choices(state, *turn[:2]) if o[1] + costs[i + 1][o[2]] == left]
            if options and options[0][0] == "D" or 2 + costs[i][NEXT[state]] != left:
                break
            state = NEXT[state]
            yield "I", ROLES[state], None, state
        letter, _, state = options[0]
        yield letter, {"D": None, "K": turn[0], "R": ROLES[state]}[letter], turn, state


def _repair(stream: Iterable[tuple]) -> Iterator[tuple]:
    """Edited turns of one conversation from its rows (place, turn, role, text,
    fault), first backwards with negative places, then forwards."""
    kept, costs, step, state, stretch = {}, END, 0, NONE, []
    for place, turn, role, text, fault in stream:
        if place < 0:
            if not kept:  # the last turn comes first
                length = -place
                block = isqrt(length) + 1
            if place % block == 0 or -place == length:
                kept[(-place - 1) // block] = costs
            costs = _costs(costs, role[:1], fault)
            continue
        stretch.append((role, fault, turn, text))
        if place % block and place < length:
            continue
        for letter, new_role, old, state in _edits(stretch, kept.pop((place - 1) // block), state):
            step += 1
            was, why, at, said = old or (None, None, None, "")
            yield step, letter, at, was, new_role, said, why
        stretch = []
    while END[state]:
        state = NEXT[state]
        step += 1
        yield step, "I", None, None, ROLES[state], "", None


_REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
     ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Repair the conversations of ``rows`` (conv_id, turn, role, text).

    Returns every edit in order: ``conv_id, step`` (from 1), ``edit`` (its
    letter), ``turn`` and ``old_role`` (null for an inserted turn), ``role``
    after the repair (null for a deleted turn), ``text`` and ``fault`` as in
    :func:`find_faults`. The rows with a role are the repaired conversation.
    Other columns are ignored; an empty table gives an empty one.
    """
    nothing = F.lit(None).cast("string")
    back = F.struct(
        (-F.col("place")).alias("place"),
        F.lit(None).cast("long").alias("turn"),
        F.substring("role", 1, 1).alias("role"),
        nothing.alias("text"),
        "fault",
    )
    both = (
        find_faults(rows)
        .select("conv_id", F.inline(F.array(back, F.struct("place", "turn", "role", "text", "fault"))))
        .sortWithinPartitions("conv_id", "place")
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, stream in groupby(_rows(batches), key=lambda row: row[0]):
            for edited in _repair(row[1:] for row in stream):
                out.append((conv_id, *edited))
                size += 100 + len(edited[5])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out), _REPAIRED.types)], schema=_REPAIRED)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out), _REPAIRED.types)], schema=_REPAIRED)

    return both.mapInArrow(
        repair, "conv_id long, step long, edit string, turn long, old_role string, role string, text string, fault string"
    )


_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summary(edits: Iterable[tuple]) -> tuple:
    seen = dict.fromkeys(_COUNTS, 0)
    audit, digest, between = [], hashlib.sha256(), b""
    first = last = before = None
    distinct = 0
    for _, edit, turn, old_role, role, text, fault in edits:
        audit.append(edit)
        seen["cost"] += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                seen[fault] += 1
            seen["illegal"] += before is not None and (before, old_role[:1]) not in _LEGAL
            before = old_role[:1]
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
        if role is not None:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
    if distinct:
        seen["gaps"] = last - first + 1 - distinct
    return *seen.values(), "".join(audit), digest.hexdigest()


def repair_summary(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair looks like.

    One row for every conv_id of ``conversations``: turn numbers missing between
    its first and last (``gaps``), rows by first fault, neighbours whose roles
    don't follow each other (``illegal``), the ``cost`` and letters (``audit``)
    of the edits in ``repaired``, and the SHA-256 of the repaired conversation
    (``role:text``, joined by line feeds). A conversation without rows has
    zeros, no letters and the hash of an empty text.

    A conversation's hash needs its texts one after the other, so they pass
    through one task, as a stream.
    """
    fields = [*((c, "long") for c in _COUNTS), ("audit", "string"), ("repaired_sha256", "string")]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64() if t == "long" else pa.string()) for c, t in fields)])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, edits in groupby(_rows(batches), key=lambda row: row[0]):
            out.append((conv_id, *_summary(row[1:] for row in edits)))
            if len(out) == 5000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out), schema.types)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out), schema.types)], schema=schema)

    found = (
        repaired.select("conv_id", "step", "edit", "turn", "old_role", "role", "text", "fault")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(summarise, "conv_id long, " + ", ".join(f"{c} {t}" for c, t in fields))
    )
    empty = {c: F.lit(0) for c in _COUNTS} | {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        .distinct()
        .join(found, "conv_id", "left")
        .select("conv_id", *(F.coalesce(c, empty[c]).alias(c) for c, _ in fields))
    )
