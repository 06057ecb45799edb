"""Repairs the turns of conversations at the least cost, with an audit of every edit.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn, or nothing at all. Turns are kept (K), given another
role (R), deleted (D) or inserted (I). Of all cheapest repairs, the one whose
audit, the initials of its edits in order, comes first in ASCII order is taken.

The costs of what is left to repair are found from the last turn to the first.
The edits on cheapest ways then link nodes, each a turn and the roles seen so
far. The nodes are ranked by the first 1, 2, 4, ... edits of their audits: twice
the length is ranked by the ranks of both halves, with the second half found at
the end of the node's pointer, which doubles too. A conversation is read as a
stream in both directions, so it may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Edits in ASCII order of their initials.
EDITS = "DIKR"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Roles seen so far: none, system, an open user turn, a closed pair. What each may be followed by.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a rerole or an insert gives there, and what it leads to.
_WANTED = ("user", "user", "assistant", "user")
_THEN = (2, 2, 3, 2)
#: What it costs to end there, with the inserts that are still needed.
_END = (0, 2 * INSERT, INSERT, 0)


@cache
def _edits(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[int, ...], ...]]:
    """The cost from before a turn on, and where each edit on a cheapest way leads (-1: on none).

    Both are given for each state. States 0 to 3 are before the turn, 4 to 7 behind it.
    """
    ways = []
    for state in range(4):
        to = {0: (DELETE + after[state], 4 + state)}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            if initial in _NEXT[state]:
                to[2] = (extra + after[_NEXT[state][initial]], 4 + _NEXT[state][initial])
            to[3] = (REROLE + extra + after[_THEN[state]], 4 + _THEN[state])
        ways.append(to)
    costs = [min(cost for cost, _ in to.values()) for to in ways]
    for _ in range(2):  # the states form no longer chain of inserts
        costs = [min(cost, INSERT + costs[then]) for cost, then in zip(costs, _THEN)]
    for state, to in enumerate(ways):
        to[1] = (INSERT + costs[_THEN[state]], _THEN[state])
    links = tuple(tuple(to[e][1] if e in to and to[e][0] == cost else -1 for e in range(4)) for to, cost in zip(ways, costs))
    return tuple(costs), links


def least_edits(links: np.ndarray) -> np.ndarray:
    """The edit at each node that begins its least audit.

    ``links`` (nodes x edits) has the node that each edit leads to, or -1. A
    node without edits is an end.
    """
    nodes = np.arange(len(links))
    ends = (links < 0).all(1)
    rank = np.where(ends, 0, 1 + (links >= 0).argmax(1))
    jump = np.where(ends, nodes, links[nodes, np.maximum(rank - 1, 0)])
    while not ends[jump].all():
        _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
        jump = jump[jump]
    audits = np.arange(links.shape[1]) * (rank.max() + 1) + rank[links]
    return np.where(links >= 0, audits, np.iinfo(np.int64).max).argmin(1)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``edits``, the edit to make at a turn in each state. Takes turns from the last to the first."""
    conversation, after = object(), _END
    for batch in batches:
        links = np.full((8 * len(batch), 4), -1)
        behind = 4  # the node of state 0 behind the turn; an end of this batch at first
        for row, (own, role, fault) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "fault")))):
            first = 8 * row
            if own != conversation:
                conversation, after, behind = own, _END, first + 4
            costs, found = _edits(role[:1], fault, after)
            links[first : first + 4] = [[to if to < 0 else first + to if to < 4 else behind + to - 4 for to in node] for node in found]
            after, behind = tuple(c - min(costs) for c in costs), first
        chosen = least_edits(links).reshape(-1, 8)[:, :4]
        yield batch.append_column("edits", pa.array(["".join(EDITS[e] for e in row) for row in chosen], pa.string()))


def _repaired(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Makes the planned edits. Takes turns from the first to the last."""
    for conversation, own in groupby(turns, itemgetter(0)):
        state, place = 0, count()
        for _, turn, role, text, fault, edits in own:
            while edits[state] == "I":
                yield conversation, next(place), "I", None, None, _WANTED[state], "", None
                state = _THEN[state]
            edit, new = edits[state], None
            if edit == "R":
                new, state = _WANTED[state], _THEN[state]
            elif edit == "K":
                new, state = role, _NEXT[state][role[:1]]
            yield conversation, next(place), edit, turn, role, new, text, fault
        while _END[state]:
            yield conversation, next(place), "I", None, None, _WANTED[state], "", None
            state = _THEN[state]


def _audited(edits: Iterable[tuple]) -> Iterator[tuple]:
    """Sums up the edits of each conversation, which come in order."""
    for conversation, own in groupby(edits, itemgetter(0)):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        illegal = cost = distinct = 0
        audit, repaired, lowest, highest, before, separator = [], hashlib.sha256(), None, None, None, b""
        for _, _, edit, turn, old, new, text, fault in own:
            audit.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if new is not None:
                repaired.update(separator + f"{new}:{text}".encode("utf-8", "surrogatepass"))
                separator = b"\n"
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
            before = old[:1]
            if turn is not None and turn != highest:
                lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
        gaps = highest - lowest + 1 - distinct if distinct else 0
        yield conversation, gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()


def _streamed(change: Callable[[Iterable[tuple]], Iterator[tuple]], names: list[str], types: list[pa.DataType | int]) -> Callable:
    """A function for ``mapInArrow`` that applies ``change`` to the rows of all batches. A number stands for an input column's type."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = [batch.column(t).type if isinstance(t, int) else t for t in types]
                yield from zip(*(c.to_pylist() for c in batch.columns))

        changed = change(rows())
        while some := list(islice(changed, 4096)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names)

    return run


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row for each, in ``place`` order.

    ``edit`` is K, R, D or I. ``turn`` and ``old_role`` are those of the turn
    edited (null if inserted), ``role`` and ``text`` those it has now (``role`` is
    null if deleted). ``fault`` is the first that holds: ``blank``, ``duplicate``
    (role and text stood earlier in the conversation) or ``truncated`` (the last
    character isn't one of ``.!?``). Blank and duplicate turns are always deleted.

    Turns stand in order of their number, which is whole, without one first; those
    with equal numbers in order of role and text. A null role or text counts as an
    empty one, and rows without a conversation id are one conversation.
    """
    plain = turns.select(
        turns[conversation].alias("conversation"), turns[turn].alias("turn"),
        *(F.coalesce(turns[c].cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))),
    ).repartition("conversation")
    alike = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    marked = plain.withColumn("nth", F.row_number().over(alike)).select("*", fault.alias("fault"))
    order = ["turn", "role", "text", "nth"]
    # The rows of a conversation stay in one partition while they are sorted both ways.
    backward = marked.sortWithinPartitions("conversation", *(F.desc_nulls_last(c) for c in order))
    kind, number = (marked.schema[c].dataType.simpleString() for c in ("conversation", "turn"))
    planned = backward.mapInArrow(_plan, f"conversation {kind}, turn {number}, role string, text string, nth int, fault string, edits string")
    forward = planned.sortWithinPartitions("conversation", *(F.asc_nulls_first(c) for c in order)).drop("nth")
    names = ["conversation", "place", "edit", "turn", "old_role", "role", "text", "fault"]
    types = [0, pa.int64(), pa.string(), 1, *[pa.string()] * 4]
    return forward.mapInArrow(
        _streamed(_repaired, names, types),
        f"conversation {kind}, place long, edit string, turn {number}, old_role string, role string, text string, fault string",
    ).withColumnRenamed("conversation", conversation)


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    ``gaps`` is how many turn numbers are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults, and ``illegal`` the
    turns whose role can't follow the one before. ``cost`` and ``audit`` belong to
    the edits; ``repaired_sha256`` is the hash of the repaired turns, each as
    ``role:text``, joined by line ends.
    """
    conversation = edits.columns[0]
    kind = edits.schema[conversation].dataType.simpleString()
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [0, *[pa.int64()] * 6, pa.string(), pa.string()]
    return edits.repartition(conversation).sortWithinPartitions(conversation, "place").mapInArrow(
        _streamed(_audited, names, types),
        f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    ).withColumnRenamed("conversation", conversation)
