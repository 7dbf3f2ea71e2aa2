"""Repairing the structure of conversations with as few changes as possible.

A sound conversation may start with a system turn and then has user and
assistant turns in pairs. Turns are kept, deleted, given another role or
inserted, and every edit has a cost. The cheapest repair is the lightest
derivation of the goal: an item says how far the turns have been read and
which turn came last, and a deduction joins an item with an edit of the next
turn. An agenda hands out the lightest item first. No deduction is lighter
than what it is made of, so an item is final when it leaves the agenda.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE, SENTENCE_ENDS = " \t\n\x0b\x0c\r", (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
#: What may follow the last turn; a conversation may end where no answer is due.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
FOLLOWS = ("su", "ua", "au")
_BLOCK = 64

Derivation = tuple[int, str]  # cost, and the initials of the edits in order


def _deductions(last: str, turn: str | None) -> Iterator[tuple[int, str, str, int]]:
    """(cost, edit, last turn after it, turns read) for each edit of ``turn``; None where no turn is left.

    ``turn`` is the role's initial and its fault: ``x`` must go, ``t`` is truncated, ``-`` has none.
    """
    for role in NEXT[last]:
        if role in ROLES:
            yield INSERT, "I", role, 0
    if turn is None:
        return
    yield DELETE, "D", last, 1
    role, fault = turn[:-1], turn[-1]
    if fault == "x":
        return
    more = TRUNCATED if fault == "t" else 0
    for new in NEXT[last]:
        if new == role:
            yield KEEP + more, "K", new, 1
        elif new in ROLES:
            yield REROLE + more, "R", new, 1


def lightest_derivations(turns: tuple[str, ...], starts: dict[str, Derivation]) -> dict[str, Derivation]:
    """The lightest derivation of each item that has read all ``turns``, from the items in ``starts``.

    Items are compared by cost, turns read and edits. Each deduction adds to
    one of the first two, and two repairs of the same turns with equal cost
    never continue each other, so appending an edit keeps their order.
    """
    agenda = [(cost, 0, edits, last) for last, (cost, edits) in starts.items()]
    agenda.sort()
    final: dict[tuple[int, str], Derivation] = {}
    while agenda:
        cost, read, edits, last = heappop(agenda)
        if (read, last) in final:
            continue
        final[read, last] = cost, edits
        for more, edit, role, step in _deductions(last, turns[read] if read < len(turns) else None):
            if (read + step, role) not in final:
                heappush(agenda, (cost + more, read + step, edits + edit, role))
    return {last: found for (read, last), found in final.items() if read == len(turns)}


@lru_cache(1 << 16)
def cheapest_repair(turns: tuple[str, ...]) -> Derivation:
    """The cost and the edits of the cheapest repair; of equally cheap ones the first in ASCII order.

    Long conversations are read in blocks. What all open repairs have in
    common is settled after each, so the agenda only compares the rest.
    """
    items, settled = {"": (0, "")}, []
    for at in range(0, max(1, len(turns)), _BLOCK):
        items = lightest_derivations(turns[at : at + _BLOCK], items)
        common = commonprefix([edits for _, edits in items.values()])
        settled.append(common)
        items = {last: (cost, edits[len(common) :]) for last, (cost, edits) in items.items()}
    cost, edits = min(items[last] for last in ENDS if last in items)
    return cost, "".join(settled) + edits


def repaired_turns(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``edits`` make of the given ones."""
    out, given, last = [], iter(turns), ""
    for edit in edits:
        role, text = next(given) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT[last][-1]]
        out.append((role, text))
        last = role[0]
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """What is wrong with a conversation of (number, role, text) turns in order, and its repair."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    shapes = []
    for _, role, text in turns:
        words = text.rstrip(SPACE)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words.endswith(SENTENCE_ENDS) else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        shapes.append(role[:1] + {"": "-", "truncated": "t"}.get(fault, "x"))
    initials = [role[:1] for _, role, _ in turns]
    cost, edits = cheapest_repair(tuple(shapes))
    numbers = {n for n, _, _ in turns if n is not None}
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "turns": [{"role": r, "text": t} for r, t in repaired_turns([(r, t) for _, r, t in turns], edits)],
    }


REPAIRED = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role: string, text: string>>"


def repair_conversations(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each ``key`` of ``rows``, a table of turns: its faults and the repaired turns.

    Turns are taken by number (null first), those with the same number by role
    and text. A turn is blank, else a duplicate of an earlier one, else
    truncated if no sentence ends there. ``gaps`` counts the missing numbers,
    ``illegal`` the neighbours whose roles don't follow each other. ``audit``
    has the edits' initials: keep, rerole, delete, insert.

    A null role or text counts as a space. A row with neither only names its
    conversation, which then may have no turns: no faults, no edits. Rows with
    a null key are one conversation. Other columns are ignored. Like a
    document, a conversation is a value of its own and has to fit into a task.
    """
    given = F.struct(
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    known = F.col(role).isNotNull() | F.col(text).isNotNull()
    whole = rows.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(F.when(known, given))).alias("given"))
    added = T.StructType.fromDDL(REPAIRED)
    schema = T.StructType([T.StructField("key", whole.schema["key"].dataType), *added])
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repair([tuple(t.values()) for t in turns]) for turns in batch.column(1).to_pylist()]
            columns = [pa.array([f[name] for f in found], kind) for name, kind in zip(added.names, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return whole.mapInArrow(run, schema).withColumnRenamed("key", key)
