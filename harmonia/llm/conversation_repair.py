"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The rows of a conversation, in order of ``turn``, are edited at least cost:

====== ==== =====================================================================
edit   cost effect
====== ==== =====================================================================
Keep   0    the row stays as it is
Rerole 3    the row becomes a user or an assistant turn
Delete 4    the row goes; the only edit for blank and repeated rows
Insert 3    a user or assistant turn without text is added, anywhere
====== ==== =====================================================================

A row that stays although its text is cut off costs 3 more. The edits' initials, in order, are
the conversation's ``audit``; of the cheapest audits the least in ASCII order counts.

The edits are paths through a lattice of (rows read, last role written). Dijkstra's search
runs from both ends; the two heaps meet in the middle, all crossings of the least cost are
finished, and the least joined audit wins. Equal-cost labels of one node are never prefixes
of each other, so keeping the least half of an audit per node keeps the least whole one.

Texts stay out of the search: it sees one letter and one fault per row, and long conversations
are searched in blocks. A second, sorted pass streams the texts past their audits, so a task
holds one batch of texts at a time, however long a conversation is. Its rows are put in order
in one task, as the order of edits is one sequence.

Null roles and texts count as one space. Rows with equal ``turn`` are ordered by role and by a
hash of their text, null turns come first. A conversation without rows has no edits. Further
columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"
START = "-"
ROLES = {"u": "user", "a": "assistant"}
# Which role may follow which, by their initials.
FOLLOWS = {"-s", "-u", "su", "ua", "au"}
INSERTS = [(3, "I", "u"), (3, "I", "a")]
DELETE = (4, "D", "")
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def edits(letter: str, fault: str) -> list[tuple[int, str, str]]:
    """(cost, initial, role written) of every edit that a row allows."""
    if fault in (BLANK, DUPLICATE):
        return [DELETE]
    more = 3 if fault == TRUNCATED else 0
    return [DELETE, (more, "K", letter), (3 + more, "R", "u"), (3 + more, "R", "a")]


def cheapest(letters: str, faults: str, start: str, end: str) -> tuple[float, str]:
    """Cost and audit of the cheapest edits of these rows between two last roles."""
    allowed = [edits(*row) for row in zip(letters, faults)]

    def ahead(i: int, role: str) -> Iterator[tuple[int, str, int, str]]:
        for at, options in ((i, INSERTS), (i + 1, allowed[i] if i < len(allowed) else [])):
            for cost, edit, new in options:
                if not new:
                    yield cost, edit, at, role
                elif role + new in FOLLOWS:
                    yield cost, edit, at, new

    def back(i: int, role: str) -> Iterator[tuple[int, str, int, str]]:
        for at, options in ((i, INSERTS), (i - 1, allowed[i - 1] if i else [])):
            for cost, edit, new in options:
                if not new:
                    yield cost, edit, at, role
                elif new == role:
                    yield from ((cost, edit, at, old) for old in "-sua" if old + role in FOLLOWS)

    labels = ({(0, start): (0, "")}, {(len(allowed), end): (0, "")})
    # At equal cost, rows nearer to a search's origin go first: keeping a row may cost nothing.
    heaps = ([(0, 0, start)], [(0, -len(allowed), end)])
    least = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, order, role = heapq.heappop(heaps[side])
        here = (abs(order), role)
        known, audit = labels[side][here]
        if cost > known:
            continue
        for more, edit, i, new in (back if side else ahead)(*here):
            found = (cost + more, edit + audit if side else audit + edit)
            old = labels[side].get((i, new), (float("inf"), ""))
            if found < old:
                labels[side][i, new] = found
                if found[0] < old[0]:
                    heapq.heappush(heaps[side], (found[0], -i if side else i, new))
            if (i, new) in labels[1 - side]:
                least = min(least, found[0] + labels[1 - side][i, new][0])
    crossings = labels[0].keys() & labels[1].keys()
    joined = ((labels[0][c][0] + labels[1][c][0], labels[0][c][1] + labels[1][c][1]) for c in crossings)
    return min(joined, default=(float("inf"), ""))


def repair(letters: str, faults: str, block: int = BLOCK_ROWS) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation."""
    best = {START: (0, "")}
    for at in range(0, len(letters), block):
        rows = letters[at : at + block], faults[at : at + block]
        ends = "-sua" if at + block < len(letters) else "-a"
        joined = {}
        for end in ends:
            parts = ((known, cheapest(*rows, role, end)) for role, known in best.items())
            joined[end] = min((known[0] + new[0], known[1] + new[1]) for known, new in parts)
        best = joined
    return min(best.values())


def clean_nulls(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, digest): null roles and texts as one space."""
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    return turns.select("conv_id", F.col("turn").cast("long"), space("role"), space("text")).withColumn("digest", F.md5("text"))


def faulty_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turn, letter, fault): the rows in order, each conversation in one partition.
    A conversation of ``conversations`` also has a row without a letter."""
    initial = F.left("role", F.lit(1))
    rows = clean_nulls(turns).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("letter"),
        F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("end"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (
        F.when(F.col("end") == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("end").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    placed = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    return placed.sortWithinPartitions("conv_id", "turn", "role", "digest", "copy").select("conv_id", "turn", "letter", "fault")


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and cost and audit of its repair.

    ``gaps`` counts the missing numbers between the least and the greatest turn, ``blank``,
    ``duplicate`` and ``truncated`` the rows by their first fault, ``illegal`` the neighbours
    whose roles do not follow each other. ``conversations`` may name conversations (``conv_id``)
    that have lost all their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, turns, letters, faults = None, (None, None, 0), [], []
        known = lru_cache(maxsize=100_000)(repair)  # short conversations share few patterns

        def plan() -> dict:
            row, marks = "".join(letters), "".join(faults)
            cost, audit = known(row, marks)
            low, high, distinct = turns
            return {
                "conv_id": conv,
                "gaps": high - low + 1 - distinct if distinct else 0,
                "blank": marks.count(BLANK),
                "duplicate": marks.count(DUPLICATE),
                "truncated": marks.count(TRUNCATED),
                "illegal": sum(a + b not in FOLLOWS for a, b in zip(row, row[1:])),
                "cost": cost,
                "audit": audit,
            }

        begun = False
        for batch in batches:
            done = []
            for new, turn, letter, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not begun or new != conv:
                    if begun:
                        done.append(plan())
                    begun, conv, turns, letters, faults = True, new, (None, None, 0), [], []
                if letter is None:
                    continue
                letters.append(letter)
                faults.append(fault)
                if turn is not None and turn != turns[1]:
                    turns = (turn if turns[0] is None else turns[0], turn, turns[2] + 1)
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if begun:
            yield pa.RecordBatch.from_pylist([plan()], schema=arrow)

    whole = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    arrow = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in whole), ("audit", pa.string())])
    return faulty_rows(turns, conversations).mapInArrow(run, PLAN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the repaired conversations, their turns counted from 0.

    ``plans`` are those of :func:`repair_plans` for the same rows. They are sorted in ahead of
    the rows they belong to, so the texts stream past their audit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, n = "", 0, START, 0
        for batch in batches:
            done = []
            for conv, plan, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    audit, at, last, n = plan, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role = role if edit == "K" else ROLES["a" if last == "u" else "u"]
                        done.append((conv, n, role, text))
                        last, n = role[0], n + 1
                while audit[at : at + 1] == "I":
                    role = ROLES["a" if last == "u" else "u"]
                    done.append((conv, n, role, ""))
                    last, n, at = role[0], n + 1, at + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 4, types)], names)

    names, types = ["conv_id", "turn", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    both = clean_nulls(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(run, "conv_id long, turn long, role string, text string")
