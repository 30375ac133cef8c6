"""Repairs conversations whose turns are lost, empty, repeated, cut off or under the wrong role.

A sound conversation alternates between user and assistant, ends with the assistant and may begin with a system
turn.  Every way to mend one is a path through a lattice: its nodes are the turns read so far and the role written last,
and its edges keep, rename, delete or insert a turn at a cost.  The cheapest path is searched from both ends at once.
Where the two searches meet, all crossings of equal cost are finished, and the edits that come first in the alphabet win.

Long conversations are searched in blocks of turns.  At the end of a block each role has its own cheapest path so far; the
edits that all these paths share are final and leave the task.  So a task holds a block of short rows and no texts.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.llm.tables import written

# The role written last, what may be kept after it, and the role that a new or renamed turn gets there.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# A path can change to any other role for no more than this, so dearer ones can't win.
CHANGE_COST = 5
# Turns that one search covers.
BLOCK = 512
WHITE = " \t\n\x0b\x0c\r"

Turn = tuple[str, str]  # initial of the role, fault
Node = tuple[int, int]  # turns read, role written last
Label = tuple[int, str]  # cost, initials of the edits


def edges(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """(edit, cost, new node) of all edits possible at a node."""
    at, role = node
    yield "I", INSERT_COST, (at, WRITTEN[role])
    if at == len(turns):
        return
    initial, fault = turns[at]
    yield "D", DELETE_COST, (at + 1, role)
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST if fault == "truncated" else 0
    yield "R", RENAME_COST + more, (at + 1, WRITTEN[role])
    if initial in FOLLOWS[role]:
        yield "K", more, (at + 1, FOLLOWS[role][initial])


def edges_into(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """(edit, cost, old node) of all edits that lead to a node."""
    for old in [(at, role) for at in (node[0] - 1, node[0]) if at >= 0 for role in FOLLOWS]:
        for edit, cost, new in edges(turns, old):
            if new == node:
                yield edit, cost, old


def cheapest(turns: list[Turn], starts: dict[int, Label], ends: Iterable[int]) -> Label | None:
    """The cheapest edits from any of ``starts`` through all turns to any of ``ends``, first in the alphabet among equals.

    Only edits that read a turn can be free.  So nodes of equal cost leave a heap in the order of their turns, and a
    node's label is final when it leaves.
    """
    size, best = len(turns), None
    base = min(cost for cost, _ in starts.values())
    first = {(0, role): (cost - base, edits) for role, (cost, edits) in starts.items()}
    last = {(size, role): (0, "") for role in ends}
    ahead = [(cost, 0, edits, node) for node, (cost, edits) in first.items()]
    back = [(0, -size, "", node) for node in last]
    heapq.heapify(ahead)
    heapq.heapify(back)
    reached: dict[Node, Label] = {}
    leaving: dict[Node, Label] = {}
    while ahead and back and (best is None or ahead[0][0] + back[0][0] <= best[0]):
        forward = ahead[0][0] <= back[0][0]
        heap, done, other, border = (ahead, reached, leaving, last) if forward else (back, leaving, reached, first)
        cost, _, edits, node = heapq.heappop(heap)
        if node in done:
            continue
        done[node] = cost, edits
        crossings = [(cost, edits, border[node])] if node in border else []
        for edit, more, new in (edges if forward else edges_into)(turns, node):
            path = edits + edit if forward else edit + edits
            if new in other:
                crossings.append((cost + more, path, other[new]))
            if new not in done:
                heapq.heappush(heap, (cost + more, new[0] if forward else -new[0], path, new))
        for cost, path, (rest, others) in crossings:
            whole = cost + rest, path + others if forward else others + path
            best = min(best or whole, whole)
    return best and (best[0] + base, best[1])


def edit_turns(turns: Iterable[Turn], block: int = BLOCK) -> Iterator[tuple[str, int | None, str | None, int | None]]:
    """(edit, number of the turn from 1, new role, None) for each edit of one conversation, then (all edits, None, None, cost).

    New turns have no number, and only new or renamed ones have a role.
    """
    turns, labels = iter(turns), {START: (0, "")}
    role, number, waiting, audit = START, 0, deque(), []
    now, more = list(islice(turns, block)), True
    while more:
        after = list(islice(turns, block))
        more = bool(after)
        waiting += now
        if more:
            found = {end: cheapest(now, labels, [end]) for end in FOLLOWS}
            least = min(label[0] for label in found.values() if label)
            labels = {end: label for end, label in found.items() if label and label[0] <= least + CHANGE_COST}
        else:
            labels = {ASSISTANT: cheapest(now, labels, [START, ASSISTANT])}
        final = os.path.commonprefix([edits for _, edits in labels.values()])
        for edit in final:
            initial = None if edit == "I" else waiting.popleft()[0]
            number += edit != "I"
            if edit != "D":
                role = FOLLOWS[role][initial] if edit == "K" else WRITTEN[role]
            yield edit, None if edit == "I" else number, NAMES[role] if edit in "IR" else None, None
        audit.append(final)
        labels = {end: (cost, edits[len(final):]) for end, (cost, edits) in labels.items()}
        now = after
    yield "".join(audit), None, None, labels[ASSISTANT][0]


def by_conversation(rows: DataFrame, order: str, make: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType) -> DataFrame:
    """Streams each conversation's rows, in order, through ``make`` and returns its rows after the conversation's id."""
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        made = ((key, *row) for key, group in groupby(listed, key=lambda row: row[0]) for row in make(group))
        while part := list(islice(made, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), target.types)], schema=target)

    return rows.repartition("conv").sortWithinPartitions("conv", order).mapInArrow(run, schema)


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(conv, turn, role, text, number, fault, illegal, new_turn): every turn with its place and its first fault.

    Turns are ordered by turn number, NULL first, then role and text.  A blank text has no visible character, a
    duplicate has the role and text of an earlier turn, and a truncated text doesn't end in a full stop, exclamation
    or question mark.  ``illegal`` marks a role that can't follow the one before.  NULL roles and texts count as empty.
    """
    given = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    numbered = given.select("*", F.row_number().over(order).alias("number"), F.lag("turn").over(order).alias("__before"), pair.alias("__pair"))
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("number"))
    fault = F.when(end == "", "blank").when(F.col("__copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return numbered.withColumn("__copy", copy).select(
        "conv", "turn", "role", "text", "number", fault.alias("fault"), (~F.col("__pair").isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("__before"))).alias("new_turn"))


def repair_edits(numbered: DataFrame, block: int = BLOCK) -> DataFrame:
    """(conv, place, edit, number, role, cost): the edits of each conversation in order, and a last row with all of them and their cost."""
    schema = StructType([numbered.schema["conv"]]).add("place", "long").add("edit", "string").add("number", "integer").add("role", "string").add("cost", "long")

    def make(group: Iterator[tuple]) -> Iterator[tuple]:
        return ((place, *row) for place, row in enumerate(edit_turns(((initial, fault) for _, _, initial, fault in group), block)))

    return by_conversation(numbered.select("conv", "number", F.left("role", F.lit(1)).alias("initial"), "fault"), "number", make, schema)


def repaired_turns(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv, place, role, text) of the mended conversations; new turns have an empty text."""
    kept = edits.where("cost is null and edit <> 'D'").withColumnsRenamed({"conv": "__conv", "number": "__number", "role": "__role"})
    # Both sides hold each turn once, so a long conversation is spread over all tasks.
    joined = kept.join(numbered, F.col("conv").eqNullSafe(F.col("__conv")) & (F.col("number") == F.col("__number")), "left")
    return joined.select(F.col("__conv").alias("conv"), "place", F.coalesce("__role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv, sha256) of each conversation's ``role:text`` lines."""
    def make(group: Iterator[tuple]) -> list[tuple]:
        digest = hashlib.sha256()
        for n, (_, _, line) in enumerate(group):
            digest.update((b"\n" if n else b"") + line.encode())
        return [(digest.hexdigest(),)]

    lines = repaired.select("conv", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return by_conversation(lines, "place", make, StructType([repaired.schema["conv"]]).add("sha256", "string"))


def repair_report(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per id in ``conversations``: its faults, the cost and initials of the cheapest repair, and a digest of the mended text.

    ``gaps`` counts the turn numbers missing between the smallest and the largest.  Conversations without turns have no
    faults and an empty repair.  Repeated rows are duplicates; very long texts and conversations are read in parts.
    """
    numbered = written(numbered_turns(turns, conv_col), "turns")
    edits = written(repair_edits(numbered), "turn-edits")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = numbered.groupBy("conv").agg(
        gaps.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    audits = edits.where("cost is not null").select("conv", "cost", F.col("edit").alias("audit"))
    report = conversations.select(F.col(conv_col).alias("id")).distinct()
    for part in (counts, audits, text_digests(repaired_turns(numbered, edits))):
        report = report.join(part, F.col("id").eqNullSafe(F.col("conv")), "left").drop("conv")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(F.col("id").alias(conv_col), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
