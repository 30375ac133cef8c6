"""Counts how many groups two items share, where one group or one item may hold a large part of all rows.

All pairs within a group grow with the square of its size, and none of them can be left out.  So pairs are never shuffled.  Items are dealt
into blocks, a block gets the lists of all groups that its items are in, and counts an item's partners at once.  A list goes to each
block once at most.  Items in too many groups for one block are counted by a plain aggregation; there are few of them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import lookup_join
from shelfscope.operators.topk import top_k_per_group
from shelfscope.sources.sinks import stored_table

# Workers need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows whose items are in one block, and the number of blocks of smaller tables.
BLOCK_ROWS = 300_000
BLOCKS = 64
# Longest list in one row.
LIST_ITEMS = 1_000_000


def block_partners(block: pa.Table, least: int, most: int | None) -> pa.Table:
    """(i, partner, shared) from rows of a group's items in this block, ``own``, and its ``items``; only the ``most`` best partners of an item."""
    own, lists = (block.column(c).combine_chunks() for c in ("own", "items"))
    names, flat = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    flat, ends = flat.astype(np.int32), np.cumsum(np.diff(lists.offsets.to_numpy()))
    starts = np.r_[0, ends[:-1]]
    items, rows = own.flatten().to_numpy(), np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
    order = np.lexsort((rows, starts[rows] - ends[rows], items))
    items, rows = items[order], rows[order]
    begins = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
    stops, found = np.r_[begins[1:], len(items)], []
    enough = stops - begins >= least
    begins, stops = begins[enough], stops[enough]
    # A partner is in ``least`` lists, so in one besides the longest; these are only looked up.  Items with the same longest list follow each other.
    looked_up, last = np.zeros(len(names), np.int32), []
    for at in np.argsort(rows[begins], kind="stable").tolist():
        item, of = items[begins[at]], rows[begins[at]: stops[at]].tolist()
        longest, others = of[: least - 1], of[least - 1:]
        if longest != last:
            for change, changed in ((-1, last), (1, longest)):
                for row in changed:
                    looked_up[flat[starts[row]: ends[row]]] += change
            last = longest
        parts = [flat[starts[row]: ends[row]] for row in others]
        if sum(map(len, parts)) * 16 > len(names):
            counts = np.zeros(len(names), np.int32)
            for part in parts:
                counts[part] += 1
            partners = np.flatnonzero(counts)
            counts = counts[partners]
        else:
            partners, counts = np.unique(np.concatenate(parts), return_counts=True)
        counts = counts + looked_up[partners]
        kept = (counts >= least) & (names[partners] != item)
        partners, counts = partners[kept], counts[kept]
        if most and len(counts) > most:
            kept = counts >= np.partition(counts, -most)[-most]
            partners, counts = partners[kept], counts[kept]
            kept = np.lexsort((partners, -counts))[:most]
            partners, counts = partners[kept], counts[kept]
        found.append((np.full(len(counts), item), names[partners], counts))
    columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["i", "partner", "shared"])


def partners(members: DataFrame, group: str, item: str, least: int = 1, most: int | None = None, block: int = BLOCK_ROWS) -> DataFrame:
    """(item, partner, shared): other items that are with an item in at least ``least`` groups, and with ``most`` the ``rank`` of the best.

    Repeated rows count once.  Among partners with equally many groups the smaller one is better.  ``block`` is about the number of rows in a block.
    """
    distinct = stored_table(members.select(F.col(group).alias("g"), F.col(item).alias("name")).dropna().distinct(), "members")
    # An item in too few groups has no partner.  Numbers keep the order of the names.
    common = distinct.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    common = stored_table(common.orderBy("name").select("name", "n", F.monotonically_increasing_id().alias("i")), "items")
    kept = stored_table(lookup_join(distinct, common, "name", "inner").select("g", "i", (F.col("n") > block).alias("busy")), "common-members")
    sizes = kept.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / LIST_ITEMS).alias("parts"))
    part = F.pmod(F.hash("i"), F.col("parts"))
    lists = stored_table(lookup_join(kept, sizes, "g", "inner").groupBy("g", part.alias("part")).agg(F.collect_list("i").alias("items")).drop("part"), "lists")
    blocks = max(BLOCKS, kept.count() // block)
    own = kept.where("not busy").groupBy("g", F.pmod(F.xxhash64("i"), F.lit(blocks)).alias("block")).agg(F.collect_list("i").alias("own"))
    dealt = own.join(lists, "g").select("block", "own", "items")
    counted = dealt.groupBy("block").applyInArrow(lambda table: block_partners(table, least, most), "i long, partner long, shared long")
    met = kept.where("busy").select("g", "i").join(lists, "g").select("i", F.explode("items").alias("partner")).where("i <> partner")
    found = counted.union(met.groupBy("i", "partner").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least))
    if most:
        found = top_k_per_group(found, ["i"], [F.desc("shared"), F.asc("partner")], most)
    for number, name in (("i", "item"), ("partner", "partner_name")):
        found = lookup_join(stored_table(found, "partners"), common.select(F.col("i").alias(number), F.col("name").alias(name)), number, "inner")
    return found.drop("i", "partner").withColumnRenamed("partner_name", "partner")


def shared_groups(members: DataFrame, group: str, item: str, least: int = 1, block: int = BLOCK_ROWS) -> DataFrame:
    """(a, b, shared): pairs of different items, a < b, that are together in at least ``least`` groups."""
    return partners(members, group, item, least, None, block).where("item < partner").select(F.col("item").alias("a"), F.col("partner").alias("b"), "shared")
