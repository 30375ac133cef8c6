"""Removes lines that equal or nearly equal an earlier line of any document.

Near means at most ``max_edits`` inserted, deleted or replaced characters.  A line cut into ``max_edits + 1``
segments keeps one of them whole under that many edits.  So each distinct line is indexed by its
segments, together with its length, and looks up those of its own substrings that could be such a segment
of an equally long or slightly shorter line.  Few lines share a segment with another one; among them, letter counts rule out most wrong candidates; an edit distance
along a narrow diagonal band, kept as bits of small integers, decides the rest.

Only SQL functions run here.  It is all one plan, in which the texts are shuffled once, by document, and that
shuffle is read again wherever lines are needed; everything between is rows of hashes and positions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import ROW, read_table, row_key, same_row

# Shorter lines only go if they are equal: two edits turn many of them into each other.
MIN_CHARS = 20
MAX_EDITS = 2
# Frequent letters whose counts are compared, and the bits kept of each count.
LETTERS = "eantirosdhlucmfpgbvy"
COUNT_BITS = 2
LINE = [*ROW, "pos"]


def comparable(line: Column, min_chars: int) -> Column:
    """Whether a line can repeat another: short ones without a letter, such as brackets and blank lines, only give texts their form."""
    return (F.length(line) >= min_chars) | line.rlike(r"\p{L}")


def lines_at(docs: DataFrame, places: str) -> DataFrame:
    """(document, place, line) for the listed places of each text, which are structs with a ``pos``."""
    split = docs.select(*ROW, F.split("__text", "\n").alias("lines"), places)
    found = F.transform(places, lambda p: F.struct(p.alias("place"), F.get("lines", p["pos"]).alias("line")))
    return split.select(*ROW, F.inline(found))


def segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and size of segment ``i`` of a line; the last segments take what doesn't divide evenly."""
    size, short = ((length - length % parts) / parts).cast("int"), parts - length % parts
    return 1 + i * size + F.greatest(F.lit(0), i - short), size + F.when(i >= short, 1).otherwise(0)


def segment_keys(max_edits: int) -> Column:
    """Hashes of a line's own ``max_edits + 1`` segments, then of its other substrings that may match a segment of another line."""
    parts, own, others = max_edits + 1, [], []
    for shorter in range(parts):
        length = F.length("line") - shorter
        for i in range(parts):
            start, size = segment(length, i, parts)
            # Edits before the segment move it by at most i, and those after it by at most what remains.
            least = max(-i, shorter - (max_edits - i))
            # Equally long lines ask for each other.  One of the two finds a segment moved to the right or not at all,
            # as moves to the left in both directions take four edits.
            if not shorter and max_edits < 4:
                least = 0
            for move in range(least, min(i, shorter + max_edits - i) + 1):
                key = F.xxhash64(F.lit(i), length, F.substring("line", start + move, size))
                (others if shorter or move else own).append(key)
    return F.array(*own, *others)


def letter_counts() -> Column:
    counts = [F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in LETTERS]
    return reduce(add, [F.shiftleft(n.cast("long") % (1 << COUNT_BITS), COUNT_BITS * k) for k, n in enumerate(counts)])


def count_difference(a: Column, b: Column) -> Column:
    """Sum of the differences of all letter counts, each taken around the circle of its few bits, so never more than the true sum."""
    size = 1 << COUNT_BITS
    apart = [(F.shiftright(a, COUNT_BITS * k) - F.shiftright(b, COUNT_BITS * k)).bitwiseAND(F.lit(size - 1)) for k in range(len(LETTERS))]
    return reduce(add, [F.least(d, size - d) for d in apart])


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two lines are at most ``max_edits`` edits apart."""
    # As an element of an array, the split lines are computed once and not wherever they are used.
    split = F.array(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")))
    return F.exists(split, lambda pair: _band(pair["a"], pair["b"], max_edits))


def _band(a: Column, b: Column, max_edits: int) -> Column:
    """``within_edits`` for arrays of characters.

    Bit d of state e says that the characters of ``a`` read so far and d - max_edits more (or fewer) of ``b``
    match with at most e edits.  Each character of ``a`` updates all diagonals of the band at once.
    """
    band = 2 * max_edits + 1
    full = (1 << band) - 1
    states = [f"s{e}" for e in range(max_edits + 1)]
    begin = F.struct(*[F.lit(sum(1 << (max_edits + k) for k in range(e + 1))).alias(s) for e, s in enumerate(states)])

    def same(char: Column, i: Column) -> Column:
        return reduce(add, [F.when(char == F.get(b, i + (d - max_edits)), 1 << d).otherwise(0) for d in range(band)])

    def step(state: Column, same: Column) -> Column:
        new = [state["s0"].bitwiseAND(same)]
        for e in range(1, max_edits + 1):
            fewer = state[f"s{e - 1}"]
            reached = state[f"s{e}"].bitwiseAND(same).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(new[-1], 1))
            new.append(reached.bitwiseAND(F.lit(full)))
        return F.struct(*[n.alias(s) for n, s in zip(new, states)])

    gap = F.size(b) - F.size(a)
    ends = F.aggregate(F.transform(a, same), begin, step, lambda s: s[states[-1]])
    return (F.abs(gap) <= max_edits) & (F.getbit(ends, gap + max_edits) == 1)


def sharing(lines: DataFrame, max_edits: int) -> DataFrame:
    """(h, key, own): the segment keys that two different ``lines`` share and one of them has as its own; most lines have none."""
    # The outer form of posexplode spares a filter that would compute all keys twice.
    keyed = lines.select(F.xxhash64("line").alias("h"), F.posexplode_outer(segment_keys(max_edits)).alias("nth", "key"))
    keyed = keyed.select("h", "key", (F.col("nth") <= max_edits).alias("own"))
    same = Window.partitionBy("key")
    groups = keyed.select("*", F.min("h").over(same).alias("least"), F.max("h").over(same).alias("most"), F.max("own").over(same).alias("stored"))
    return groups.where("least <> most and stored").select("h", "key", "own")


def near_lines(lines: DataFrame, places: DataFrame, docs: DataFrame, max_edits: int) -> DataFrame:
    """(document, pos) of distinct ``lines`` that have an earlier distinct line within ``max_edits``.

    ``places`` has the hash ``h`` and first place of each line.  Lines meet by their hashes alone, which keeps
    the many rows of keys short; only those that share a key have their letters counted.
    """
    # A line has few keys, so they travel with it, and all that follows reads one table.
    shared = sharing(lines, max_edits).groupBy("h").agg(F.collect_list(F.struct("key", "own")).alias("keys"))
    wanted = places.join(shared, "h").groupBy(*ROW).agg(F.collect_list(F.struct("pos", "h", "keys")).alias("wanted"))
    texts = lines_at(same_row(docs, wanted), "wanted").select("place.h", "place.keys", F.struct(*ROW, "place.pos").alias("p"), "line")
    counted = texts.select("h", letter_counts().alias("counts"), "keys").select("h", "counts", F.inline("keys"))
    asked, stored = (counted.where(used).select("key", F.col("h").alias(side), F.col("counts").alias(f"{side}_counts")) for side, used in (("a", "true"), ("b", "own")))
    # One edit changes two counts by one at most.
    alike = (F.col("a") != F.col("b")) & (count_difference(F.col("a_counts"), F.col("b_counts")) <= 2 * max_edits)
    found = asked.join(stored, (asked["key"] == stored["key"]) & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in "ab":
        found = found.join(texts.select(F.col("h").alias(side), F.struct("p", "line").alias(f"{side}_text")), side)
    near = found.where(within_edits(F.col("a_text.line"), F.col("b_text.line"), max_edits))
    return near.select(F.greatest("a_text.p", "b_text.p").alias("later")).select("later.*").distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS,
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the text's repeated lines removed, and the columns ``n_lines`` and ``n_removed_lines``.

    Lines are what line feeds separate.  A line goes if an earlier one (by id, then position) is equal, even if that one
    goes too; if both have at least ``min_chars`` characters, being within ``max_edits`` is enough.  Shorter lines
    without a letter stay.  A text that loses all lines
    becomes empty; a NULL text stays NULL and has no lines.  Rows with equal id and text count as one document.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    texts = docs.select(
        F.col(id_col).alias("__id"), row_key(id_col, text_col).alias("__key"), F.col(text_col).alias("__text"), *others)
    lines = texts.select(*ROW, F.posexplode(F.split("__text", "\n")).alias("pos", "line")).where(comparable(F.col("line"), min_chars))
    marked = lines.select(F.xxhash64("line").alias("h"), F.hash("line").alias("g"), *LINE, (F.length("line") >= min_chars).alias("long"))
    first = marked.groupBy("h", "g").agg(F.min(F.struct(*LINE, "long")).alias("p"))
    firsts = first.groupBy(F.col("p.__id").alias("__id"), F.col("p.__key").alias("__key")).agg(F.collect_list(F.struct("p.pos", "p.long")).alias("firsts"))
    long_ = same_row(texts, firsts).withColumn("firsts", F.filter("firsts", lambda p: p["long"]))
    near = near_lines(lines_at(long_, "firsts"), first.select("h", "p.*").where("long"), texts, max_edits)
    nears = near.groupBy(*ROW).agg(F.collect_list("pos").alias("nears"))
    places, none = F.sequence(F.lit(0), F.size("__lines") - 1), F.array().cast("array<int>")
    compared = F.filter(places, lambda i: comparable(F.get("__lines", i), min_chars))
    repeated = F.array_union(F.array_except(compared, F.coalesce("firsts.pos", none)), F.coalesce("nears", none))
    judged = same_row(same_row(texts, firsts, "left"), nears, "left")
    judged = judged.withColumn("__lines", F.split("__text", "\n")).withColumn("__gone", repeated)
    kept = F.transform(F.array_except(places, "__gone"), lambda i: F.get("__lines", i))
    columns = {id_col: F.col("__id"), text_col: F.array_join(kept, "\n")}
    return judged.select(
        *[columns.get(c, F.col(c)).alias(c) for c in docs.columns],
        F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("n_removed_lines"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many it lost."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents", "doc_id", "text"))
