"""Removes long passages that occur more than once, by compacting a graph of word sequences.

The edges of the graph are all windows of ``window`` consecutive words.  Consecutive windows that share
their anchor (the word group with the smallest hash inside the window) form a path; equal windows always
have equal anchors, wherever they occur.  Quick hashes only choose anchors.  Whether two paths or windows are equal is
decided by a 128-bit cryptographic digest of the words at their source coordinates.  So:

1. Every document is cut into such paths, about one per fourteen windows.  A path is a row with its anchor, the digest of
   all its words, and its source coordinates (document, first window, number of windows).
2. Anchors that occur once have no repeated window.  Where an anchor repeats with one and the same path,
   the path doesn't branch, and all its windows are repeated.
3. Where paths of an anchor differ, the graph branches.  One occurrence of each distinct path is fetched by its source
   coordinates and compared window by window.
4. The spans found are joined to the texts, and words that they cover go.

All groupings aggregate before the shuffle, and no group's occurrences are gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import ROW, read_table, row_key, same_row, written

ANCHOR_WORDS = 6
# A digest's two halves, as numbers that Spark groups without objects.
DIGEST = ["digest", "digest_end"]
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)


class Sequence:
    """Hashes and digests of any run of words of one text; neither depends on where the run stands."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, text: str | None):
        self.words = (text or "").encode("utf-8", "surrogatepass").split()
        n = len(self.words)
        if n >= len(Sequence.up):
            size = 2 * n + 1
            Sequence.up, Sequence.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 2**64)))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, n)
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * Sequence.up[:n])]

    def hashes(self, first: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        """Hash of ``words`` words from each ``first`` on."""
        mixed = (self.sums[first + words] - self.sums[first]) * Sequence.down[first]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
        return mixed ^ (mixed >> np.uint64(29))

    def digests(self, first: np.ndarray, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """DIGEST of ``words`` words from each ``first`` on, joined by single blanks."""
        text = memoryview(b" ".join(self.words))
        starts = np.r_[0, np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1)]
        places = zip(starts[first].tolist(), (starts[first + words] - 1).tolist())
        halves = np.frombuffer(b"".join(blake2b(text[a:b], digest_size=16).digest() for a, b in places), "<i8")
        return halves[::2], halves[1::2]


def paths(text: str | None, window: int) -> tuple[np.ndarray, ...]:
    """(first window, windows, anchor, *DIGEST) of each path of a text; none if it is shorter than a window."""
    seq = Sequence(text)
    n = len(seq.words) - window + 1
    if n < 1:
        return (np.zeros(0, np.int32),) * 2 + (np.zeros(0, np.int64),) * 3
    groups = seq.hashes(np.arange(len(seq.words) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(groups, window - ANCHOR_WORDS + 1).argmin(1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    size = np.diff(np.r_[first, n])
    digests = seq.digests(first, size + window - 1)
    return first.astype(np.int32), size.astype(np.int32), groups[at[first]].view(np.int64), *digests


def cut(docs: DataFrame, window: int) -> DataFrame:
    """One row per path: document, first, size, anchor, digest."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [paths(text.as_py(), window) for text in batch.column("__text")]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [np.concatenate(column) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(owner) for c in ROW] + [pa.array(c) for c in columns],
                [*ROW, "first", "size", "anchor", *DIGEST])

    kind = docs.schema["__id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"__id {kind}, __key long, first int, size int, anchor long, digest long, digest_end long")


def windows(docs: DataFrame, window: int) -> DataFrame:
    """One row per window of the asked-for paths (``asked``: first, size, times) of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, times, digests = [], [], []
            for text, asked in zip(batch.column("__text"), batch.column("asked")):
                first, size, seen = (asked.values.field(i).to_numpy() for i in range(3))
                place = np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
                places.append(place.astype(np.int32))
                times.append(np.repeat(seen, size))
                digests.append(Sequence(text.as_py()).digests(place, window))
            owner = pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(owner) for c in ROW] + [pa.array(np.concatenate(c)) for c in (places, times, *zip(*digests))],
                [*ROW, "first", "times", *DIGEST])

    kind = docs.schema["__id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"__id {kind}, __key long, first int, times long, digest long, digest_end long")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(document, first, size): runs of windows whose words also start elsewhere."""
    # Paths are needed twice, and cutting the texts costs more than storing them.
    all_paths = written(cut(docs, window), "paths")
    # As stored tables, the smaller sides leave the joins free to split a very common key over many tasks.
    ends = [f(c).alias(f"{name}_{c}") for c in DIGEST for name, f in (("low", F.min), ("high", F.max))]
    branches = " or ".join(f"low_{c} <> high_{c}" for c in DIGEST)
    anchors = written(all_paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), *ends).where("n > 1").select(
        "anchor", F.expr(branches).alias("branches")), "anchors")
    repeated = written(all_paths.join(anchors, "anchor"), "repeated-paths")
    straight, branching = repeated.where("not branches"), repeated.where("branches")
    distinct = written(branching.groupBy("anchor", *DIGEST).agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct(*ROW, "first", "size")).alias("source")), "distinct-paths")
    asked = distinct.groupBy(*[F.col(f"source.{c}").alias(c) for c in ROW]).agg(
        F.collect_list(F.struct("source.first", "source.size", "times")).alias("asked"))
    compared = written(windows(same_row(docs, asked).select(*ROW, "__text", "asked"), window), "windows")
    twice = written(compared.groupBy(*DIGEST).agg(F.sum("times").alias("n")).where("n > 1").select(*DIGEST), "repeated-windows")
    alone = compared.where("times = 1").join(twice, DIGEST).select(*ROW, "first", F.lit(1).alias("size"))
    whole = branching.join(distinct.where("times > 1").select("anchor", *DIGEST), ["anchor", *DIGEST])
    return straight.select(*ROW, "first", "size").union(whole.select(*ROW, "first", "size")).union(alone)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by single blanks.

    A word goes if some window of ``window`` words that covers it also starts at another place, in any
    document.  All occurrences go, the first included.  Texts without words, NULL among them, keep the empty text.
    """
    given = docs.select(F.col(id_col).alias("__id"), row_key(id_col, text_col).alias("__key"), F.col(text_col).alias("__text"))
    spans = repeated_spans(given, window)
    per_row = spans.groupBy(*ROW).agg(F.collect_list(F.struct("first", "size")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, spans in zip(batch.column("__text"), batch.column("spans")):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                covered = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid:
                    first, size = (spans.values.field(i).to_numpy() for i in range(2))
                    np.add.at(covered, first, 1)
                    np.add.at(covered, first + size + window - 1, -1)
                keep = np.cumsum(covered)[:-1] == 0
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(words if keep.all() else [w for w, k in zip(words, keep) if k]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("__id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                [id_col, "n_words", "n_removed", "kept_text"])

    kind = given.schema["__id"].dataType.simpleString()
    joined = same_row(given, per_row, "left").select("__id", "__text", "spans")
    return joined.mapInArrow(keep, f"`{id_col}` {kind}, n_words long, n_removed long, kept_text string")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeated passages, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
