"""Credentials in texts: keyword and format rules, and a battery of randomness tests.

Rules find assignments to password-like names, access key ids and long hexadecimal runs.  Further runs of key
characters are tested for randomness in their inferred encoding: chi-squared uniformity of the alphabet, the
number of runs above and below its middle, and the serial correlation of neighbours.  The three p-values
combine to one (Fisher); where it is tiny, the string isn't random.

Ordinary words can pass these tests too when they are short.  So a run that passes is also weighed against ordinary text: how
much likelier is it as a random string than as a sequence of letters from texts?  Text reaches a ratio of r with a
probability of 1 / r at most, which is the run's p-value.  It falls with every character, so one long key is enough, whatever
else the texts hold.  The Benjamini-Hochberg rule over all tested runs keeps the expected share of false discoveries
within MAX_FALSE_SHARE; with p-values of this kind it holds however the runs depend on each other.

How often letters follow each other is counted in decoys, pieces of the text around each run without other
runs and credentials.  Where decoys are few, usual frequencies of letters stand in for them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = {
    "digits": "0123456789",
    "hex": "0123456789abcdef",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
MAX_FALSE_SHARE = 0.05
# A random string fails the tests once in so many times.
FAILS_ONE_IN = 10_000
# Characters of ordinary text by falling frequency, and the share of each kind.
USUAL = {"etaoinshrdlucmfwypvbgkjqxz": 0.93, "ETAOINSHRDLUCMFWYPVBGKJQXZ": 0.04, "0123456789": 0.02, "-/_=+": 0.01}
SYMBOLS = ALPHABETS["base64"]
# The usual frequencies weigh as much as so many decoy characters, and single characters as much as so many pairs.
USUAL_WEIGHT = 1000
SINGLE_WEIGHT = 50
# Likelihood ratios are kept as logarithms in tenths, up to this one.
MAX_SCORE = 10_000
SPANS = "array<struct<start:int,end:int,kind:int>>"
TESTED = "array<struct<start:int,end:int,run:string,decoy:string>>"
SCORED = "array<struct<start:int,end:int,score:int>>"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) by start, then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def looks_random(run: str) -> bool:
    """Whether a string passes the tests in the smallest alphabet that has all its characters."""
    letters = set(run)
    alphabet = next(a for a in ALPHABETS.values() if letters <= set(a))
    size, n = len(alphabet), len(run)
    values = np.array([alphabet.index(c) for c in run])
    expected = n / size
    square = ((np.bincount(values, minlength=size) - expected) ** 2).sum() / expected
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    spread = 2 / (9 * (size - 1))
    uniform = ((square / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread)
    high = values >= size / 2
    above = int(high.sum())
    below = n - above
    mean = 2 * above * below / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = (1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(variance) if variance > 0 else 9.0
    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power * math.sqrt(n) if power else 9.0
    tails = (math.erfc(uniform / math.sqrt(2)) / 2, math.erfc(abs(runs) / math.sqrt(2)), math.erfc(abs(serial) / math.sqrt(2)))
    half = -sum(math.log(max(p, 1e-30)) for p in tails)
    return math.exp(-half) * (1 + half + half**2 / 2) >= 1 / FAILS_ONE_IN


def tested_runs(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str | None, str]]:
    """Runs of key characters apart from ``spans``: start, end, the run if it looks random, and a decoy from the text around it."""
    runs = [m for m in RUN.finditer(text) if not any(start < m.end() and m.start() < end for start, end, _ in spans)]
    if runs:
        # Blanks in place of all runs and credentials keep the positions.
        ordinary, at, pieces = RUN.sub(lambda m: " " * len(m[0]), text), 0, []
        for start, end, _ in spans:
            pieces += [ordinary[at:start], " " * (end - max(at, start))]
            at = max(at, end)
        ordinary = "".join([*pieces, ordinary[at:]])
    for m in runs:
        size = m.end() - m.start()
        around = ordinary[max(0, m.start() - 3 * size) : m.start()] + ordinary[m.end() : m.end() + 3 * size]
        yield m.start(), m.end(), m[0] if looks_random(m[0]) else None, re.sub(r"[^A-Za-z0-9+/_=-]+", "", around)[:size]


def scan(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """``keep`` columns, ``spans`` of the rules and ``tested`` runs; work grows with the length of the texts."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
    tested_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("run", pa.string()), ("decoy", pa.string())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, tested = [], []
            for text in batch.column("__text"):
                text = text.as_py() or ""
                spans.append(rule_spans(text))
                tested.append(list(tested_runs(text, spans[-1])))
            columns = [batch.column(c) for c in keep]
            rows = [[dict(zip(("start", "end", "kind"), s)) for s in x] for x in spans]
            more = [[dict(zip(("start", "end", "run", "decoy"), t)) for t in x] for x in tested]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, spans_type), pa.array(more, tested_type)], [*keep, "spans", "tested"])

    given = docs.select(*keep, F.col(text_col).alias("__text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[:-1])
    return given.mapInArrow(found, f"{kinds}, spans {SPANS}, tested {TESTED}")


def places(run: str) -> np.ndarray:
    """The index in SYMBOLS of each character."""
    table = np.zeros(128, np.int64)
    table[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
    return table[np.frombuffer(run.encode("ascii"), np.uint8)]


def text_costs(scanned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Negative log-probabilities in ordinary text, of each character and of each one after each other one."""
    size = len(SYMBOLS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for decoy in batch.column("decoy"):
                at = places(decoy.as_py())
                pairs += np.bincount(at[:-1] * size + at[1:], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_pydict({"at": seen, "n": pairs[seen]})

    decoys = scanned.select(F.explode("tested.decoy").alias("decoy")).where(F.length("decoy") > 1)
    pairs = np.zeros(size * size)
    # One row for each pair of characters, whatever the input.
    for row in decoys.mapInArrow(partial, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        pairs[row["at"]] = row["n"]
    pairs = pairs.reshape(size, size)
    usual = np.zeros(size)
    for group, share in USUAL.items():
        weights = 1 / (np.arange(len(group)) + 3) if group.isalpha() else np.ones(len(group))
        usual[places(group)] = share * weights / weights.sum()
    single = (pairs.sum(0) + USUAL_WEIGHT * usual) / (pairs.sum() + USUAL_WEIGHT)
    after = (pairs + SINGLE_WEIGHT * single) / (pairs.sum(1, keepdims=True) + SINGLE_WEIGHT)
    return -np.log(single), -np.log(after)


def likelihood_score(run: str, single: np.ndarray, after: np.ndarray) -> int:
    """Tenths of the log-ratio of a string's probabilities, as a random string in any of the ALPHABETS and as ordinary text."""
    at, letters = places(run), set(run)
    size = min(len(a) for a in ALPHABETS.values() if letters <= set(a))
    text = single[at[0]] + after[at[:-1], at[1:]].sum()
    return int(min(MAX_SCORE, max(0.0, 10 * (text - len(run) * math.log(size) - math.log(len(ALPHABETS))))))


def scored(scanned: DataFrame) -> DataFrame:
    """``tested`` with scores in place of the strings; those that don't look random have none."""
    single, after = text_costs(scanned)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.int32())]))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"start": t["start"], "end": t["end"], "score": likelihood_score(t["run"], single, after) if t["run"] else 0}
                     for t in tested] for tested in batch.column("tested").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("__id"), batch.column("spans"), pa.array(rows, kind)], ["__id", "spans", "tested"])

    return scanned.mapInArrow(weighed, f"__id {scanned.schema['__id'].dataType.simpleString()}, spans {SPANS}, tested {SCORED}")


def score_limit(weighed: DataFrame) -> int | None:
    """The lowest score that the Benjamini-Hochberg rule accepts; there are at most MAX_SCORE + 1 different ones."""
    counts = weighed.select(F.explode("tested.score").alias("score")).groupBy("score").agg(F.count("*").alias("n")).collect()
    total, found, limit = sum(r["n"] for r in counts), 0, None
    for r in sorted(counts, key=lambda r: -r["score"]):
        found += r["n"]
        if math.exp(-r["score"] / 10) * total <= MAX_FALSE_SHARE * found:
            limit = r["score"]
    return limit


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id and ``spans``, an array of (start, end, kind) by start, then kind as in KINDS.

    Offsets count code points, ends are exclusive.  NULL and empty texts have no spans; repeated rows
    get the same ones.
    """
    scanned = written(scan(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__body")), "__body", "__id"), "secrets")
    weighed = written(scored(scanned), "scores")
    limit = score_limit(weighed)
    spans = F.col("spans")
    if limit is not None:
        random = F.filter("tested", lambda t: t["score"] >= limit)
        more = F.transform(random, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit(3).alias("kind")))
        spans = F.array_sort(F.concat(spans, more), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))
    return weighed.select(F.col("__id").alias(id_col), spans.alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts by rule, a digest of the rules' spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents", "doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    base = listed(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
