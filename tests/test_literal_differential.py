"""Literal decoding checked against Python's own literal evaluation on generated texts.

Texts are built with ``repr`` from random dicts and lists, so quoting follows
Python's rules (double quotes around names holding an apostrophe, an escaped
quote when a name holds both kinds).  Malformed variants are cut or patched
copies of valid texts.
"""

from __future__ import annotations

import ast
import random

from pyspark.sql import functions as F

from shelfscope.functions.literals import decode_categories, decode_related, decode_sales_rank

ALPHABET = "abcXYZ09 &'\"éü漢-"


def _name(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def _id(rng: random.Random) -> str:
    return "".join(rng.choice("ABCZ0129") for _ in range(rng.randint(1, 10)))


def _texts(seed: int = 17, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        sales = {_name(rng): rng.randint(-5, 10**7) for _ in range(rng.randint(0, 3))}
        cats = [[_name(rng) for _ in range(rng.randint(0, 3))] for _ in range(rng.randint(0, 3))]
        rel = {rng.choice(["also_bought", "also_viewed", "bought_together"]): [_id(rng) for _ in range(rng.randint(0, 6))]
               for _ in range(rng.randint(0, 3))}
        rows.append((repr(sales), repr(cats), repr(rel)))
    broken = []
    for s, c, r in rows[:60]:
        cut = rng.randint(1, max(1, len(s) - 1))
        broken.append((s[:cut], c[:-1] + ",]" if len(c) > 2 else c + "x", r + " tail"))
    return rows + broken


def _python(text: str, shape):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    return value if shape(value) else None


def _is_sales(v):
    return isinstance(v, dict) and all(isinstance(k, str) and type(x) is int for k, x in v.items())


def _is_cats(v):
    return isinstance(v, list) and all(isinstance(p, list) and all(isinstance(x, str) for x in p) for p in v)


def _is_rel(v):
    return isinstance(v, dict) and all(
        isinstance(k, str) and isinstance(x, list) and all(isinstance(i, str) for i in x) for k, x in v.items())


def test_decoding_agrees_with_python_literals(spark):
    texts = _texts()
    df = spark.createDataFrame(texts, "s string, c string, r string")
    got = df.select(
        "s", "c", "r",
        decode_sales_rank(F.col("s")).alias("ds"),
        decode_categories(F.col("c")).alias("dc"),
        decode_related(F.col("r")).alias("dr"),
    ).collect()
    decoded = 0
    for row in got:
        want_s = _python(row["s"], _is_sales)
        want_c = _python(row["c"], _is_cats)
        want_r = _python(row["r"], _is_rel)
        assert (None if row["ds"] is None else dict(row["ds"])) == want_s, row["s"]
        assert row["dc"] == want_c, row["c"]
        assert (None if row["dr"] is None else dict(row["dr"])) == want_r, row["r"]
        decoded += want_s is not None
    assert decoded >= 300
