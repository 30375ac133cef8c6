"""Vote-pair and year parsing checked against a direct Python reading of the rules on random texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shelfscope.functions.reviews import helpful_votes, review_year, total_votes

PAIR = re.compile(r"\[\s*(\d+)\s*,\s*(\d+)\s*\]")


def _pair(text):
    m = PAIR.fullmatch(text) if text is not None else None
    if not m:
        return (None, None)
    h, t = int(m.group(1)), int(m.group(2))
    return (h, t) if max(h, t) < 2**63 else (None, None)


def _year(text):
    if text is None or len(text) < 4:
        return None
    last = text[-4:]
    return int(last) if all(c in "0123456789" for c in last) else None


def _random_texts(seed=5, n=400):
    rng = random.Random(seed)
    alphabet = "[], 0123456789-a\t\n٣"
    texts = [None, "", "[2, 3]", "[ 2 ,3 ]", "[3,]", "[]", "[one, 2]", "[2 3]", "09 3, 2009", "2007-02-19",
             "[99999999999999999999, 1]"]
    for _ in range(n):
        k = rng.randint(0, 12)
        texts.append("".join(rng.choice(alphabet) for _ in range(k)))
        h, t = rng.randint(0, 10**6), rng.randint(0, 10**6)
        texts.append(f"[{' ' * rng.randint(0, 2)}{h}{' ' * rng.randint(0, 2)},{' ' * rng.randint(0, 2)}{t}]")
        texts.append(f"{rng.randint(1, 12):02d} {rng.randint(1, 28)}, {rng.randint(1990, 2020)}")
    return texts


def test_parsing_agrees_with_the_rules(spark):
    texts = _random_texts()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", helpful_votes(F.col("s")).alias("h"), total_votes(F.col("s")).alias("t"),
                    review_year(F.col("s")).alias("y")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row["h"], row["t"]) == _pair(row["s"]), repr(row["s"])
        assert row["y"] == _year(row["s"]), repr(row["s"])
