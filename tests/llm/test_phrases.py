"""Collocations against counts of all phrases in plain Python; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfscope.llm import phrases


def expected(rows, top, min_count):
    counts, best = defaultdict(Counter), defaultdict(list)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in often.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longest[part] = max(longest[part], a)
        for p, a in often.items():
            if 100 * longest[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                best[lang].append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in count.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best[lang])[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("block_bytes, range_size", [(300, 50), (8_000_000, 4_000_000)])
def test_collocations_equal_brute_force(spark, block_bytes, range_size):
    draw = random.Random(5)
    words = ["The", "the", "of", "new", "york", "city", "hall", "Über", "漢字", "a\x00b", "x y", "rare%d"]
    rows = [(None, None), ("de", ""), ("fr", " ,.\t"), ("und", "the of")]
    for lang in ("en", "de", None):
        for _ in range(40):
            text = "".join(draw.choice(words).replace("%d", str(draw.random())) + draw.choice([" "] * 8 + ["\t", "  ", ", ", ".", "\r\n"]) for _ in range(60))
            rows.append((lang, text + draw.choice(["", "New York city hall"] * 2)))
    rows += [("en", "same words " * 700)] * 2
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, a int")
    found = phrases.collocations(docs, top=60, min_count=12, block_bytes=block_bytes, range_size=range_size)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 60, 12))


def test_filters_keep_every_phrase():
    draw = np.random.default_rng(1)
    for word, part, quotient in ((5, 2, 3), (17, 6, 8), (31, 0, 8)):
        layout = phrases.Layout(word, part, quotient)
        given = [draw.integers(0, 1 << 2 * word, 500, np.uint64, endpoint=False) for _ in range(2)]
        assert all((a == b).all() for a, b in zip(given, layout.permute(*layout.permute(*given))))
        left, right, counts = phrases.totals(*given, draw.integers(1, 600, 500))
        parts = left >> np.uint64(2 * word - part) if part else np.zeros(len(left), np.uint64)
        for p in np.unique(parts):
            here = parts == p
            back = phrases.load(phrases.store(left[here], right[here], counts[here], layout), int(p), layout)
            assert all((a == b).all() for a, b in zip(back, (left[here], right[here], counts[here])))


@pytest.mark.parametrize("rows", [[], [("en", "too few words")]])
def test_nothing_to_report(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).collect() == []
