"""Sets with most words in common against a comparison of all pairs; the words are made up for the test."""

import random
from itertools import combinations

import pytest

from shelfscope.operators.overlap import meeting_sets


def similar(a, b, percent):
    return 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("percent, sizes, most", [(70, range(1, 13), 1), (70, range(15, 90), None), (40, range(2, 30), 30), (100, range(1, 5), 1)])
def test_all_similar_sets_meet_and_few_others(spark, percent, sizes, most):
    draw = random.Random(percent)
    words = [f"w{n}" for n in range(30 if max(sizes) < 30 else 120)]
    sets = {frozenset(draw.sample(words, draw.choice(sizes))) for _ in range(300)}
    for given in list(sets):
        changed = set(given)
        for _ in range(draw.randrange(1, 2 + len(given) // 6)):
            changed ^= {draw.choice(words)}
        sets.add(frozenset(changed or given))
    sets = [sorted(s, key=words.index) for s in sorted(sets, key=sorted)]
    found = [tuple(r) for r in meeting_sets(spark.createDataFrame(list(enumerate(sets)), "id long, words array<string>"), percent).collect()]
    expected = {(a, b) for a, b in combinations(range(len(sets)), 2) if similar(set(sets[a]), set(sets[b]), percent)}
    assert len(found) == len(set(found)) and expected <= set(found)
    # Every word is common here: one shared word would bring nearly all sets together.  Large sets may still meet by a few.
    assert most is None or len(found) <= most * len(expected) + 10
