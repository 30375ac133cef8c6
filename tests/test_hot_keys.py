"""Jobs on products and reviewers that hold a large part of all rows, against plain Python; all rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfscope.operators.importance import importance
from shelfscope.operators.pairs import shared_groups
from shelfscope.operators.running import totals_before
from shelfscope.plans import graph


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_running_totals_of_a_hot_key_with_ties(spark, span):
    draw = random.Random(span)
    rows = [(draw.choice(["hot"] * 6 + ["a", "b", None]), draw.choice([draw.randrange(-30, 30), None]), draw.choice([1.0, 2.5, 5.0, None])) for _ in range(400)]
    found = totals_before(spark.createDataFrame(rows, "k string, t long, v double"), "k", "t", "v", span).collect()
    known = {(k, t) for k, t, _ in rows if t is not None}
    expected = {(k, t): [v for k2, t2, v in rows if k2 == k and t2 is not None and t2 < t and v is not None] for k, t in known if k is not None}
    assert {(r.k, r.t): (r.number, r.total) for r in found if r.k is not None} == {key: (len(v), sum(v)) for key, v in expected.items()}


@pytest.mark.parametrize("block", [1, 5, 256])
def test_pairs_of_a_group_that_holds_most_rows(spark, block):
    draw = random.Random(block)
    rows = [("hot", f"p{i}") for i in range(60)] + [(draw.choice(["a", "b", "c", None]), draw.choice([f"p{draw.randrange(40)}", None])) for _ in range(150)]
    groups = defaultdict(set)
    for group, item in rows:
        if group and item:
            groups[group].add(item)
    counts = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    found = shared_groups(spark.createDataFrame(rows * 2, "g string, i string"), "g", "i", 2, block)
    assert {(r.a, r.b): r.shared for r in found.collect()} == {pair: n for pair, n in counts.items() if n >= 2}


def solved(links):
    """The linear system, solved directly."""
    size = len(links)
    spread = np.zeros((size, size))
    for i, targets in enumerate(links):
        spread[targets, i] = 1 / len(targets) if targets else 0
        if not targets:
            spread[:, i] = 1 / size
    return np.linalg.solve(np.eye(size) - 0.85 * spread, np.full(size, 0.15 / size))


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_importance_equals_a_direct_solution(spark, shape):
    draw = random.Random(1)
    links = {
        "random": [draw.sample([j for j in range(80) if j != i], draw.choice([0, 1, 5])) for i in range(80)],
        "chain": [[i + 1] if i < 39 else [] for i in range(40)],
        "star": [[0] if i else [1] for i in range(300)],
        "none": [[]] * 5,
    }[shape]
    table = spark.createDataFrame([(str(i), [str(j) for j in targets] or None) for i, targets in enumerate(links)], "node string, links array<string>")
    found = {int(r.node): r.importance for r in importance(table).collect()}
    assert np.allclose([found[i] for i in range(len(links))], solved(links), rtol=5e-4)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_links_ignore_repeats_self_links_and_unknown_products(spark):
    rows = [("A", "{'also_viewed': ['B', 'B', 'A'], 'also_bought': ['B', 'X', 'C']}"), ("B", "{'also_viewed': []}"), ("C", None), ("D", "broken")]
    links = graph.product_links(spark.createDataFrame(rows, "asin string, related string")).collect()
    assert {r.node: sorted(r.links or []) for r in links} == {"A": ["B", "C"], "B": [], "C": [], "D": []}
