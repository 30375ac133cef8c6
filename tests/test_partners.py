"""The best partners of items that share groups, against plain Python; all rows are made up for the test."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shelfscope.operators.pairs import block_partners, partners


@pytest.mark.parametrize("block", [5, 40, 10_000])
@pytest.mark.parametrize("least, most", [(1, 3), (2, 3), (3, 50)])
def test_best_partners(spark, block, least, most):
    draw = random.Random(block)
    rows = [("busy", f"p{n}") for n in range(60)] + [(f"g{n}", "hot") for n in range(50)]
    rows += [(f"g{draw.randrange(50)}", f"p{int(60 * draw.random() ** 2)}") for _ in range(400)] + [(None, "p1"), ("g1", None)]
    groups, counts = defaultdict(set), defaultdict(Counter)
    for group, item in rows:
        if group and item:
            groups[group].add(item)
    for items in groups.values():
        for item in items:
            counts[item].update(items - {item})
    expected = set()
    for item, found in counts.items():
        best = sorted((-n, partner) for partner, n in found.items() if n >= least)[:most]
        expected |= {(item, rank, partner, -n) for rank, (n, partner) in enumerate(best, 1)}
    found = partners(spark.createDataFrame(rows * 2, "g string, i string"), "g", "i", least, most, block)
    assert sorted(tuple(r) for r in found.select("item", "rank", "partner", "shared").collect()) == sorted(expected)


def test_a_block_passes_on_only_the_best_partners():
    items = list(range(1000))
    found = block_partners(pa.table({"own": [[5, 7]] * 3, "items": [items] * 3}), 2, 4)
    assert found.to_pydict() == {"i": [5] * 4 + [7] * 4, "partner": [0, 1, 2, 3] * 2, "shared": [3] * 8}
