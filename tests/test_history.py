"""Summaries of periods against exact counts, and bursts of a product with most of all reviews; made-up rows."""

import random
from collections import defaultdict
from math import ceil

import pytest

from shelfscope.plans import history
from shelfscope.sources.tables import load_table
from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_summaries_are_within_their_bounds(spark, data_root, scale):
    reviews = load_table(spark, f"{data_root}/{scale}", "user_reviews").select("unixReviewTime", "reviewerID", "asin", "reviewText")
    days = defaultdict(list)
    for row in reviews.toArrow().to_pylist():
        days[row["unixReviewTime"] // 86400].append(row)
    found = {(r.period_end.toordinal() - 719163): r for r in history.review_period_summary_job(spark, f"{data_root}/{scale}").collect()}
    assert set(found) == set(days)
    for day, got in found.items():
        rows = [row for d in range(day - 29, day + 1) for row in days.get(d, ())]
        assert got.reviews == len(rows)
        for name, key in (("reviewers", "reviewerID"), ("products", "asin")):
            exact = len({row[key] for row in rows})
            assert abs(got[name] - exact) <= 0.05 * exact
        lengths = sorted(len(row["reviewText"]) for row in rows if row["reviewText"] is not None)
        if not lengths:
            assert got.median_length is None
            continue
        first, last = lengths.index(got.median_length) + 1, len(lengths) - lengths[::-1].index(got.median_length)
        off = ceil(len(lengths) / 50)
        assert first - off <= ceil(len(lengths) / 2) <= last + off


def test_bursts_of_a_hot_product(spark, tmp_path):
    draw = random.Random(2)
    rows, now = [], 0
    for _ in range(1500):
        now += draw.choice([0, 60, 3600, 40_000, 86_400, 90_000, 900_000, 3_000_000])
        rows.append((draw.choice(["hot"] * 8 + ["a", "b"]), now, f"r{draw.randrange(9)}", draw.choice([1.0, 4.0, 5.0, None, float("nan")])))
    table = spark.createDataFrame(rows, "asin string, unixReviewTime long, reviewerID string, overall double")
    table.toPandas().to_parquet(tmp_path / "user_reviews.parquet")
    found = history.review_bursts(table).collect()
    assert len(found) > 20
    assert_same_rows(found, duckdb_rows(str(tmp_path), (SQL_DIR / "review_bursts.sql").read_text())[1])
