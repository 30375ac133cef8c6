"""Jobs whose answers are only bounded (sketch medians) or structured (documents, batches)."""

from __future__ import annotations

import json
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.plans import batch, catalog, reviewers
from shelfscope.sources.tables import load_table, table_path


def _rank_ok(values: np.ndarray, chosen: float, target: int, slack: int) -> bool:
    """True when some position of ``chosen`` (1-based, ties spanning) lies within slack of target."""
    ordered = np.sort(values)
    first = int(np.searchsorted(ordered, chosen, side="left")) + 1
    last = int(np.searchsorted(ordered, chosen, side="right"))
    return last >= first and first - slack <= target <= last + slack


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def _prices(data_dir: str) -> np.ndarray:
    rows = duckdb.connect().execute(
        f"SELECT price FROM read_parquet('{table_path(data_dir, 'product_meta')}') "
        "WHERE price IS NOT NULL AND NOT isnan(price)").fetchall()
    return np.array([r[0] for r in rows])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approx_median_is_observed_and_within_rank_bound(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    prices = _prices(data_dir)
    row = catalog.approx_price_median_job(spark, data_dir).first()
    n = len(prices)
    assert row["n"] == n
    assert row["median"] in set(prices)
    assert _rank_ok(prices, row["median"], math.ceil(n / 2), math.ceil(n / 10000))


def test_impute_catalog_exact_parts_and_bounded_median(spark, sf01):
    products = load_table(spark, sf01, "product_meta")
    prices = _prices(sf01)
    rows = catalog.impute_catalog(products).join(products.select("asin", "price", "title"), "asin").collect()
    mean = prices.mean()
    fills = {r["medianImputedPrice"] for r in rows if r["price"] is None or math.isnan(r["price"])}
    assert len(fills) == 1
    assert _rank_ok(prices, fills.pop(), math.ceil(len(prices) / 2), math.ceil(len(prices) / 10000))
    for r in rows:
        missing = r["price"] is None or math.isnan(r["price"])
        assert r["meanImputedPrice"] == pytest.approx(mean if missing else r["price"], rel=1e-12)
        want_title = "unknown" if r["title"] in (None, "") else r["title"]
        assert r["unknownImputedTitle"] == want_title


def test_approx_summary_matches_exact_summary_within_bounds(spark, sf01):
    profile = reviewers.reviewer_profile(load_table(spark, sf01, "user_reviews"))
    exact = {r["measure"]: r for r in reviewers.reviewer_summary(profile).collect()}
    approx = {r["measure"]: r for r in reviewers.reviewer_summary_approx(profile).collect()}
    values = {m: np.array([r[m] for r in profile.select(m).collect() if r[m] is not None], dtype=float)
              for m in reviewers.PROFILE_MEASURES}
    for m, row in approx.items():
        for key in ("count", "mean", "std", "min", "max"):
            assert row[key] == pytest.approx(exact[m][key], rel=1e-12)
        n = len(values[m])
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values[m], row[key], math.ceil(n * q), math.ceil(n / 10000))


def test_report_document_rounds_the_exact_summary(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report = json.loads(reviewers.report_json_job(spark, data_dir).first()["report"])
    summary = reviewers.reviewer_summary(reviewers.reviewer_profile(load_table(spark, data_dir, "user_reviews")))
    assert set(report) == set(reviewers.PROFILE_MEASURES)
    for row in summary.collect():
        doc = report[row["measure"]]
        assert list(doc) == ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
        for key, src in (("mean", "mean"), ("50%", "p50"), ("max", "max")):
            assert doc[key] == pytest.approx(round(row[src], 2), abs=0.0051)


def test_feature_task_batch_writes_every_task(spark, data_root):
    runs = batch.feature_task_batch_job(spark, f"{data_root}/sf0.01").collect()
    assert [r["task_name"] for r in runs] == [f"task_{i}" for i in range(1, 9)]
    for r in runs:
        assert spark.read.json(r["output_path"]).count() >= 1
    task8 = spark.read.json([r["output_path"] for r in runs if r["task_name"] == "task_8"][0])
    assert task8.where(F.col("chosen")).count() == 1
