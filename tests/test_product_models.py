"""Rating examples, product pages and adjusted ratings against DuckDB, plain Python and a direct solution."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shelfscope.functions.reviews import helpful_votes
from shelfscope.operators import leanings
from shelfscope.operators.leanings import item_quality
from shelfscope.plans import catalog, history, pages
from shelfscope.sources.sinks import stored_table
from shelfscope.sources.tables import load_table
from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows

PRODUCT_COLUMNS = ("price", "category", "bestSalesRank", "countAlsoViewed")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_examples_know_only_what_came_before(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = history.rating_examples_job(spark, folder)
    assert_same_rows(found.drop(*PRODUCT_COLUMNS).collect(), duckdb_rows(folder, (SQL_DIR / "examples_earlier_ratings.sql").read_text())[1])
    products = load_table(spark, folder, "product_meta")
    flat = {r.asin: (r.category, r.bestSalesRank) for r in catalog.flatten_catalog(products).collect()}
    price = {r.asin: r.meanImputedPrice for r in catalog.impute_catalog(products).collect()}
    viewed = {r.asin: r.countAlsoViewed for r in catalog.also_viewed_features(products).collect()}
    for row in found.select("asin", *PRODUCT_COLUMNS).distinct().collect():
        assert tuple(row)[1:] == ((price[row.asin], *flat[row.asin], viewed[row.asin]) if row.asin in flat else (None,) * 4)


def first(value):
    """Orders NULL before everything else."""
    return (value is not None, value if value is not None else 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pages_show_the_most_helpful_reviews_and_products_also_bought(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    reviews, products = load_table(spark, folder, "user_reviews"), load_table(spark, folder, "product_meta")
    by_product = defaultdict(list)
    for r in reviews.distinct().withColumn("votes", helpful_votes(reviews["helpful"])).collect():
        by_product[r.asin].append((r.reviewerID, r.unixReviewTime, r.overall, r.votes or 0, r.summary, r.reviewText))
    typed = {r.asin: r.related or {} for r in catalog.decode_catalog(products).collect()}
    shown = {r.asin: (r.asin, r.title, None if r.price != r.price else r.price) for r in products.collect()}
    found = pages.product_pages_job(spark, folder).collect()
    assert len(found) == len(shown)
    for page in found:
        own = by_product.get(page.asin, [])
        ratings = [r[2] for r in own if r[2] is not None and r[2] == r[2]]
        assert page.reviews == len(own)
        assert page.mean_rating == (pytest.approx(sum(ratings) / len(ratings)) if ratings else None)
        best = sorted(own, key=lambda r: (-r[3], -r[1], first(r[0]), first(r[2]), first(r[4]), first(r[5])))[:3]
        assert [tuple(r) for r in page.top_reviews] == best
        bought = dict.fromkeys(typed[page.asin].get("also_bought") or [])
        assert [tuple(r) for r in page.also_bought] == [shown[i] for i in bought if i in shown]


def solved(rows, pull=5):
    """Qualities from the normal equations."""
    raters, items = (sorted({r[k] for r in rows}) for k in (0, 1))
    mean = sum(r[2] for r in rows) / len(rows)
    design = np.zeros((len(rows), len(raters) + len(items)))
    for i, (u, p, _) in enumerate(rows):
        design[i, raters.index(u)] = design[i, len(raters) + items.index(p)] = 1
    values = np.linalg.solve(design.T @ design + pull * np.eye(design.shape[1]), design.T @ np.array([r[2] - mean for r in rows]))
    return dict(zip(items, mean + values[len(raters):]))


def test_adjusted_ratings_equal_a_direct_solution(spark):
    draw = random.Random(6)
    rows = [(draw.choice(["busy"] * 9 + list("abcdefgh")), draw.choice(["hot"] * 9 + list("XYZUVW")), float(draw.randrange(1, 6))) for _ in range(900)]
    found = item_quality(spark.createDataFrame(rows, "u string, p string, r double"), "u", "p", "r").collect()
    expected = solved(rows)
    assert {r.item for r in found} == set(expected)
    for r in found:
        own = [x for _, p, x in rows if p == r.item]
        assert (r.ratings, r.mean_rating) == (len(own), pytest.approx(sum(own) / len(own)))
        assert r.adjusted_rating == pytest.approx(expected[r.item], abs=1e-3)


@pytest.mark.parametrize("rows", [[], [("a", "X", 4.0), ("a", "Y", 4.0), ("b", "X", 4.0)]])
def test_equal_ratings_stay_as_they_are(spark, rows):
    found = item_quality(spark.createDataFrame(rows, "u string, p string, r double"), "u", "p", "r").collect()
    assert all(r.adjusted_rating == 4.0 for r in found) and len(found) == len({p for _, p, _ in rows})


def test_turns_do_not_grow_with_the_busiest_rater_and_item(spark, monkeypatch):
    written = []
    monkeypatch.setattr(leanings, "stored_table", lambda table, kind: written.append(kind) or stored_table(table, kind))
    draw = random.Random(3)
    rows = [("busy", f"p{n}", float(draw.randrange(1, 6))) for n in range(3000)] + [(f"u{n}", "hot", float(draw.randrange(1, 6))) for n in range(3000)]
    rows += [(f"u{draw.randrange(3000)}", f"p{draw.randrange(3000)}", float(draw.randrange(1, 6))) for _ in range(6000)]
    assert item_quality(spark.createDataFrame(rows, "u string, p string, r double"), "u", "p", "r").count() == 3001
    assert written.count("quality") <= 4
