"""Validation rules, in order, on made-up rows; quarantine and valid tables split one pass."""

from __future__ import annotations

import tempfile

from shelfscope.plans import validation
from shelfscope.sources.schemas import PRODUCT_META, USER_REVIEWS
from tests import fixtures


def test_review_reasons_in_rule_order(spark):
    rows = [
        ("U1", "P1", None, "[1, 2]", None, 5.0, None, 1, "09 3, 2009"),          # valid
        ("", "X9", None, "[3,]", None, 7.0, None, 1, "2007-02-1x"),              # every rule fails
        ("U2", None, None, "[0, 0]", None, float("nan"), None, 1, "01 1, 2001"),  # key, rating, product
    ]
    reviews = spark.createDataFrame(rows, USER_REVIEWS)
    checked = {(r["reviewerID"], r["asin"]): r["reasons"]
               for r in validation.review_reasons(reviews, fixtures.products(spark)).collect()}
    assert checked[("U1", "P1")] == []
    assert checked[("", "X9")] == ["missing_key", "bad_rating", "bad_helpful", "bad_year", "unknown_product"]
    assert checked[("U2", None)] == ["missing_key", "bad_rating", "unknown_product"]
    valid, quarantine = validation.write_partitioned(
        validation.review_reasons(reviews, fixtures.products(spark)), tempfile.mkdtemp(prefix="val-") + "/out")
    assert valid.count() == 1 and quarantine.count() == 2
    counts = {r["reason"]: r["rows"] for r in validation.reason_counts(quarantine).collect()}
    assert counts == {"missing_key": 2, "bad_rating": 2, "bad_helpful": 1, "bad_year": 1, "unknown_product": 2}


def test_catalog_reasons(spark):
    rows = [
        ("A", "{'x': }", None, "[['a'],, ]", None, None, -1.0, "{'also_viewed': ['B',,]}", None),
        ("B", None, None, None, None, None, float("nan"), None, None),
        ("C", "{}", None, "[]", None, None, 0.0, "{}", None),
    ]
    got = {r["asin"]: r["reasons"] for r in validation.catalog_reasons(spark.createDataFrame(rows, PRODUCT_META)).collect()}
    assert got["A"] == ["salesRank_undecodable", "categories_undecodable", "related_undecodable", "bad_price"]
    assert got["B"] == ["bad_price"]
    assert got["C"] == []
