"""Catalog and reviewer jobs on hand-written rows with known answers."""

from __future__ import annotations

import pytest

from shelfscope.plans import audit, catalog, reviewers
from tests import fixtures


def by_key(df, key="asin"):
    return {r[key]: r for r in df.collect()}


def test_flatten_takes_first_listed_entries(spark):
    flat = by_key(catalog.flatten_catalog(fixtures.products(spark)))
    assert tuple(flat["P1"])[1:] == ("Toys", "Toys", 9)
    assert tuple(flat["P4"])[1:] == ("Children's Music", "Music", 5)
    for asin in ("P2", "P3", "P5"):
        assert tuple(flat[asin])[1:] == (None, None, None)


def test_also_viewed_counts_repeats_and_skips_unknown_and_unpriced(spark):
    feats = by_key(catalog.also_viewed_features(fixtures.products(spark)))
    assert (feats["P1"]["meanPriceAlsoViewed"], feats["P1"]["countAlsoViewed"]) == (30.0, 5)
    assert (feats["P2"]["meanPriceAlsoViewed"], feats["P2"]["countAlsoViewed"]) == (None, 0)
    assert (feats["P4"]["meanPriceAlsoViewed"], feats["P4"]["countAlsoViewed"]) == (None, 1)
    for asin in ("P3", "P5"):
        assert (feats[asin]["meanPriceAlsoViewed"], feats[asin]["countAlsoViewed"]) == (None, None)


def test_impute_fills_and_counts_unknown_titles(spark):
    imputed = by_key(catalog.impute_catalog(fixtures.products(spark)))
    assert imputed["P3"]["meanImputedPrice"] == 40.0
    assert imputed["P3"]["medianImputedPrice"] in (20.0, 50.0)
    summary = catalog.impute_catalog_summary(catalog.impute_catalog(fixtures.products(spark))).first()
    assert summary["numUnknowns_unknownImputedTitle"] == 3
    assert summary["numNulls_meanImputedPrice"] == 0


def test_price_median_interpolates(spark):
    stats = catalog.price_statistics(fixtures.products(spark)).first()
    assert stats["median"] == 35.0
    assert stats["count"] == 4


def test_product_ratings_keep_nulls_for_unrated(spark):
    rated = by_key(catalog.product_ratings(fixtures.products(spark), fixtures.ratings(spark)))
    assert (rated["P1"]["meanRating"], rated["P1"]["countRating"]) == (4.0, 2)
    assert (rated["P2"]["meanRating"], rated["P2"]["countRating"]) == (4.0, 1)
    for asin in ("P3", "P4", "P5"):
        assert (rated[asin]["meanRating"], rated[asin]["countRating"]) == (None, None)


def test_reviewer_profile(spark):
    prof = by_key(reviewers.reviewer_profile(fixtures.reviews(spark)), "reviewerID")
    assert tuple(prof["U1"])[1:] == (2, 4.0, 2009, 2, 4)
    assert tuple(prof["U2"])[1:] == (2, 2.5, 2011, 1, 4)


@pytest.mark.parametrize("orphan", [True, False])
def test_dangling_flags_are_zero_on_clean_data(spark, orphan):
    products = fixtures.products(spark, with_unknown_reference=orphan)
    assert audit.dangling_reviews(fixtures.reviews(spark, orphan), products).first()["dangling"] == int(orphan)
    assert audit.dangling_related(products).first()["dangling"] == int(orphan)


def test_decode_reports_failures(spark):
    decoded = by_key(catalog.decode_catalog(fixtures.products(spark)))
    assert decoded["P5"]["failed_columns"] == ["salesRank"]
    assert decoded["P1"]["failed_columns"] == []
    assert decoded["P2"]["salesRank"] == {}
    counts = {r["column_name"]: r["failed"] for r in catalog.decode_failure_counts(
        catalog.decode_catalog(fixtures.products(spark))).collect()}
    assert counts == {"salesRank": 1, "categories": 0, "related": 0}


def test_related_edges_keep_positions_and_repeats(spark):
    edges = catalog.related_edges(fixtures.products(spark)).where("src = 'P1'").orderBy("position").collect()
    assert [e["dst"] for e in edges] == ["P2", "P2", "P3", "P4", "X9"]
    assert [e["dst_known"] for e in edges] == [True, True, True, True, False]
