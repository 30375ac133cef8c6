"""Small hand-written tables with the edge cases the jobs must handle (all values made up)."""

from __future__ import annotations

from shelfscope.sources.schemas import PRODUCT_META, REVIEW_RATINGS, USER_REVIEWS


def products(spark, with_unknown_reference: bool = True):
    viewed = "['P2', 'P2', 'P3', 'P4', 'X9']" if with_unknown_reference else "['P2', 'P2', 'P3', 'P4']"
    rows = [
        ("P1", "{'Toys': 9, 'Books': 1}", None, "[['Toys', 'Kites'], ['Gifts']]", "Red Kite", None, 10.0,
         "{'also_viewed': " + viewed + "}", None),
        ("P2", "{}", None, "[[]]", "", None, 20.0, "{'also_viewed': []}", None),
        ("P3", None, None, "[['']]", None, None, None, "{'also_bought': ['P1']}", None),
        ("P4", "{'Music': 5}", None, '[["Children\'s Music"]]', "unknown", None, 50.0,
         "{'also_viewed': ['P3']}", None),
        ("P5", "junk", None, "[]", "Blue Kite", None, 80.0, None, None),
    ]
    return spark.createDataFrame(rows, PRODUCT_META)


def reviews(spark, with_orphan: bool = True):
    rows = [
        ("U1", "P1", None, "[2, 3]", None, 5.0, None, 1252000000, "09 3, 2009"),
        ("U1", "P1", None, "[0, 1]", None, 3.0, None, 1326000000, "01 15, 2012"),
        ("U2", "P2", None, "[0, 0]", None, 4.0, None, 1385000000, "12 1, 2013"),
        ("U2", "X9" if with_orphan else "P2", None, "[1, 4]", None, 1.0, None, 1305000000, "05 20, 2011"),
    ]
    return spark.createDataFrame(rows, USER_REVIEWS)


def ratings(spark):
    rows = [("U1", "P1", 5.0), ("U1", "P1", 3.0), ("U2", "P2", 4.0), ("U2", "X9", 1.0)]
    return spark.createDataFrame(rows, REVIEW_RATINGS)
