"""Column expressions: literal decoding, review parsing, hashing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.hashing import unit_hash
from shelfscope.functions.literals import (
    decode_categories,
    decode_related,
    decode_sales_rank,
    first_entry,
    referenced_ids,
    root_category,
)
from shelfscope.functions.reviews import helpful_votes, review_year, title_tokens, total_votes


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("{'Toys': 9, 'Books': 1}", {"Toys": 9, "Books": 1}),
    ("{}", {}),
    ('{"Kids\' Books": 2683}', {"Kids' Books": 2683}),
    ("{'Lighting': }", None),
    ("{'a': 1} trailing", None),
    ("{'a': 1}{", None),
    ("junk", None),
    (None, None),
])
def test_sales_rank_decoding(spark, text, expected):
    assert one(spark, decode_sales_rank, text) == expected


def test_first_entry_is_text_order_not_lowest_rank(spark):
    entry = one(spark, lambda c: first_entry(decode_sales_rank(c)), "{'Toys': 9, 'Books': 1}")
    assert (entry["key"], entry["value"]) == ("Toys", 9)


@pytest.mark.parametrize("text, root", [
    ("[['Toys', 'Kites'], ['Gifts']]", "Toys"),
    ('[["Kids\' Books", \'Outdoor\']]', "Kids' Books"),
    ("[['Café &amp; Bar']]", "Café &amp; Bar"),
    ("[]", None), ("[[]]", None), ("[['']]", None), ("not a list", None), ("[['a'], ]", "a"), ("[ ,]", None), ("[[u]]", None), ("[[u'a',],]", "a"), ("[['a',,]]", None),
    (r"[[u'Caf\xe9', 'x']]", "Café"), ("[['a\tb, ]']]", "a\tb, ]"), ("[['a\nb']]", None), (None, None),
])
def test_root_category(spark, text, root):
    assert one(spark, lambda c: root_category(decode_categories(c)), text) == root


def test_related_keeps_order_and_repeats(spark):
    got = one(spark, decode_related, "{'also_viewed': ['P2', 'P2', 'P3'], 'also_bought': []}")
    assert got == {"also_viewed": ["P2", "P2", "P3"], "also_bought": []}
    assert one(spark, decode_related, "{'also_viewed': ['P2',],}") == {"also_viewed": ["P2"]}


def test_long_lists_decode(spark):
    ids = ", ".join(f"'Z{i:09d}'" for i in range(20000))
    got = one(spark, decode_related, "{'also_viewed': [" + ids + "]}")
    assert len(got["also_viewed"]) == 20000


def test_referenced_ids(spark):
    got = one(spark, referenced_ids, "{'also_viewed': ['0001', 'Z9AB'], 'bought_together': ['Q1']}")
    assert got == ["0001", "Z9AB", "Q1"]


@pytest.mark.parametrize("text, pair", [
    ("[2, 3]", (2, 3)), ("[ 2 ,3 ]", (2, 3)), ("[3,]", (None, None)), ("[]", (None, None)),
    ("", (None, None)), ("[one, 2]", (None, None)), ("[2 3]", (None, None)), (None, (None, None)),
    ("[2, 3]\n", (None, None)), ("[-1, 3]", (None, None)),
])
def test_helpful_pair(spark, text, pair):
    assert (one(spark, helpful_votes, text), one(spark, total_votes, text)) == pair


@pytest.mark.parametrize("text, year", [
    ("09 3, 2009", 2009), ("2007-02-19", None), ("x", None), ("", None), (None, None), ("12 1, 2013\n", None),
])
def test_review_year(spark, text, year):
    assert one(spark, review_year, text) == year


def test_title_tokens_keep_empty_tokens(spark):
    assert one(spark, title_tokens, " Red  Kite ") == ["", "red", "", "kite", ""]
    assert one(spark, title_tokens, "") == [""]
    assert one(spark, title_tokens, "a\tb") == ["a\tb"]
    assert one(spark, title_tokens, None) is None


def test_unit_hash_matches_md5_rule(spark):
    import hashlib

    u = one(spark, lambda c: unit_hash(c, 102), "0000000036")
    expected = int(hashlib.md5(b"102:0000000036").hexdigest()[:8], 16) / 4294967296
    assert u == expected


def test_decoded_maps_keep_text_order_inside_spark(spark):
    text = "{'also_viewed': ['A'], 'buy_after_viewing': ['B'], 'also_bought': []}"
    keys = one(spark, lambda c: F.map_keys(decode_related(c)), text)
    assert keys == ["also_viewed", "buy_after_viewing", "also_bought"]
    ranks = one(spark, lambda c: F.map_keys(decode_sales_rank(c)), "{'Toys': 9, 'Books': 1, 'Art': 5}")
    assert ranks == ["Toys", "Books", "Art"]
