"""File round trips keep values, NULLs and ids."""

from __future__ import annotations

import json
import math
import tempfile

import pytest

from shelfscope.plans import audit, catalog
from shelfscope.sources.csv import read_csv_typed, read_csv_with_overrides, write_csv
from shelfscope.sources.schemas import PRODUCT_META, USER_REVIEWS
from shelfscope.sources.sinks import read_summary_json, write_summary_json
from tests import fixtures


def _norm(row):
    return tuple(None if (isinstance(v, str) and v == "") or (isinstance(v, float) and math.isnan(v)) else v
                 for v in row)


def test_review_csv_round_trip_with_awkward_texts(spark):
    # Made-up review rows with quotes, commas, line breaks, edge blanks and non-ASCII letters.
    rows = [
        ("A1", "0000000042", 'O"Brien, "Jr"', "[2, 3]", "line one\nline two\r\nthree", 5.0, "  edge  ", 1, "09 3, 2009"),
        ("A2", "Z9X", None, "[3,]", "", float("nan"), "é ü ß 漢字", 2, "2007-02-19"),
        ("A3", "Z9Y", "x", None, None, None, '"quoted"', None, None),
    ]
    df = spark.createDataFrame(rows, USER_REVIEWS)
    path = tempfile.mkdtemp(prefix="csv-") + "/reviews"
    write_csv(df, path)
    back = read_csv_typed(spark, path, USER_REVIEWS)
    assert sorted(map(_norm, back.collect()), key=str) == sorted(map(_norm, df.collect()), key=str)


def test_catalog_csv_keeps_leading_zeros(spark):
    rows = [("0000000042", None, None, "[['A']]", "t", None, 1.5, None, None),
            ("0000000007", "{}", None, "[]", None, None, None, None, "B")]
    df = spark.createDataFrame(rows, PRODUCT_META)
    path = tempfile.mkdtemp(prefix="csv-") + "/catalog"
    write_csv(df, path)
    back = read_csv_with_overrides(spark, path, ["asin", "categories"])
    assert dict(back.dtypes)["asin"] == "string"
    assert dict(back.dtypes)["price"] == "double"
    assert sorted(r["asin"] for r in back.collect()) == ["0000000007", "0000000042"]


def test_json_sink_refuses_existing_output_unless_asked(spark):
    from pyspark.errors import AnalysisException

    summary = spark.createDataFrame([(1,)], "x int")
    path = tempfile.mkdtemp(prefix="json-") + "/task"
    write_summary_json(summary, path)
    with pytest.raises(AnalysisException):
        write_summary_json(summary, path)


def test_json_sink_overwrites_and_keeps_nulls(spark):
    summary = catalog.product_ratings_summary(catalog.product_ratings(fixtures.products(spark),
                                                                       fixtures.ratings(spark)))
    path = tempfile.mkdtemp(prefix="json-") + "/task_1"
    write_summary_json(summary.limit(0), path)
    write_summary_json(summary, path, mode="overwrite")
    back = read_summary_json(spark, path, summary.schema)
    assert back.collect() == summary.collect()
    text = "".join(r["value"] for r in spark.read.text(path).collect())
    assert len(json.loads(text)) == len(summary.columns)


def test_audit_document_rounds_half_even_and_orders_categories(spark):
    answers = spark.createDataFrame(
        [("q1", "a", 0.125, 1), ("q1", "b", 2.675, 2), ("q3", "correlation", None, 0),
         ("q5", "Zed", 3.0, 0), ("q5", "Alpha", 3.0, 0), ("q5", "Big", 9.0, 0),
         ("q6", "dangling", 1.0, 0), ("q7", "dangling", 0.0, 0)],
        "question string, item string, value double, ordinal int")
    doc = json.loads(audit.audit_document(answers, 1.5).first()["document"])
    assert doc["q1"] == {"a": 0.12, "b": 2.68}
    assert doc["q3"] is None
    assert list(doc["q5"]) == ["Big", "Alpha", "Zed"]
    assert (doc["q6"], doc["q7"], doc["runtime_sec"]) == (1, 0, 1.5)


def test_profile_from_csv_equals_profile_from_parquet(spark, data_root):
    from shelfscope.plans import reviewers
    from shelfscope.sources.tables import load_table

    reviews = load_table(spark, f"{data_root}/odd", "user_reviews")
    folder = tempfile.mkdtemp(prefix="profile-")
    write_csv(reviews, f"{folder}/reviews_csv")
    got = reviewers.run_reviewer_profile_csv(spark, f"{folder}/reviews_csv", f"{folder}/profile")
    want = reviewers.reviewer_profile(reviews)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_audit_reads_csv_dumps_with_null_tokens(spark, data_root):
    from shelfscope.plans.audit import audit_answers, read_audit_inputs_csv
    from shelfscope.sources.csv import COMMON_NULL_TOKENS
    from shelfscope.sources.tables import load_table

    data_dir = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="audit-csv-")
    reviews = load_table(spark, data_dir, "user_reviews")
    products = load_table(spark, data_dir, "product_meta")
    write_csv(reviews, f"{folder}/reviews")
    write_csv(products, f"{folder}/products")
    r, p = read_audit_inputs_csv(spark, f"{folder}/reviews", f"{folder}/products")
    assert dict(p.dtypes)["asin"] == "string"
    from_csv = {(x["question"], x["item"]): x["value"] for x in audit_answers(r, p).collect()}
    direct = {(x["question"], x["item"]): x["value"] for x in audit_answers(reviews, products).collect()}
    assert from_csv.keys() == direct.keys()
    for key, value in direct.items():
        assert from_csv[key] == pytest.approx(value, rel=1e-9, nan_ok=True) or (value is None and from_csv[key] is None)
    # Made-up dump where a title was written as the text NA.
    dump = spark.createDataFrame([("0001", "NA"), ("0002", "Kite")], "asin string, title string")
    write_csv(dump, f"{folder}/tokens")
    back = read_csv_typed(spark, f"{folder}/tokens", dump.schema, null_tokens=COMMON_NULL_TOKENS)
    assert sorted(r["title"] or "" for r in back.collect()) == ["", "Kite"]
