"""Physical plans: native expressions only, one shuffle for the profile, pruning and pushdown."""

from __future__ import annotations

import re

import pytest

from shelfscope.plans import audit, catalog, reviewers
from shelfscope.sources.tables import load_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [
    reviewers.reviewer_profile_job, reviewers.reviewer_summary_job, audit.review_missingness_job,
    audit.product_missingness_job, audit.rating_price_correlation_job, catalog.price_statistics_job,
    audit.category_counts_job, audit.dangling_reviews_job, audit.dangling_related_job,
    catalog.product_overview_job, catalog.product_ratings_job, catalog.flatten_catalog_job,
    catalog.also_viewed_features_job, catalog.impute_catalog_job,
])
def test_no_python_in_the_plan(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_profile_shuffles_once_and_prunes_columns(spark, data_dir):
    df = reviewers.reviewer_profile(load_table(spark, data_dir, "user_reviews"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(reviewerID", text)) == 1
    assert text.count("Exchange") == 1
    assert "reviewText" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    df = catalog.product_lookup(load_table(spark, data_dir, "product_meta"), "0000000036")
    text = plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(asin,0000000036\)", text)


def test_salted_lookup_spreads_a_hot_key_over_tasks(spark):
    from pyspark.sql import functions as F

    from shelfscope.operators.joins import hot_keys, lookup_join

    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # A third of the rows name one key; the rest spread over 5000 keys.
        key = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")))
        fact = spark.range(30000).select(key.alias("key"), F.col("id"))
        dim = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                       F.col("id").alias("label")).unionByName(
            spark.createDataFrame([("hot", -1)], "key string, label long"))
        assert [r["key"] for r in hot_keys(fact, "key").collect()] == ["hot"]
        joined = lookup_join(fact, dim, "key", "inner", salts=16)
        tagged = joined.select("key", F.spark_partition_id().alias("pid"))
        spread = tagged.where(F.col("key") == "hot").select("pid").distinct().count()
        assert joined.count() == 30000
        assert spread > 1
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
