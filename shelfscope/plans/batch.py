"""The feature job as one batch: tasks one to eight in turn, each result written, then a run summary.

1. per-product rating summary   5. title embeddings and synonyms
2. flattened catalog summary    6. category encoding means
3. also-viewed summary          7. depth-5 tree test RMSE
4. imputed catalog summary      8. tree depth selection

Each task's result is written as one JSON-lines file in its own folder,
replacing an earlier result of the same task.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans import catalog, features
from shelfscope.session import fresh_path
from shelfscope.sources.sinks import write_summary_json


def run_feature_tasks(spark: SparkSession, data_dir: str, output_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Run the eight tasks; ``mode='overwrite'`` replaces the results of an earlier run in ``output_dir``."""
    inputs = features.load_feature_inputs(spark, data_dir)
    products = inputs["product_meta"]
    processed = inputs["product_processed"]

    def task5() -> DataFrame:
        _, synonyms, counts = features.title_embeddings(processed)
        return features.synonym_record(synonyms, counts)

    tasks = [
        ("task_1", lambda: catalog.product_ratings_summary(
            catalog.product_ratings(products, inputs["review_ratings"]))),
        ("task_2", lambda: catalog.flatten_catalog_summary(catalog.flatten_catalog(products))),
        ("task_3", lambda: catalog.also_viewed_summary(catalog.also_viewed_features(products))),
        ("task_4", lambda: catalog.impute_catalog_summary(catalog.impute_catalog(products))),
        ("task_5", task5),
        ("task_6", lambda: features.category_encoding(processed)[0]),
        ("task_7", lambda: features.rating_model(inputs["ml_features_train"], inputs["ml_features_test"])),
        ("task_8", lambda: features.rating_model_selection(inputs["ml_features_train"], inputs["ml_features_test"])),
    ]
    summary = []
    for name, build in tasks:
        started = time.monotonic()
        path = f"{output_dir}/{name}"
        write_summary_json(build(), path, mode)
        summary.append((name, path, round(time.monotonic() - started, 3)))
    runs = spark.createDataFrame(summary, "task_name string, output_path string, time_sec double")
    runs.coalesce(1).write.mode(mode).json(f"{output_dir}/run_summary")
    return spark.read.schema(runs.schema).json(f"{output_dir}/run_summary").withColumn(
        "written", F.lit(True))


def feature_task_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_feature_tasks(spark, data_dir, fresh_path(spark, "feature_tasks"))
