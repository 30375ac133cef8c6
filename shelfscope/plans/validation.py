"""Row validation with quarantine.

Every row is checked once; the rows and their failed rule codes are written
in a single pass, partitioned by status, so the valid table and the
quarantine table come from one scan.  Counts per rule are computed from the
written quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import undecodable
from shelfscope.functions.reviews import helpful_valid, review_year
from shelfscope.operators.joins import lookup_join
from shelfscope.plans.reviewers import REVIEW_COLUMNS
from shelfscope.session import fresh_path
from shelfscope.sources.sinks import stored_table, write_summary_json
from shelfscope.sources.tables import load_table


def _reasons(*rules: tuple[F.Column, str]) -> F.Column:
    """Codes of the failed rules, in rule order (an empty list when none failed)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in rules]))


def review_reasons(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review row with ``reasons``: missing_key, bad_rating, bad_helpful, bad_year, unknown_product."""
    # Few ids are unknown as a rule.  Stored, their size is known, and Spark can spare the reviews' texts a shuffle.
    ids = reviews.select("asin").distinct().join(products.select("asin"), "asin", "left_anti")
    unknown = stored_table(ids, "unknown_products").select("asin", F.lit(True).alias("__unknown"))
    sample = reviews.select("asin").sample(withReplacement=False, fraction=0.01, seed=102)
    joined = lookup_join(reviews, unknown, "asin", "left", key_sample=sample)
    overall = F.col("overall")

    def empty(c: str) -> F.Column:
        return F.col(c).isNull() | (F.col(c) == F.lit(""))

    reasons = _reasons(
        (empty("reviewerID") | empty("asin"), "missing_key"),
        (overall.isNull() | F.isnan(overall) | (overall < 1) | (overall > 5), "bad_rating"),
        (~helpful_valid(F.col("helpful")), "bad_helpful"),
        (review_year(F.col("reviewTime")).isNull(), "bad_year"),
        (F.col("__unknown").isNotNull() | F.col("asin").isNull(), "unknown_product"),
    )
    return joined.select(*REVIEW_COLUMNS, reasons.alias("reasons"))


def catalog_reasons(products: DataFrame) -> DataFrame:
    """Every catalog row with ``reasons``: *_undecodable per literal column, bad_price (NaN or negative)."""
    price = F.col("price")
    reasons = _reasons(
        (undecodable(products, "salesRank"), "salesRank_undecodable"),
        (undecodable(products, "categories"), "categories_undecodable"),
        (undecodable(products, "related"), "related_undecodable"),
        (F.coalesce(F.isnan(price) | (price < 0), F.lit(False)), "bad_price"),
    )
    return products.withColumn("reasons", reasons)


def write_partitioned(checked: DataFrame, path: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write all rows once, partitioned by status; return (valid rows, quarantined rows with reasons)."""
    status = F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode(mode).partitionBy("status").parquet(path)
    table = checked.sparkSession.read.schema(checked.schema.add("status", "string")).parquet(path)
    valid = table.where(F.col("status") == "valid").drop("status", "reasons")
    quarantine = table.where(F.col("status") == "quarantine").drop("status")
    return valid, quarantine


def reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))


def run_validation(checked: DataFrame, output_dir: str) -> DataFrame:
    """Write valid and quarantined rows (one pass) and the counts per rule; return the quarantine."""
    _, quarantine = write_partitioned(checked, f"{output_dir}/rows")
    write_summary_json(reason_counts(quarantine), f"{output_dir}/reason_counts")
    return quarantine


def review_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = review_reasons(load_table(spark, data_dir, "user_reviews"), load_table(spark, data_dir, "product_meta"))
    return run_validation(checked, fresh_path(spark, "review_validation"))


def catalog_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = catalog_reasons(load_table(spark, data_dir, "product_meta"))
    return run_validation(checked, fresh_path(spark, "catalog_validation")).select("asin", "reasons")
