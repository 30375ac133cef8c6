"""Data audit of the review dump and the catalog.

Seven answers: percent missing in each review column (q1) and catalog column
(q2), the rating/price correlation over reviews (q3), price statistics (q4),
products per root category (q5), whether any review names an unknown product
(q6) and whether any related-product id is unknown (q7).  All answers are
computed as DataFrames and gathered into one long table; the JSON results
document is rendered from that table by Spark, so nothing table-sized passes
through the Python driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.literals import UNDECODED, decoded, is_typed, related_ids, root_category, undecoded_text
from shelfscope.functions.missing import is_missing, valid_number
from shelfscope.plans.catalog import price_statistics, priced_products
from shelfscope.session import fresh_path
from shelfscope.sources.csv import infer_csv_schema, read_csv_typed, read_csv_with_overrides
from shelfscope.sources.sinks import write_single_text
from shelfscope.sources.tables import load_table

# Catalog columns that must stay text when a CSV catalog is read with inferred types.
CATALOG_TEXT_COLUMNS = ("asin", "categories")


def missingness(df: DataFrame) -> DataFrame:
    """(column_name, missing_pct) for every column, in table order: NULL, NaN or empty text is missing.

    In an imported catalog, a text that didn't decode isn't missing.
    """
    fields = [f for f in df.schema.fields if f.name != UNDECODED]

    def missing(f: T.StructField) -> F.Column:
        lost = undecoded_text(f.name) if UNDECODED in df.columns and is_typed(df, f.name) else F.lit(None)
        return is_missing(f.name, f.dataType) & F.coalesce(lost == "", F.lit(True))

    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.try_divide(F.lit(100.0) * F.col(f"__m{i}"), F.col("__rows")).alias("missing_pct"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def rating_price_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Pearson correlation of (rating, product price) over reviews, one point per review row.

    Reviews are first reduced to (product, rating, weight) -- a partial
    aggregation that shrinks the hot product to a handful of rows -- and only
    then joined to prices.  The weighted correlation is computed in two
    passes over that small table (means, then centred sums), which is as
    stable as a per-row computation.
    """
    pre = (
        reviews.where(valid_number(F.col("overall")))
        .groupBy("asin", "overall")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    pts = pre.join(priced_products(products), "asin").select(
        F.col("overall").alias("x"), F.col("price").alias("y"), "w"
    )
    first = pts.agg(F.struct(
        F.sum("w").alias("n"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mx"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("my"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
    )).scalar()
    dx = F.col("x") - first["mx"]
    dy = F.col("y") - first["my"]
    second = pts.agg(
        F.first(first["n"]).alias("n"),
        F.first(first["x_min"]).alias("x_min"), F.first(first["x_max"]).alias("x_max"),
        F.first(first["y_min"]).alias("y_min"), F.first(first["y_max"]).alias("y_max"),
        F.sum(F.col("w") * dx * dy).alias("sxy"),
        F.sum(F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("w") * dy * dy).alias("syy"),
    )
    defined = (F.col("n") >= 2) & (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    return second.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs"),
        F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("correlation"),
    )


def category_counts(products: DataFrame) -> DataFrame:
    """Products per root category, largest first (ties by name); products without a root left out."""
    root = root_category(decoded(products, "categories"))
    return (
        products.select(root.alias("root_category"))
        .where(F.col("root_category").isNotNull())
        .groupBy("root_category")
        .agg(F.count(F.lit(1)).alias("products"))
        .orderBy(F.desc("products"), F.asc("root_category"))
    )


def _catalog_ids(products: DataFrame, name: str) -> DataFrame:
    return products.select(F.col("asin").alias(name))


def dangling_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """dangling (0/1) and dangling_rows: review rows naming no catalog product.

    Rows are counted per product id before the anti-join, so the join sees
    one row per id.
    """
    per_id = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    rows = per_id.join(_catalog_ids(products, "asin"), "asin", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dangling_rows")
    )
    return rows.select((F.col("dangling_rows") > 0).cast("int").alias("dangling"), "dangling_rows")


def orphan_review_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review product ids absent from the catalog, with their review rows and distinct reviewers."""
    per_id = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("reviewerID").alias("reviewers")
    )
    return per_id.join(_catalog_ids(products, "asin"), "asin", "left_anti")


def _references(products: DataFrame) -> DataFrame:
    return products.select("asin", F.explode(related_ids(products)).alias("id"))


def dangling_related(products: DataFrame) -> DataFrame:
    """dangling (0/1) and unknown_ids: distinct referenced ids that are not catalog products."""
    ids = _references(products).select("id").distinct()
    unknown = ids.join(_catalog_ids(products, "id"), "id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_ids")
    )
    return unknown.select((F.col("unknown_ids") > 0).cast("int").alias("dangling"), "unknown_ids")


def unknown_related_ids(products: DataFrame) -> DataFrame:
    """Referenced ids that are not catalog products, with references and referencing products."""
    per_id = _references(products).groupBy("id").agg(
        F.count(F.lit(1)).alias("references"), F.count_distinct("asin").alias("referencing_products")
    )
    return per_id.join(_catalog_ids(products, "id"), "id", "left_anti")


# ---------------------------------------------------------------- the whole audit


def audit_answers(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """All seven answers as (question, item, value, ordinal); ordinal keeps each answer's item order."""

    def part(q: str, df: DataFrame, item: str, value: str, order: F.Column) -> DataFrame:
        return df.select(
            F.lit(q).alias("question"),
            F.col(item).cast("string").alias("item"),
            F.col(value).cast("double").alias("value"),
            order.cast("int").alias("ordinal"),
        )

    q1 = missingness(reviews).withColumn(
        "ordinal", F.array_position(F.array(*[F.lit(c) for c in reviews.columns]), F.col("column_name"))
    )
    q2 = missingness(products).withColumn(
        "ordinal", F.array_position(F.array(*[F.lit(c) for c in products.columns if c != UNDECODED]), F.col("column_name"))
    )
    stats = price_statistics(products).select(
        F.inline(F.array(*[
            F.struct(F.lit(k).alias("item"), F.col(k).alias("value"), F.lit(i).alias("ordinal"))
            for i, k in enumerate(("mean", "std", "median", "min", "max"))
        ]))
    )
    cats = category_counts(products).select(
        "root_category", "products",
        F.lit(0).alias("ordinal"),
    )
    corr = rating_price_correlation(reviews, products).select(F.lit("correlation").alias("item"), "correlation")
    dr = dangling_reviews(reviews, products).select(F.lit("dangling").alias("item"), "dangling")
    dl = dangling_related(products).select(F.lit("dangling").alias("item"), "dangling")
    return (
        part("q1", q1, "column_name", "missing_pct", F.col("ordinal"))
        .unionByName(part("q2", q2, "column_name", "missing_pct", F.col("ordinal")))
        .unionByName(part("q3", corr, "item", "correlation", F.lit(0)))
        .unionByName(part("q4", stats, "item", "value", F.col("ordinal")))
        .unionByName(part("q5", cats, "root_category", "products", F.col("ordinal")))
        .unionByName(part("q6", dr, "item", "dangling", F.lit(0)))
        .unionByName(part("q7", dl, "item", "dangling", F.lit(0)))
    )


def audit_document(answers: DataFrame, runtime_sec: float) -> DataFrame:
    """One row, ``document``: the JSON results keyed q1..q7, values rounded half to even to two places.

    q1, q2 and q4 keep their item order, q5 lists categories by descending
    count (ties by name); q3, q6 and q7 are single numbers.
    """
    rounded = F.bround(F.col("value"), 2)

    def as_map(q: str, sort_key: F.Column) -> F.Column:
        entries = F.collect_list(F.when(F.col("question") == q, F.struct(
            sort_key.alias("k1"), F.col("item").alias("k2"), rounded.alias("v"))))
        ordered = F.array_sort(entries)
        return F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["k2"], e["v"])))

    def scalar(q: str) -> F.Column:
        return F.max(F.when(F.col("question") == q, rounded))

    doc = answers.agg(
        F.struct(
            as_map("q1", F.col("ordinal").cast("double")).alias("q1"),
            as_map("q2", F.col("ordinal").cast("double")).alias("q2"),
            scalar("q3").alias("q3"),
            as_map("q4", F.col("ordinal").cast("double")).alias("q4"),
            as_map("q5", -F.col("value")).alias("q5"),
            scalar("q6").cast("int").alias("q6"),
            scalar("q7").cast("int").alias("q7"),
            F.lit(round(runtime_sec, 3)).alias("runtime_sec"),
        ).alias("doc")
    )
    return doc.select(F.to_json("doc", {"ignoreNullFields": "false"}).alias("document"))


def run_data_audit(spark: SparkSession, reviews: DataFrame, products: DataFrame, output_dir: str) -> DataFrame:
    """Compute every answer, write them as a table, then write the JSON document with the wall-clock time.

    Returns the long-form answers (question, item, value), read back from the
    written table.
    """
    started = time.monotonic()
    answers_path = f"{output_dir}/answers"
    audit_answers(reviews, products).write.parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    runtime = time.monotonic() - started
    write_single_text(audit_document(answers, runtime), f"{output_dir}/document")
    return answers.select("question", "item", "value")


def read_audit_inputs_csv(spark: SparkSession, reviews_path: str, products_path: str,
                          sampling_ratio: float = 1.0, null_tokens: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """CSV inputs of the audit: reviews with inferred types, the catalog with ids and categories pinned to text.

    ``null_tokens`` (e.g. ``COMMON_NULL_TOKENS``) are read as missing, as the
    tool that wrote the dump meant them.
    """
    reviews = read_csv_typed(spark, reviews_path, infer_csv_schema(spark, reviews_path, sampling_ratio),
                             null_tokens=null_tokens)
    products = read_csv_with_overrides(spark, products_path, CATALOG_TEXT_COLUMNS, sampling_ratio,
                                       null_tokens=null_tokens)
    return reviews, products


# ---------------------------------------------------------------- jobs


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_reviews")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_meta")


def review_missingness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness(_reviews(spark, data_dir))


def product_missingness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness(_products(spark, data_dir))


def rating_price_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_price_correlation(_reviews(spark, data_dir), _products(spark, data_dir))


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(_products(spark, data_dir))


def dangling_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_reviews(_reviews(spark, data_dir), _products(spark, data_dir))


def dangling_related_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_related(_products(spark, data_dir))


def orphan_review_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_review_products(_reviews(spark, data_dir), _products(spark, data_dir))


def unknown_related_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_related_ids(_products(spark, data_dir))


def data_audit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_data_audit(spark, _reviews(spark, data_dir), _products(spark, data_dir),
                          fresh_path(spark, "data_audit"))
