"""Catalog jobs: decoding, flattening, product features, imputation and price statistics.

The catalog (``product_meta``) holds one row per product id; its
``salesRank``, ``categories`` and ``related`` columns are Python-literal
text.  Ratings (``review_ratings``) name products by id, with one very
popular product holding a large share of the rows.  Per-product rating
features aggregate the many side first, so their join to the catalog is
between tables with one row per key.  Where every listed id must meet its
product's price or category (the product-graph features), popular listed
products are salted by :func:`shelfscope.operators.joins.lookup_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.literals import LITERAL_COLUMNS, decoded, first_entry, root_category, undecodable
from shelfscope.functions.missing import valid_number
from shelfscope.functions.stats import feature_stats
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.quantiles import exact_quantiles
from shelfscope.operators.sampling import sample_rows
from shelfscope.session import fresh_path
from shelfscope.sources.sinks import read_summary_json, stored_table, write_single_text, write_summary_json
from shelfscope.sources.tables import load_table

# Share of catalog rows sampled to find popular listed products before a lookup.
HOT_KEY_SAMPLE = 0.01
SAMPLE_SEED = 102
PRICE_QUANTILE_PROBS = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)


def _valid_price() -> F.Column:
    return valid_number(F.col("price"))


def priced_products(products: DataFrame, key: str = "asin") -> DataFrame:
    """(key, price) for products whose price is neither NULL nor NaN."""
    return products.where(_valid_price()).select(F.col("asin").alias(key), "price")


# ---------------------------------------------------------------- overview


def product_overview(products: DataFrame) -> DataFrame:
    """count_total (rows) and mean_price over valid prices."""
    return products.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg(F.when(_valid_price(), F.col("price"))).alias("mean_price"),
    )


# ---------------------------------------------------------------- ratings


def rating_aggregates(ratings: DataFrame) -> DataFrame:
    """Per product id: number of non-null ratings, their sum and mean (partially aggregated)."""
    overall = F.col("overall").cast("double")
    return ratings.groupBy("asin").agg(
        F.count(overall).alias("countRating"),
        F.sum(overall).alias("sumRating"),
        F.avg(overall).alias("meanRating"),
    )


def product_ratings(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalog product: meanRating and countRating; NULL for products never rated."""
    agg = rating_aggregates(ratings).select("asin", "meanRating", "countRating")
    return products.select("asin").join(agg, "asin", "left")


def product_ratings_summary(rated: DataFrame) -> DataFrame:
    return rated.agg(
        F.count(F.lit(1)).alias("count_total"),
        *feature_stats("meanRating"),
        *feature_stats("countRating"),
    )


# ---------------------------------------------------------------- decoding


def decode_catalog(products: DataFrame) -> DataFrame:
    """Typed salesRank, categories and related per product, plus the columns that failed."""
    sr = decoded(products, "salesRank")
    cats = decoded(products, "categories")
    rel = decoded(products, "related")
    failed = F.array_compact(
        F.array(*[F.when(undecodable(products, c), F.lit(c)) for c in LITERAL_COLUMNS])
    )
    return products.select(
        "asin",
        sr.alias("salesRank"),
        cats.alias("categories"),
        rel.alias("related"),
        failed.alias("failed_columns"),
    )


def decode_failure_counts(typed: DataFrame) -> DataFrame:
    """Per literal column: how many non-null texts failed to decode."""
    cols = ("salesRank", "categories", "related")
    counts = typed.agg(
        *[F.count_if(F.array_contains("failed_columns", c)).alias(c) for c in cols]
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failed")) for c in cols]))
    )


def flatten_catalog(products: DataFrame) -> DataFrame:
    """Per product: root category, and the first listed sales category with its rank."""
    first = first_entry(decoded(products, "salesRank"))
    return products.select(
        "asin",
        root_category(decoded(products, "categories")).alias("category"),
        first["key"].alias("bestSalesCategory"),
        first["value"].alias("bestSalesRank"),
    )


def flatten_catalog_summary(flat: DataFrame) -> DataFrame:
    return flat.agg(
        F.count("asin").alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


# ---------------------------------------------------------------- product graph


def relation_lists(products: DataFrame) -> DataFrame:
    """(asin, relation, ids): one row per relation present in the decoded related map."""
    return products.select(
        "asin", F.explode(decoded(products, "related")).alias("relation", "ids")
    )


def edge_list(products: DataFrame) -> DataFrame:
    """(src, relation, position, dst): one row per listed id, repeats kept."""
    return relation_lists(products).select(
        F.col("asin").alias("src"), "relation", F.posexplode("ids").alias("position", "dst")
    )


def _sampled(products: DataFrame) -> DataFrame:
    """A repeatable sample of catalog rows, used only to find popular listed products."""
    return products.sample(withReplacement=False, fraction=HOT_KEY_SAMPLE, seed=SAMPLE_SEED)


def related_edges(products: DataFrame) -> DataFrame:
    """The edge list with dst_known, whether dst is a catalog product."""
    known = products.select(F.col("asin").alias("dst"), F.lit(True).alias("dst_known"))
    joined = lookup_join(edge_list(products), known, "dst", "left",
                         key_sample=edge_list(_sampled(products)))
    return joined.select(
        "src", "relation", "position", "dst", F.coalesce("dst_known", F.lit(False)).alias("dst_known")
    )


def product_in_degree(products: DataFrame) -> DataFrame:
    """Per (dst, relation): edges pointing at dst, distinct sources, and whether dst is known.

    The edges are aggregated before the join, so the join is between tables
    with one row per id however popular the id is.
    """
    degree = edge_list(products).groupBy("dst", "relation").agg(
        F.count(F.lit(1)).alias("references"),
        F.count_distinct("src").alias("sources"),
    )
    known = products.select(F.col("asin").alias("dst"), F.lit(True).alias("known"))
    return degree.join(known, "dst", "left").select(
        "dst", "relation", "references", "sources", F.coalesce("known", F.lit(False)).alias("known")
    )


def _neighbour_prices(edges: DataFrame, products: DataFrame, sample_edges: DataFrame) -> DataFrame:
    """Edges whose dst is a product with a valid price, with that price."""
    return lookup_join(edges, priced_products(products, "dst"), "dst", "inner", key_sample=sample_edges)


def _also_viewed_edges(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("asin").alias("src"),
        F.explode(F.try_element_at(decoded(products, "related"), F.lit("also_viewed"))).alias("dst"),
    )


def also_viewed_features(products: DataFrame) -> DataFrame:
    """Per product: countAlsoViewed (raw list length) and meanPriceAlsoViewed (priced entries)."""
    lists = products.select(
        "asin", F.try_element_at(decoded(products, "related"), F.lit("also_viewed")).alias("ids")
    )
    edges = lists.select(F.col("asin").alias("src"), F.explode("ids").alias("dst"))
    means = (
        _neighbour_prices(edges, products, _also_viewed_edges(_sampled(products)))
        .groupBy("src")
        .agg(F.avg("price").alias("meanPriceAlsoViewed"))
        .withColumnRenamed("src", "asin")
    )
    counts = lists.select("asin", F.array_size("ids").cast("bigint").alias("countAlsoViewed"))
    return counts.join(means, "asin", "left").select("asin", "meanPriceAlsoViewed", "countAlsoViewed")


def also_viewed_summary(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("count_total"),
        *feature_stats("meanPriceAlsoViewed"),
        *feature_stats("countAlsoViewed"),
    )


def related_price_by_relation(products: DataFrame) -> DataFrame:
    """Per (asin, relation): list length, entries with a priced product, and their mean price."""
    lists = relation_lists(products)
    lengths = lists.select("asin", "relation", F.array_size("ids").cast("bigint").alias("list_length"))
    edges = lists.select(F.col("asin").alias("src"), "relation", F.explode("ids").alias("dst"))
    priced = (
        _neighbour_prices(edges, products, edge_list(_sampled(products)))
        .groupBy("src", "relation")
        .agg(F.count(F.lit(1)).alias("priced_entries"), F.avg("price").alias("mean_price"))
        .withColumnRenamed("src", "asin")
    )
    return lengths.join(priced, ["asin", "relation"], "left").select(
        "asin",
        "relation",
        "list_length",
        F.coalesce("priced_entries", F.lit(0)).cast("bigint").alias("priced_entries"),
        "mean_price",
    )


def category_also_viewed_mix(products: DataFrame) -> DataFrame:
    """Per root category of the listing product (NULL included): also-viewed entries, entries naming
    a catalog product, entries whose product shares the root category, and that share among known ones.

    The listing product's category is read from its own row.  Entries are counted per category and
    listed product before the lookup, so a popular product is a few rows there.
    """
    edges = products.select(
        root_category(decoded(products, "categories")).alias("src_category"),
        F.explode(F.try_element_at(decoded(products, "related"), F.lit("also_viewed"))).alias("dst"),
    ).groupBy("src_category", "dst").agg(F.count(F.lit(1)).alias("n"))
    dst_cats = flatten_catalog(products).select(
        F.col("asin").alias("dst"), F.col("category").alias("dst_category"), F.lit(True).alias("known"))
    with_dst = edges.join(dst_cats, "dst", "left")
    same = F.col("known").isNotNull() & F.col("src_category").isNotNull() & (
        F.col("dst_category") == F.col("src_category"))
    return with_dst.groupBy("src_category").agg(
        F.sum("n").alias("entries"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known_entries"),
        F.sum(F.when(same, F.col("n")).otherwise(0)).alias("same_category"),
    ).select(
        F.col("src_category").alias("category"), "entries", "known_entries", "same_category",
        F.try_divide(F.col("same_category").cast("double"), F.col("known_entries")).alias("same_share"),
    )


# ---------------------------------------------------------------- imputation


def observed_median(products: DataFrame) -> F.Column:
    """The median price as a scalar: always a price that occurs, the lower of two middle ones."""
    return exact_quantiles(products, "price", [0.5], interpolate=False).select("value").scalar()


def impute_catalog(products: DataFrame) -> DataFrame:
    """Fill missing prices with the mean and with an observed median, and empty titles with 'unknown'.

    The two fill values are scalar subqueries: each runs once and its single value reaches every task, and the plan stays lazy.
    """
    mean, median = products.agg(F.avg(F.when(_valid_price(), F.col("price")))).scalar(), observed_median(products)
    valid = _valid_price()
    return products.select(
        "asin",
        F.when(valid, F.col("price")).otherwise(mean).alias("meanImputedPrice"),
        F.when(valid, F.col("price")).otherwise(median).alias("medianImputedPrice"),
        F.coalesce(F.nullif(F.col("title"), F.lit("")), F.lit("unknown")).alias("unknownImputedTitle"),
    )


def impute_catalog_summary(imputed: DataFrame) -> DataFrame:
    return imputed.agg(
        F.count(F.lit(1)).alias("count_total"),
        *feature_stats("meanImputedPrice"),
        *feature_stats("medianImputedPrice"),
        F.count_if(F.col("unknownImputedTitle") == F.lit("unknown")).alias("numUnknowns_unknownImputedTitle"),
    )


# ---------------------------------------------------------------- grouped summaries


def category_rating_summary(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per root category (NULL included): products, rated products, ratings and the ratings-weighted mean."""
    cats = flatten_catalog(products).select("asin", "category")
    agg = rating_aggregates(ratings).select("asin", "countRating", "sumRating")
    return (
        cats.join(agg, "asin", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("countRating").alias("rated_products"),
            F.sum("countRating").alias("ratings"),
            F.try_divide(F.sum("sumRating"), F.sum("countRating")).alias("mean_rating"),
        )
    )


def brand_summary(products: DataFrame) -> DataFrame:
    """Per brand exactly as stored: products, priced products, mean/min/max price."""
    price = F.when(_valid_price(), F.col("price"))
    return (
        products.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count(price).alias("priced_products"),
            F.avg(price).alias("mean_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )


def top_reviewed_products(ratings: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The k most-rated product ids (ties by id), with mean rating and catalog title.

    ``orderBy().limit()`` keeps a top-k per partition and merges them, and the
    title lookup broadcasts only those k rows.
    """
    counts = ratings.groupBy("asin").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.col("overall").cast("double")).alias("mean_rating"),
    )
    order = [F.desc("ratings"), F.asc("asin")]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    # An outer join can't broadcast the side it keeps, so the k ids first pick their titles from the catalog.
    titles = products.select("asin", "title").join(F.broadcast(top.select("asin")), "asin")
    return ranked.join(F.broadcast(titles), "asin", "left").select(
        "rank", "asin", "ratings", "mean_rating", "title"
    )


def sales_rank_by_category(products: DataFrame) -> DataFrame:
    flat = flatten_catalog(products).where(F.col("bestSalesCategory").isNotNull())
    return flat.groupBy("bestSalesCategory").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("bestSalesRank").alias("min_rank"),
        F.max("bestSalesRank").alias("max_rank"),
        F.avg("bestSalesRank").alias("mean_rank"),
    )


# ---------------------------------------------------------------- price statistics


def price_statistics(products: DataFrame) -> DataFrame:
    """count, mean, sample std, exact interpolated median, min and max of valid prices."""
    price = F.when(_valid_price(), F.col("price"))
    base = products.agg(
        F.count(price).alias("count"),
        F.avg(price).alias("mean"),
        F.stddev_samp(price).alias("std"),
        F.min(price).alias("min"),
        F.max(price).alias("max"),
    )
    median = exact_quantiles(products, "price", [0.5]).select("value").scalar()
    return base.select("count", "mean", "std", median.alias("median"), "min", "max")


def price_quantiles(products: DataFrame, probs=PRICE_QUANTILE_PROBS) -> DataFrame:
    """Exact interpolated price quantiles, one row per probability (NULL value without prices)."""
    spark = products.sparkSession
    wanted = spark.createDataFrame([(float(p),) for p in probs], "p double")
    found = exact_quantiles(products, "price", probs).select("p", "value")
    return wanted.join(found, "p", "left").select("p", "value")


def approx_price_median(products: DataFrame) -> DataFrame:
    """Number of valid prices and their observed median."""
    counted = products.agg(F.count(F.when(_valid_price(), F.col("price"))).alias("n"))
    return counted.select("n", observed_median(products).alias("median"))


def category_price_stats(products: DataFrame) -> DataFrame:
    """Per root category: products, priced products, mean, exact median, min and max price.

    Category and price come from the same catalog row, so no join is needed.
    """
    rows = products.select(
        root_category(decoded(products, "categories")).alias("category"), "price"
    ).where(F.col("category").isNotNull())
    price = F.when(_valid_price(), F.col("price"))
    base = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(price).alias("priced_products"),
        F.avg(price).alias("mean_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    medians = exact_quantiles(rows, "price", [0.5], ["category"]).select(
        "category", F.col("value").alias("median_price")
    )
    return base.join(medians, "category", "left").select(
        "category", "products", "priced_products", "mean_price", "median_price", "min_price", "max_price"
    )


# ---------------------------------------------------------------- sampling and lookups


def product_sample(products: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """Rows whose id hash u lies below ``fraction``; the same for any partitioning."""
    return sample_rows(products, fraction, seed, key=F.col("asin"), hash_col="u")


def sampled_price_quantile(products: DataFrame, p: float = 0.5, fraction: float = 0.1,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Exact interpolated price quantile over the hash-chosen sample."""
    sample = product_sample(products, fraction, seed)
    base = sample.agg(F.count(F.when(_valid_price(), F.col("price"))).alias("n"))
    q = exact_quantiles(sample, "price", [p]).select("value").scalar()
    return base.select("n", q.alias("median"))


def product_lookup(products: DataFrame, asin: str | Column) -> DataFrame:
    """Catalog rows whose id equals ``asin`` exactly (a pushed-down Parquet filter)."""
    return products.where(F.col("asin") == (F.lit(asin) if isinstance(asin, str) else asin))


def product_preview(products: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the smallest ids, in id order."""
    return products.orderBy("asin").limit(n)


# ---------------------------------------------------------------- jobs


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_meta")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "review_ratings")


def product_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_overview(_products(spark, data_dir))


def product_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ratings(_products(spark, data_dir), _ratings(spark, data_dir))


def product_ratings_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary, also written as a single-part JSON result with NULL fields written out."""
    summary = product_ratings_summary(product_ratings_job(spark, data_dir))
    path = fresh_path(spark, "product_ratings_summary")
    write_summary_json(summary, path)
    return read_summary_json(spark, path, summary.schema)


def decode_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded columns per product; the failure count per column is written alongside."""
    typed = stored_table(decode_catalog(_products(spark, data_dir)), "decoded_catalog")
    write_summary_json(decode_failure_counts(typed), fresh_path(spark, "decode_failures"))
    return typed


def flatten_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_catalog(_products(spark, data_dir))


def flatten_catalog_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_catalog_summary(flatten_catalog_job(spark, data_dir))


def related_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_edges(_products(spark, data_dir))


def product_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_in_degree(_products(spark, data_dir))


def also_viewed_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_viewed_features(_products(spark, data_dir))


def also_viewed_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_viewed_summary(also_viewed_features_job(spark, data_dir))


def related_price_by_relation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_price_by_relation(_products(spark, data_dir))


def impute_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_catalog(_products(spark, data_dir))


def impute_catalog_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_catalog_summary(impute_catalog_job(spark, data_dir))


def category_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rating_summary(_products(spark, data_dir), _ratings(spark, data_dir))


def brand_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_summary(_products(spark, data_dir))


def top_reviewed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviewed_products(_ratings(spark, data_dir), _products(spark, data_dir))


def sales_rank_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rank_by_category(_products(spark, data_dir))


def price_report(stats: DataFrame) -> DataFrame:
    """One row, ``report``: {mean, std, median, min, max} rounded half to even to two places."""
    doc = F.struct(*[F.bround(F.col(k), 2).alias(k) for k in ("mean", "std", "median", "min", "max")])
    return stats.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("report"))


def price_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded statistics; the rounded report is written as one text file."""
    stats = stored_table(price_statistics(_products(spark, data_dir)), "price_statistics")
    write_single_text(price_report(stats), fresh_path(spark, "price_report"))
    return stats


def price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quantiles(_products(spark, data_dir))


def approx_price_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_median(_products(spark, data_dir))


def category_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_stats(_products(spark, data_dir))


def product_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sample(_products(spark, data_dir))


def sampled_price_quantile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_price_quantile(_products(spark, data_dir))


def product_lookup_job(spark: SparkSession, data_dir: str, asin: str | None = None) -> DataFrame:
    """The catalog row of one product id; without an id, that of the smallest one."""
    products = _products(spark, data_dir)
    return product_lookup(products, products.agg(F.min("asin")).scalar() if asin is None else asin)


def product_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_preview(_products(spark, data_dir))


def category_also_viewed_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_also_viewed_mix(_products(spark, data_dir))


def brand_variants(products: DataFrame) -> DataFrame:
    """Per stored brand: its form in lower case without trailing blanks, its products, and how many spellings share that form."""
    stored = products.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("products"))
    folded = stored.withColumn("folded_brand", F.rtrim(F.lower("brand")))
    spellings = folded.groupBy("folded_brand").agg(F.count(F.lit(1)).alias("spellings"))
    return folded.join(spellings, "folded_brand").select("folded_brand", "brand", "products", "spellings")


def brand_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_variants(_products(spark, data_dir))
