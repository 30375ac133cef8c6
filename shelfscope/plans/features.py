"""Feature and model jobs: title embeddings, category encodings, rating trees, and the task batch.

Inputs are ``product_processed`` (cleaned title and root category per
product), the model example tables ``ml_features_train`` /
``ml_features_test`` (ten numbers and a rating per example) and the fixed
``embeddings`` vectors.  Model fitting, fetching the few query-word vectors
and counting vectors to size the neighbour blocks are the eager steps;
everything else returns lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.encoding import category_indexer, fit_encoding, mean_vector
from shelfscope.operators.models import fit_depths, rmse, select_depth, tree, with_vectors
from shelfscope.operators.neighbors import cosine_top_k
from shelfscope.operators.sampling import random_split_label
from shelfscope.operators.text import (
    fit_word2vec,
    nearest_words,
    title_vectors,
    tokenize_titles,
    vocabulary,
    word_vectors,
)
from shelfscope.plans.importing import typed_catalog
from shelfscope.session import fresh_path, scratch_root
from shelfscope.sources.sinks import stored_table, write_summary_json
from shelfscope.sources.tables import load_table

QUERY_WORDS = ("piano", "rice", "laptop")
PCA_K = 15
DEPTHS = (5, 7, 9, 12)
SPLIT_SEED = 42
FEATURE_TABLES = ("review_ratings", "product_meta", "product_processed", "ml_features_train", "ml_features_test")


# ---------------------------------------------------------------- inputs


def load_feature_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five inputs of the feature job with declared schemas; the catalog is decoded once and stored for all tasks."""
    tables = {name: load_table(spark, data_dir, name) for name in FEATURE_TABLES}
    tables["product_meta"] = stored_table(typed_catalog(tables["product_meta"]), "typed_catalog")
    return tables


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per table, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- titles


def title_embeddings(processed: DataFrame, query_words: Sequence[str] = QUERY_WORDS, k: int = 10):
    """Fit embeddings on titles; returns (model or None, synonyms, count_total, size_vocabulary) DataFrames."""
    tokens = tokenize_titles(processed)
    model = fit_word2vec(tokens)
    size = vocabulary(tokens).agg(F.count(F.lit(1))).scalar()
    counts = processed.agg(F.count(F.lit(1)).alias("count_total")).select(
        "count_total", size.alias("size_vocabulary"))
    if model is None:
        empty = processed.sparkSession.createDataFrame(
            [], "query_word string, rank int, synonym string, similarity double")
        return None, empty, counts
    return model, nearest_words(word_vectors(model), query_words, k), counts


def synonym_record(synonyms: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: count_total, size_vocabulary and the ranked synonyms of every query word."""
    lists = synonyms.groupBy("query_word").agg(
        F.array_sort(F.collect_list(F.struct("rank", "synonym", "similarity"))).alias("synonyms")
    ).agg(F.map_from_entries(F.collect_list(F.struct("query_word", "synonyms"))).alias("synonyms"))
    return counts.select("*", lists.scalar().alias("synonyms"))


# ---------------------------------------------------------------- categories


def category_onehot_mean(processed: DataFrame) -> DataFrame:
    """Per level: its index, products, and its element of the mean one-hot vector (products / indexed rows)."""
    indexer = category_indexer().fit(processed)
    counts = processed.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("products"))
    totals = processed.agg(F.struct(
        F.count(F.lit(1)).alias("count_total"), F.count("category").alias("indexed"))).scalar()
    return indexer.transform(counts).select(
        "category",
        F.col("category_index").cast("int").alias("category_index"),
        "products",
        (F.col("products") / totals["indexed"]).alias("mean_onehot"),
        totals["count_total"].alias("count_total"),
    )


def category_encoding(processed: DataFrame, k: int = PCA_K) -> tuple[DataFrame, DataFrame]:
    """(one row: count_total, mean one-hot vector, mean PCA projection; rows of the PCA mean by component)."""
    model = fit_encoding(processed, k)
    encoded = model.transform(processed)
    means = encoded.select(
        Summarizer.mean(F.col("categoryOneHot")).alias("onehot"),
        Summarizer.mean(F.col("categoryPCA")).alias("pca"),
    ).select(vector_to_array("onehot").alias("meanVector_categoryOneHot"),
             vector_to_array("pca").alias("meanVector_categoryPCA"))
    mean_vectors = means.select(F.struct("*")).scalar()
    summary = processed.agg(F.count(F.lit(1)).alias("count_total")).select(
        "count_total",
        mean_vectors["meanVector_categoryOneHot"].alias("meanVector_categoryOneHot"),
        mean_vectors["meanVector_categoryPCA"].alias("meanVector_categoryPCA"),
    )
    by_component = means.select(F.posexplode("meanVector_categoryPCA").alias("component", "mean"))
    return summary, by_component


# ---------------------------------------------------------------- model examples


def feature_means(examples: DataFrame) -> DataFrame:
    """(position, mean) of the feature vectors, all rows counted."""
    return mean_vector(with_vectors(examples), "features_vec").select(
        F.posexplode("mean").alias("position", "mean"))


def feature_split(examples: DataFrame, holdout: float = 0.25, seed: int = SPLIT_SEED) -> DataFrame:
    """Every row once, labelled 'train' (75%) or 'validation' (25%)."""
    return random_split_label(examples, holdout, seed).select("features", "overall", "split")


def rating_model(train: DataFrame, test: DataFrame, depth: int = 5) -> DataFrame:
    """One row, test_rmse, of a regression tree fitted on all training rows."""
    model = tree(depth).fit(with_vectors(train))
    return rmse(model.transform(with_vectors(test))).select(F.col("rmse").alias("test_rmse"))


def rating_model_selection(train: DataFrame, test: DataFrame, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Fit each depth on 75% of train, pick by validation RMSE, report the pick's test RMSE.

    The labelled split is checkpointed to the shared checkpoint folder before
    the fits, so every fit and the validation see the same rows even if an
    executor is lost and a partition has to be recomputed.
    """
    scratch_root(train.sparkSession)
    labelled = with_vectors(feature_split(train)).checkpoint(eager=True)
    fit_part = labelled.where(F.col("split") == "train")
    valid_part = labelled.where(F.col("split") == "validation")
    models = fit_depths(fit_part, list(depths))
    return select_depth(models, valid_part, with_vectors(test))


# ---------------------------------------------------------------- jobs


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_processed")


def title_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_titles(_processed(spark, data_dir))


def title_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(tokenize_titles(_processed(spark, data_dir)))


def title_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synonyms of the query words; the model and a record with the counts are written alongside."""
    model, synonyms, counts = title_embeddings(_processed(spark, data_dir))
    if model is not None:
        model.write().save(fresh_path(spark, "title_word2vec"))
    write_summary_json(synonym_record(synonyms, counts), fresh_path(spark, "title_embeddings"))
    return synonyms


def title_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = _processed(spark, data_dir)
    tokens = tokenize_titles(processed)
    model = fit_word2vec(tokens)
    if model is None:
        return tokens.where(F.col("titleArray").isNotNull()).select(
            "asin", F.array_repeat(F.lit(0.0), 16).alias("titleVector"))
    return title_vectors(model, tokens)


def category_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    processed = _processed(spark, data_dir)
    model = category_indexer().fit(processed)
    return model.transform(processed).select("asin", "category", "category_index")


def category_onehot_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_onehot_mean(_processed(spark, data_dir))


def category_pca_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_encoding(_processed(spark, data_dir))[1]


def category_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_encoding(_processed(spark, data_dir))[0]


def feature_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_means(load_table(spark, data_dir, "ml_features_train"))


def feature_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_split(load_table(spark, data_dir, "ml_features_train"))


def rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_model(load_table(spark, data_dir, "ml_features_train"),
                        load_table(spark, data_dir, "ml_features_test"))


def rating_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_model_selection(load_table(spark, data_dir, "ml_features_train"),
                                  load_table(spark, data_dir, "ml_features_test"))


def embedding_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cosine_top_k(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k=10)


def catalog_table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_counts(load_feature_inputs(spark, data_dir))
