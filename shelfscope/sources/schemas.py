"""Declared schemas of the input tables and of the decoded catalog columns."""

from __future__ import annotations

from pyspark.sql import types as T

USER_REVIEWS = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

REVIEW_ARRIVALS = T.StructType(
    [
        T.StructField("arrivalID", T.LongType()),
        T.StructField("unixArrivalTime", T.LongType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

REVIEW_RATINGS = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.FloatType()),
    ]
)

PRODUCT_META = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("salesRank", T.StringType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("related", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

PRODUCT_PROCESSED = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

ML_FEATURES = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("overall", T.DoubleType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_reviews": USER_REVIEWS,
    "review_arrivals": REVIEW_ARRIVALS,
    "review_ratings": REVIEW_RATINGS,
    "product_meta": PRODUCT_META,
    "product_processed": PRODUCT_PROCESSED,
    "ml_features_train": ML_FEATURES,
    "ml_features_test": ML_FEATURES,
    "embeddings": EMBEDDINGS,
}

# Decoded shapes of the catalog's literal-text columns.
SALES_RANK_TYPE = T.MapType(T.StringType(), T.IntegerType())
CATEGORIES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
RELATED_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
