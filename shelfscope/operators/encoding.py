"""Category encoding: frequency index, one-hot vectors, principal components, mean vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_indexer(input_col: str = "category", output_col: str = "category_index") -> StringIndexer:
    """Most frequent level gets 0; ties by label; rows with a NULL level are skipped."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="skip")


def encoding_pipeline(k: int) -> Pipeline:
    """One-hot (all levels kept) then a k-component PCA, over an indexed category."""
    return Pipeline(stages=[
        OneHotEncoder(inputCol="category_index", outputCol="categoryOneHot", dropLast=False),
        PCA(k=k, inputCol="categoryOneHot", outputCol="categoryPCA"),
    ])


def fit_encoding(df: DataFrame, k: int = 15, input_col: str = "category") -> PipelineModel:
    """Fit index -> one-hot -> PCA; fails before the PCA fit when k exceeds the number of levels.

    The level count comes from the fitted indexer's labels (held on the
    driver by the model, one entry per level).
    """
    indexer = category_indexer(input_col, "category_index").fit(df)
    levels = len(indexer.labelsArray[0])
    if k > levels:
        raise ValueError(f"PCA with k={k} needs at least {k} category levels, found {levels}")
    rest = encoding_pipeline(k).fit(indexer.transform(df))
    return PipelineModel(stages=[indexer, *rest.stages])


def mean_vector(df: DataFrame, vector_col: str) -> DataFrame:
    """One row, ``mean``: the element-wise mean of a vector column (array<double>)."""
    return df.select(Summarizer.mean(F.col(vector_col)).alias("m")).select(vector_to_array("m").alias("mean"))
