"""Regression trees for the rating label, their RMSE, and depth selection."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 102
MAX_BINS = 32


def with_vectors(df: DataFrame, array_col: str = "features", vector_col: str = "features_vec") -> DataFrame:
    """Turn a number-list column into an ML vector column."""
    return df.withColumn(vector_col, array_to_vector(F.col(array_col)))


def tree(depth: int, label: str = "overall", features: str = "features_vec") -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=depth, maxBins=MAX_BINS, impurity="variance", seed=SEED,
                                 labelCol=label, featuresCol=features)


def rmse(predictions: DataFrame, label: str = "overall", prediction: str = "prediction") -> DataFrame:
    """One row, ``rmse``: sqrt(mean((label - prediction)^2)), lazy."""
    err = F.col(label) - F.col(prediction)
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def fit_depths(train: DataFrame, depths: Sequence[int], parallelism: int = 4) -> dict[int, DecisionTreeRegressionModel]:
    """Fit one tree per depth over the same training rows.

    ``fitMultiple`` hands out fits through a thread-safe iterator; up to
    ``parallelism`` threads pull from it, so the fits' Spark jobs run side by
    side as a cross-validator's would.
    """
    base = tree(depths[0])
    fits = base.fitMultiple(train, [{base.maxDepth: d} for d in depths])

    def pull(_: int) -> tuple[int, DecisionTreeRegressionModel]:
        return next(fits)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(depths)))) as pool:
        fitted = list(pool.map(pull, range(len(depths))))
    return {depths[index]: model for index, model in fitted}


def select_depth(models: dict[int, DecisionTreeRegressionModel], valid: DataFrame, test: DataFrame) -> DataFrame:
    """(depth, valid_rmse, chosen, test_rmse): lowest validation RMSE wins, ties to the shallower depth.

    The winner is not refit; its test RMSE is reported on its row only.
    """
    rows = None
    for depth, model in sorted(models.items()):
        v = rmse(model.transform(valid)).scalar()
        t = rmse(model.transform(test)).scalar()
        row = valid.sparkSession.range(1).select(
            F.lit(depth).alias("depth"), v.alias("valid_rmse"), t.alias("test_all"))
        rows = row if rows is None else rows.unionByName(row)
    best = F.row_number().over(Window.orderBy(F.asc_nulls_last("valid_rmse"), F.asc("depth"))) == 1
    return rows.withColumn("chosen", best).select(
        "depth", "valid_rmse", "chosen", F.when(F.col("chosen"), F.col("test_all")).alias("test_rmse")
    )
