"""Model-based jobs: checked by held-out accuracy, split bounds and structural rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.models import rmse, select_depth, tree, with_vectors
from shelfscope.plans import features
from shelfscope.sources.tables import load_table


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_tree_beats_the_training_mean(spark, sf01):
    train = load_table(spark, sf01, "ml_features_train")
    test = load_table(spark, sf01, "ml_features_test")
    model_rmse = features.rating_model(train, test).first()["test_rmse"]
    mean = train.agg(F.avg("overall")).first()[0]
    constant_rmse = test.agg(F.sqrt(F.avg((F.col("overall") - F.lit(mean)) ** 2))).first()[0]
    assert model_rmse < constant_rmse


def test_depth_selection_picks_the_lowest_and_ties_go_shallow(spark, sf01):
    train = load_table(spark, sf01, "ml_features_train")
    test = load_table(spark, sf01, "ml_features_test")
    rows = features.rating_model_selection(train, test).collect()
    assert [r["depth"] for r in sorted(rows, key=lambda r: r["depth"])] == [5, 7, 9, 12]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["test_rmse"] is not None
    assert chosen[0]["valid_rmse"] == min(r["valid_rmse"] for r in rows)
    assert all(r["test_rmse"] is None for r in rows if not r["chosen"])
    one = tree(3).fit(with_vectors(train))
    tied = select_depth({12: one, 5: one, 9: one}, with_vectors(test), with_vectors(test)).collect()
    assert [r["depth"] for r in tied if r["chosen"]] == [5]


def test_rmse_formula(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "overall double, prediction double")
    assert rmse(df).first()["rmse"] == pytest.approx(math.sqrt(2.5))


def test_split_keeps_every_row_once_near_the_weights(spark, sf01):
    train = load_table(spark, sf01, "ml_features_train")
    split = features.feature_split(train)
    n = train.count()
    assert sorted(map(tuple, split.drop("split").collect()), key=str) == sorted(map(tuple, train.collect()), key=str)
    share = split.where(F.col("split") == "validation").count() / n
    assert abs(share - 0.25) <= 4 * math.sqrt(0.1875 / n)


def test_category_encoding_means(spark, data_root):
    processed = load_table(spark, f"{data_root}/sf0.01", "product_processed")
    summary, by_component = features.category_encoding(processed)
    row = summary.first()
    shares = {r["category_index"]: r["mean_onehot"] for r in features.category_onehot_mean(processed).collect()}
    assert row["count_total"] == processed.count()
    assert len(row["meanVector_categoryOneHot"]) == len(shares)
    for i, v in enumerate(row["meanVector_categoryOneHot"]):
        assert v == pytest.approx(shares[i], rel=1e-9)
    assert len(row["meanVector_categoryPCA"]) == 15
    assert by_component.count() == 15


def test_pca_k_above_levels_fails_early(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y")], "asin string, category string")
    with pytest.raises(ValueError):
        features.category_encoding(df, k=15)


def test_pca_explained_variance_matches_numpy(spark, data_root):
    import numpy as np

    from shelfscope.operators.encoding import fit_encoding

    processed = load_table(spark, f"{data_root}/sf0.01", "product_processed")
    model = fit_encoding(processed, 15)
    indexed = [int(r["category_index"]) for r in model.stages[0].transform(processed).collect()]
    levels = len(model.stages[0].labelsArray[0])
    onehot = np.zeros((len(indexed), levels))
    onehot[np.arange(len(indexed)), indexed] = 1.0
    eig = np.sort(np.linalg.eigvalsh(np.cov(onehot, rowvar=False)))[::-1]
    ours = np.array(model.stages[-1].explainedVariance.toArray())
    assert ours == pytest.approx(eig[:15] / eig.sum(), abs=1e-9)


def test_deep_tree_predicts_group_means(spark):
    rows = [([float(i % 3)], float((i * 7) % 5 + 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "features array<double>, overall double")
    model = tree(5).fit(with_vectors(df))
    preds = {r["features"][0]: r["prediction"] for r in model.transform(with_vectors(df)).collect()}
    for x, p in preds.items():
        group = [y for f, y in rows if f[0] == x]
        assert p == pytest.approx(sum(group) / len(group))


def test_rmse_agrees_with_the_evaluator(spark, sf01):
    from pyspark.ml.evaluation import RegressionEvaluator

    train = with_vectors(load_table(spark, sf01, "ml_features_train"))
    preds = tree(5).fit(train).transform(with_vectors(load_table(spark, sf01, "ml_features_test")))
    want = RegressionEvaluator(labelCol="overall", metricName="rmse").evaluate(preds)
    assert rmse(preds).first()["rmse"] == pytest.approx(want, rel=1e-12)
