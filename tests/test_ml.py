"""Model jobs: exact metric rules on small hand-made rows, quality floors on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from shelfspark.operators import ml
from shelfspark.operators.forest import train_forest
from shelfspark.operators.subtrees import grow
from shelfspark.plans import analytics
from shelfspark.plans import ml as P


def test_quotas_follow_largest_remainder():
    assert ml.class_quotas({"faible": 9870, "moyenne": 126, "élevée": 4}, 0.2) == {
        "faible": 1974, "moyenne": 25, "élevée": 1,
    }


def test_accuracy_and_balanced_accuracy(spark):
    pred = spark.createDataFrame([("a", "a"), ("a", "a"), ("a", "a"), ("b", "a")], "actual string, predicted string")
    rep = {r.label: r for r in ml.classification_report(pred).collect()}
    assert rep["accuracy"].f1 == 0.75
    assert rep["balanced_accuracy"].f1 == 0.5
    assert rep["b"].precision == 0.0 and rep["b"].recall == 0.0
    grid = {(r.actual, r.predicted): r["count"] for r in ml.confusion_matrix(pred).collect()}
    assert grid == {("a", "a"): 3, ("a", "b"): 0, ("b", "a"): 1, ("b", "b"): 0}


def test_constant_target_gives_null_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "target double, prediction double")
    row = ml.regression_metrics(df).collect()[0]
    assert row.rows == 2 and row.r2 is None and row.mae == 0.5


def test_split_sizes_and_determinism(spark, sf_small):
    a = P.split_train_test(spark, sf_small)
    b = P.split_train_test(spark, sf_small)
    n = a.count()
    tests = a.filter(F.col("split") == "test").count()
    assert tests == -(-n // 5)
    assert sorted(a.collect()) == sorted(b.collect())


def test_classifier_quality_and_probabilities(spark, sf_small):
    metrics = {r.metric: r.value for r in P.train_popularity_classifier(spark, sf_small).collect()}
    assert metrics["accuracy"] >= 0.95
    pred = P.predict_popularity(spark, sf_small)
    ds = analytics.build_ml_popularity_dataset(spark, sf_small)
    joined = pred.join(ds, "book_id")
    agree = joined.agg(F.avg((F.col("prediction") == F.col("popularity_level")).cast("double"))).first()[0]
    assert agree >= 0.95
    sums = pred.select(F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_regressor_quality(spark, sf_small):
    metrics = {r.metric: r.value for r in P.rebuild_demand_model(spark, sf_small).collect()}
    assert metrics["r2"] >= 0.95
    assert metrics["train_rows"] + metrics["test_rows"] == metrics["rows"]


def test_plain_regressor_quality(spark, sf_small):
    metrics = {r.metric: r.value for r in P.train_demand_regressor(spark, sf_small).collect()}
    assert metrics["r2"] >= 0.8
    assert metrics["mae"] >= 0 and metrics["rmse"] >= 0


def test_predicted_demand_follows_the_stored_one(spark, sf_small):
    rows = P.prepare_model_features(spark, sf_small).select("book_id", "target")
    pred = P.predict_demand(spark, sf_small)
    assert pred.count() == rows.count() and pred.first()["features_used"] == ml.DEMAND_FEATURES
    joined = pred.join(rows, "book_id").withColumn("prediction", F.col("predicted_demand_score"))
    assert ml.regression_metrics(joined).first().r2 >= 0.8
    least, most, low, high = joined.agg(F.min("target"), F.max("target"), F.min("prediction"), F.max("prediction")).first()
    assert least <= low <= high <= most


def test_forest_in_groups(spark, tmp_path):
    rows = spark.range(200).select((F.col("id") % 20).cast("double").alias("x"), F.lit(1.0).alias("same"), (3.0 * (F.col("id") % 20)).alias("target"))
    forest = train_forest(rows, ["x", "same"], str(tmp_path), trees=7, per_group=3)
    assert forest.groups == 3 and forest.importance == pytest.approx([1.0, 0.0])
    assert ml.regression_metrics(forest.predict(rows)).first().r2 > 0.99
    with pytest.raises(ValueError, match="empty"):
        train_forest(rows.limit(0), ["x"], str(tmp_path / "none"))


def test_only_the_first_levels_of_trees_are_split_over_all_rows(spark, tmp_path):
    # Each split leaves about 0.6 of the rows on its low side: 390 after four levels, 140 after six.
    rows = spark.range(3000).select(F.col("id").cast("double").alias("x"), (F.col("id") * F.col("id") / 1000).alias("target"))
    for most_rows, levels in ((200_000, 2), (300, 6)):
        path = str(tmp_path / str(most_rows))
        forest = train_forest(rows, ["x"], path, trees=2, first_levels=2, most_rows=most_rows)
        assert ml.regression_metrics(forest.predict(rows)).first().r2 > 0.9999
        assert {tree.depth for tree in RandomForestRegressionModel.load(f"{path}/group=0/first").trees} == {levels}


def test_subtrees_split_where_errors_fall_most():
    x = np.array([[1, 5], [2, 5], [3, 5], [4, 5]], "float32")
    tree = grow(x, np.array([1.0, 1.0, 9.0, 11.0]), 5, 2, np.random.default_rng(1))
    assert tree.feature.tolist() == [0, -1, 0, -1, -1] and tree.cut[[0, 2]].tolist() == [2.5, 3.5]
    assert tree.value.tolist() == [5.5, 1.0, 10.0, 9.0, 11.0] and tree.gains == pytest.approx([83.0, 0.0])


def test_forecast_after_the_feed_tracks_demand(spark, sf_small):
    from shelfspark.plans import streams

    df = streams.circulation_to_demand_forecast(spark, sf_small)
    mean = df.agg(F.avg("demand_score")).first()[0]
    r2 = df.agg(
        (1 - F.sum((F.col("demand_score") - F.col("predicted_demand_score")) ** 2)
         / F.sum((F.col("demand_score") - F.lit(mean)) ** 2)).alias("r2")
    ).first().r2
    assert r2 >= 0.95
    assert df.select("book_id").distinct().count() == df.count()
