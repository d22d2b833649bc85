"""Popularity classifier and demand regressor on Spark ML, with their metrics.

Training data, splits and metrics are DataFrames end to end. Class-sized
values (label lists, per-class quotas, the label grid) are the only things
brought to the driver, and they are bounded by the number of classes.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.scores import popularity_level
from shelfspark.operators.forest import Forest
from shelfspark.operators.rankings import position_within_key

POPULARITY_FEATURES = [
    "goodreads_average_rating", "goodreads_ratings_count", "rating_count", "avg_user_rating",
    "to_read_count", "tag_count", "popularity_score",
]
POPULARITY_TARGET = "popularity_level"

DEMAND_FEATURES = [
    "publication_year", "average_rating", "ratings_count", "work_ratings_count",
    "global_popularity_score", "to_read_count", "tag_count", "local_loan_count",
    "local_active_loan_count", "local_late_count", "quantity", "available_quantity",
]
DEMAND_TARGET = "demand_score"


def as_number(col: str) -> Column:
    """A feature as a double: absent, unparseable, null or NaN values become 0."""
    v = F.col(col).try_cast("double")
    return F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def prepare_features(df: DataFrame, features: list[str], target: str | None = None,
                     keep: list[str] | None = None, target_alias: str = "target") -> DataFrame:
    """Numeric features (and target) with bad or missing values as 0; ``keep`` columns pass through."""
    cols = [F.col(c) for c in (keep or [])]
    cols += [(as_number(c) if c in df.columns else F.lit(0.0)).alias(c) for c in features]
    if target is not None:
        cols.append(as_number(target).alias(target_alias))
    return df.select(*cols)


def encode_labels(df: DataFrame, target: str = POPULARITY_TARGET, out: str = "label_index") -> DataFrame:
    """Class indexes in code-point order of the labels present, from 0."""
    model = StringIndexer(inputCol=target, outputCol=out, stringOrderType="alphabetAsc").fit(df)
    return model.transform(df).withColumn(out, F.col(out).cast("int"))


def _hash_order(key: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("h"), F.col(key).alias("k"))


def class_quotas(counts: dict[str, int], test: float) -> dict[str, int]:
    """Test rows per class: floor of the share, the remainder by largest fractional part."""
    share = Fraction(str(test))
    n = sum(counts.values())
    total = math.ceil(share * n)
    exact = {c: share * k for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    missing = total - sum(quota.values())
    by_fraction = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in by_fraction[:missing]:
        quota[c] += 1
    return quota


def split(df: DataFrame, key: str = "book_id", test: float = 0.2, seed: int = 42,
          stratify: str | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test'): a seeded hash order of ``key`` decides which rows
    are test rows, ceil(test * n) of them; stratified by ``stratify`` when every class has
    at least two rows."""
    quotas = None
    if stratify is not None:
        counts = {r[0]: r[1] for r in df.groupBy(stratify).count().collect()}
        if counts and min(counts.values()) >= 2:
            quotas = class_quotas(counts, test)
    order = _hash_order(key, seed)
    if quotas is None:
        n = df.agg(F.count(F.lit(1))).scalar()
        limit = F.ceil(n * F.lit(float(Fraction(str(test))))).cast("long")
        ranked = position_within_key(df.withColumn("_grp", F.lit(0)), "_grp", order, "_pos").drop("_grp")
    else:
        mapping = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
        limit = mapping[F.col(stratify)]
        ranked = position_within_key(df, stratify, order, "_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") <= limit, "test").otherwise("train")).drop("_pos")


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Balanced weights n / (classes * n_class)."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    mapping = F.create_map(*[x for c, m in counts.items() for x in (F.lit(c), F.lit(n / (k * m)))])
    return df.withColumn(out, mapping[F.col(label)])


def train_popularity_classifier(train: DataFrame, features: list[str] = POPULARITY_FEATURES,
                                target: str = POPULARITY_TARGET, trees: int = 200, seed: int = 42,
                                max_depth: int = 12) -> PipelineModel:
    """Random forest with balanced class weights; refuses a single-class table."""
    classes = train.select(target).distinct().count()
    if classes < 2:
        raise ValueError("the training table has a single class; a classifier needs two or more")
    weighted = class_weights(train, target)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=target, outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(numTrees=trees, seed=seed, featureSubsetStrategy="sqrt",
                               weightCol="weight", maxDepth=max_depth, maxBins=64),
    ])
    return pipeline.fit(weighted)


def class_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def predict_popularity(model: PipelineModel, df: DataFrame, features: list[str] = POPULARITY_FEATURES,
                       keep: list[str] | None = None) -> DataFrame:
    """``prediction`` (a level), ``probabilities`` per level and ``features_used``."""
    labels = class_labels(model)
    rows = prepare_features(df, features, keep=keep or ["book_id"])
    scored = model.stages[1].transform(rows)
    scored = model.stages[2].transform(scored)
    label_arr = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        *(keep or ["book_id"]),
        label_arr[F.col("prediction").cast("int")].alias("prediction"),
        F.map_from_arrays(label_arr, vector_to_array("probability")).alias("probabilities"),
        F.array(*[F.lit(f) for f in features]).alias("features_used"),
    )


def predict_demand(forest: Forest, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    rows = prepare_features(df, forest.features, keep=keep or ["book_id"])
    return forest.predict(rows, "predicted_demand_score").select(
        *(keep or ["book_id"]), "predicted_demand_score", F.array(*[F.lit(f) for f in forest.features]).alias("features_used"),
    )


def feature_importance(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) for the forest's features, in feature order."""
    values = model.stages[-1].featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, values)]


def regression_metrics(pred: DataFrame, y: str = "target", p: str = "prediction") -> DataFrame:
    """One row: rows, MAE, RMSE and R-squared (null when the target is constant)."""
    e = F.col(y) - F.col(p)
    stats = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("sse"),
        F.var_pop(y).alias("var"),
    )
    r2 = F.when(F.col("var") > 0, F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows")))
    return stats.select(F.col("rows").cast("long"), "mae", "rmse", r2.alias("r2"))


def stand_in_level(df: DataFrame) -> Column:
    """A rule-made prediction: the level of the popularity score without external ratings."""
    return popularity_level(F.col("popularity_score") - F.lit(0.2) * F.col("goodreads_ratings_count"))


def confusion_counts(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )


def confusion_matrix(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Count per (actual, predicted) level pair over the levels seen, zero cells included."""
    counts = confusion_counts(pred, actual, predicted)
    levels = sorted(
        {r[0] for r in counts.select("actual").union(counts.select("predicted")).distinct().collect()}
    )
    grid = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in levels for p in levels]
    cells = counts.sparkSession.range(1).select(F.inline(F.array(*grid)))
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-level precision, recall, F1 and support, macro and weighted averages, accuracy and
    balanced accuracy; any division by zero gives 0."""
    counts = confusion_counts(pred, actual, predicted)
    by_actual = counts.groupBy("actual").agg(F.sum("count").alias("support"))
    by_pred = counts.groupBy("predicted").agg(F.sum("count").alias("n_pred"))
    tp = counts.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"), F.col("count").alias("tp"))
    labels = by_actual.select(F.col("actual").alias("label")).union(by_pred.select(F.col("predicted").alias("label"))).distinct()
    per = (
        labels.join(tp, "label", "left")
        .join(by_actual.withColumnRenamed("actual", "label"), "label", "left")
        .join(by_pred.withColumnRenamed("predicted", "label"), "label", "left")
        .select(
            "label",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("n_pred", F.lit(0)).alias("n_pred"),
        )
    )
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
    per = per.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)),
    )
    rows = per.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    summary = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").cast("long").alias("n"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.try_divide(F.sum("tp"), F.sum("support")).alias("acc"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("bal"),
    )

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0)).cast("double")

    tail = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("macro avg").alias("label"), z("mp").alias("precision"), z("mr").alias("recall"), z("mf").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("label"), z("wp").alias("precision"), z("wr").alias("recall"), z("wf").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), z("acc").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("balanced_accuracy").alias("label"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), z("bal").alias("f1"), F.col("n").alias("support")),
            )
        )
    )
    return rows.unionByName(tail)
