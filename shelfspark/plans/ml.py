"""Model jobs: popularity classifier, demand regressor, their metrics and predictions.

Each public function takes ``(spark, data_dir)``. Training jobs save the
fitted pipeline with its feature list, label order and metrics under a fresh
output folder (or ``out_dir``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfspark.operators import catalog as cat
from shelfspark.operators import ml
from shelfspark.operators.circulation import refresh_local_analytics
from shelfspark.operators.forest import Forest, train_forest
from shelfspark.plans.corpus import Corpus
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables


def _metric_rows(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in pairs],
                                 "metric string, value double")


def _metrics_of(df: DataFrame, names: list[str]) -> DataFrame:
    """A one-row DataFrame's columns as (metric, value) rows."""
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    )


def save_model(model: PipelineModel, metadata: DataFrame, path: str) -> None:
    """Save the fitted pipeline and, beside it, its features, labels and metrics."""
    model.write().overwrite().save(f"{path}/pipeline")
    files.write_json_lines(metadata.coalesce(1), f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    try:
        return PipelineModel.load(f"{path}/pipeline")
    except Exception as exc:
        raise FileNotFoundError(f"no saved model at {path}") from exc


def load_training_table(spark: SparkSession, parquet_path: str, csv_path: str, required: list[str]) -> DataFrame:
    """The training table from Parquet, else from its CSV copy; fails naming missing columns."""
    try:
        df = files.read_table(spark, parquet_path)
        df.schema
    except AnalysisException:
        df = files.read_csv_quoted(spark, csv_path)
    ml.require_columns(df, required)
    return df


# ---------------------------------------------------------------------------
# Popularity classifier


def encode_popularity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Corpus(spark, data_dir).ml_dataset
    return ml.encode_labels(ds).select("book_id", "popularity_level", "label_index")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Corpus(spark, data_dir).ml_dataset.select("book_id", "popularity_level")
    return ml.split(ds, stratify="popularity_level").select("book_id", "popularity_level", "split")


class ClassifierRun:
    def __init__(self, model, split_df, test_pred, out):
        self.model, self.split_df, self.test_pred, self.out = model, split_df, test_pred, out


def fit_popularity_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              trees: int = 200) -> ClassifierRun:
    """Build and write the dataset, reload it, split, train, evaluate and save everything."""
    out = out_dir or new_output_dir(spark, "popularity_classifier")
    ds = Corpus(spark, data_dir).ml_dataset
    files.write_table(ds, f"{out}/ml_popularity_dataset")
    files.write_csv(files.read_table(spark, f"{out}/ml_popularity_dataset"), f"{out}/ml_popularity_dataset_csv")
    table = load_training_table(
        spark, f"{out}/ml_popularity_dataset", f"{out}/ml_popularity_dataset_csv",
        ["book_id", ml.POPULARITY_TARGET] + ml.POPULARITY_FEATURES,
    )
    rows = ml.prepare_features(table, ml.POPULARITY_FEATURES, keep=["book_id", ml.POPULARITY_TARGET])
    rows = rows.filter(F.col(ml.POPULARITY_TARGET).isNotNull() & (F.col(ml.POPULARITY_TARGET) != "inconnu"))
    split_df = ml.split(rows, stratify=ml.POPULARITY_TARGET)
    split_df = files.read_table(spark, _write(split_df, f"{out}/split"))
    model = ml.train_popularity_classifier(split_df.filter(F.col("split") == "train"), trees=trees)
    test_pred = ml.predict_popularity(model, split_df.filter(F.col("split") == "test"),
                                      keep=["book_id", ml.POPULARITY_TARGET])
    run = ClassifierRun(model, split_df, test_pred, out)
    evaluated = test_pred.select(F.col(ml.POPULARITY_TARGET).alias("actual"), F.col("prediction").alias("predicted"))
    metrics = classifier_metrics(run)
    meta = spark.createDataFrame(
        [(ml.POPULARITY_FEATURES, ml.class_labels(model), ml.POPULARITY_TARGET)],
        "features array<string>, labels array<string>, target string",
    )
    save_model(model, meta, f"{out}/model")
    files.write_json_lines(metrics.coalesce(1), f"{out}/metrics")
    files.write_json_lines(ml.confusion_matrix(evaluated).coalesce(1), f"{out}/confusion_matrix")
    files.write_json_lines(ml.classification_report(evaluated).coalesce(1), f"{out}/classification_report")
    files.write_json_lines(importance_table(spark, model).coalesce(1), f"{out}/feature_importance")
    return run


def _write(df: DataFrame, path: str) -> str:
    files.write_table(df, path)
    return path


def classifier_metrics(run: ClassifierRun) -> DataFrame:
    counts = run.split_df.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    evaluated = run.test_pred.select(F.col(ml.POPULARITY_TARGET).alias("actual"), F.col("prediction").alias("predicted"))
    report = ml.classification_report(evaluated)
    acc = report.filter(F.col("label") == "accuracy").select(F.col("f1").alias("accuracy"))
    bal = report.filter(F.col("label") == "balanced_accuracy").select(F.col("f1").alias("balanced_accuracy"))
    return _metrics_of(counts, ["train_rows", "test_rows"]).unionByName(
        _metrics_of(acc, ["accuracy"])
    ).unionByName(_metrics_of(bal, ["balanced_accuracy"]))


def importance_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    pairs = ml.feature_importance(model, ml.POPULARITY_FEATURES)
    df = spark.createDataFrame(pairs, "feature string, importance double")
    from shelfspark.operators.rankings import top_k

    return top_k(df, [F.col("importance").desc(), F.col("feature").asc()], None).select(
        "rank", "feature", "importance"
    )


def train_popularity_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    run = fit_popularity_classifier(spark, data_dir, out_dir)
    return files.read_json_lines(spark, f"{run.out}/metrics", "metric string, value double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_popularity_classifier(spark, data_dir)
    return importance_table(spark, run.model)


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_popularity_classifier(spark, data_dir)
    model = load_model(spark, f"{run.out}/model")
    return ml.predict_popularity(model, Corpus(spark, data_dir).ml_dataset)


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Corpus(spark, data_dir).ml_dataset
    return ds.select(F.col("popularity_level").alias("actual"), ml.stand_in_level(ds).alias("predicted"))


def popularity_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.classification_report(_stand_in(spark, data_dir))


def popularity_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.confusion_matrix(_stand_in(spark, data_dir))


# ---------------------------------------------------------------------------
# Demand regressor


def model_features_of(dataset: DataFrame) -> DataFrame:
    return ml.prepare_features(dataset, ml.DEMAND_FEATURES, target=ml.DEMAND_TARGET, keep=["book_id"])


def prepare_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model_features_of(cat.hybrid_dataset(t.book_catalog, t.book_analytics, t.inventory))


def demand_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepare_model_features(spark, data_dir)
    return ml.regression_metrics(rows, "target", "global_popularity_score")


class RegressorRun:
    def __init__(self, model, metrics, out, targets):
        self.model, self.metrics, self.out, self.targets = model, metrics, out, targets


def fit_demand_regressor(spark: SparkSession, dataset: DataFrame, out: str, trees: int = 250) -> RegressorRun:
    """Split the demand table, train, evaluate on held-out books and save model and metrics."""
    ml.require_columns(dataset, ["book_id", ml.DEMAND_TARGET] + ml.DEMAND_FEATURES)
    rows = model_features_of(dataset)
    split_df = files.read_table(spark, _write(ml.split(rows), f"{out}/split"))
    train = split_df.filter(F.col("split") == "train")
    model = train_forest(train, ml.DEMAND_FEATURES, f"{out}/model/trees", trees=trees)
    test = model.predict(split_df.filter(F.col("split") == "test"))
    counts = split_df.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    errors = ml.regression_metrics(test)
    metrics = _metrics_of(counts, ["train_rows", "test_rows"]).unionByName(
        _metrics_of(errors, ["mae", "rmse", "r2"])
    )
    files.write_json_lines(metrics.coalesce(1), f"{out}/metrics")
    metrics = files.read_json_lines(spark, f"{out}/metrics", "metric string, value double")
    meta = spark.createDataFrame(
        [(model.trees, model.groups, model.features, model.importance, ml.DEMAND_TARGET)],
        "trees int, groups int, features array<string>, importance array<double>, target string",
    )
    files.write_json_lines(meta.coalesce(1), f"{out}/model/metadata")
    imp = spark.createDataFrame([*zip(model.features, model.importance)], "feature string, importance double")
    files.write_json_lines(imp.coalesce(1), f"{out}/feature_importance")
    return RegressorRun(model, metrics, out, train.select("target"))


def load_forest(spark: SparkSession, path: str) -> Forest:
    """The demand model that was saved under ``path``."""
    saved = files.read_json_lines(spark, f"{path}/metadata", "trees int, groups int, features array<string>, importance array<double>").first()
    return Forest(f"{path}/trees", *saved)


def train_demand_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "demand_regressor")
    t = Tables(spark, data_dir)
    dataset = cat.hybrid_dataset(t.book_catalog, t.book_analytics, t.inventory)
    return fit_demand_regressor(spark, dataset, out).metrics


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "demand_regressor")
    t = Tables(spark, data_dir)
    dataset = cat.hybrid_dataset(t.book_catalog, t.book_analytics, t.inventory)
    run = fit_demand_regressor(spark, dataset, out)
    return ml.predict_demand(load_forest(spark, f"{out}/model"), dataset)


def rebuild_from(spark: SparkSession, catalog: DataFrame, analytics: DataFrame, inventory: DataFrame,
                 loans: DataFrame, out: str) -> tuple[DataFrame, RegressorRun, DataFrame]:
    """Refresh loan analytics, rebuild the demand dataset and retrain; refuses an empty catalog."""
    if catalog.limit(1).count() == 0:
        raise ValueError("the catalog is empty; there is nothing to train on")
    fresh = refresh_local_analytics(catalog, analytics, loans)
    files.write_table(fresh, f"{out}/book_analytics")
    fresh = files.read_table(spark, f"{out}/book_analytics")
    dataset = cat.hybrid_dataset(catalog, fresh, inventory)
    files.write_table(dataset, f"{out}/hybrid_dataset_parquet")
    dataset = files.read_table(spark, f"{out}/hybrid_dataset_parquet")
    files.write_csv(dataset, f"{out}/hybrid_dataset")
    summary = cat.hybrid_summary(dataset)
    files.write_json_lines(summary.coalesce(1), f"{out}/hybrid_summary")
    run = fit_demand_regressor(spark, dataset, f"{out}/regressor")
    return dataset, run, summary


def rebuild_demand_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "rebuild_demand_model")
    t = Tables(spark, data_dir)
    _, run, summary = rebuild_from(spark, t.book_catalog, t.book_analytics, t.inventory, t.loans, out)
    head = _metrics_of(summary, ["rows", "books_with_local_loans", "total_local_loans"])
    return head.unionByName(run.metrics)
