"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go, then lines that earlier documents already have,
then all but one of each group of near-duplicates. Secrets in what is left are masked, and the texts are packed into
sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import line_dedup, ngram_join, packing, quality_classifier, queries, secret_scan
from shelfspark.llm.stored import stored

#: Documents that score less are rejected.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the quality labels takes for poor."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_classifier.fit_quality(docs, labels, ~queries.held_out())
    scored = quality_classifier.score_quality(docs, model, score="_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier document has, and the documents of which nothing is left."""
    left = line_dedup.remove_repeated_lines(docs)
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_length(left).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates, and all documents without an id.

    Texts that share an id are documents of their own, for which a hash of id and text stands in place of the id.
    """
    shared = docs.groupBy(F.col("doc_id").alias("_shared")).count().where("count > 1 and _shared is not null").select("_shared")
    named = docs.where("doc_id is not null").join(stored(shared, "corpus-shared-ids"), F.col("doc_id") == F.col("_shared"), "left")
    named = named.withColumn("_row", F.when(F.col("_shared").isNull(), F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text")))
    groups = ngram_join.near_duplicates(named, key="_row")
    kept = stored(groups.where("_row = component_id").select("_row").distinct(), "corpus-kept")
    left = named.join(kept, "_row", "left_semi")
    once = left.where("_shared is not null").dropDuplicates(["_row"])
    return left.where("_shared is null").union(once).select(docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    found = secret_scan.scan_secrets(docs, spans="_secrets")
    masked = secret_scan.mask_secrets(F.col("text"), F.col("_secrets"))
    text = F.when(F.size("_secrets") > 0, masked).otherwise(F.col("text"))
    return _with_length(found.withColumn("text", text)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
