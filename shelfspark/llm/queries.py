"""The jobs of this package over the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import (
    best_fit, bpe, centroids, fingerprints, host_reputation, html_text, line_dedup, ngram_join, packing, quality_classifier,
    quality_rules, resampling, secret_scan,
)

#: Rules of the crawl by host and start of the path; the longest that fits decides.
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]

#: Suffixes of several labels under which the crawled sites are registered.
SITE_SUFFIXES = ["example.com", "example.net", "example.org"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _short_batches(spark: SparkSession) -> None:
    """Send documents to Python workers in batches of 1000, as ten thousand long texts at once would fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: its number of tokens and digests of the ids and of the bytes."""
    _short_batches(spark)
    path = _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    decoded = bpe.decode_texts(encoded.select("doc_id", "ids"), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    documents = _table(spark, data_dir, "documents")
    pieces = packing.pack_documents(documents, _vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url.

    A page's path ends in the number of the document it shows, so the quality and toxicity labels of documents are
    the outcomes from which hosts get their reputation.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    labels = _table(spark, data_dir, "labels")
    host, path = host_reputation.url_parts(F.col("url"))
    shown = pages.select(host.alias("host"), F.try_to_number(F.regexp_extract(path, r"/(\d{1,18})\D*$", 1), F.lit("9" * 18)).cast("long").alias("doc_id"))
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("host", "bad")
    return host_reputation.judge_urls(pages, outcomes, ALLOWED_URLS, BLOCKED_URLS, SITE_SUFFIXES)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what the quality rules look at in every document, and say whether it is kept."""
    judged = quality_rules.apply_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document: how many there are of each known shape, and where all of them lie."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    shapes = ["assign", "access", "hex"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in shapes]
    digest = F.sha2(listed(of(shapes)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(F.col("secrets")).alias("spans"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page and its length in characters."""
    pages = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def held_out() -> Column:
    """Whether a document's label is kept back to test the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.QualityModel:
    """Train the quality classifier on labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels")
    return quality_classifier.fit_quality(_table(spark, data_dir, "documents"), labels, ~held_out())


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier that is trained on the labels of the others."""
    model = quality_model(spark, data_dir)
    scored = quality_classifier.score_quality(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    good = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them with each other and with the next document."""
    signed = fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return signed.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document's set of five-word shingles and the group of near-duplicates that it belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document, or the same one, already has."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def pack_documents_tightly(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as possible: where each piece lies, with a checksum of its ids."""
    _short_batches(spark)
    documents = _table(spark, data_dir, "documents")
    pieces = best_fit.pack_best_fit(documents, _vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, the sums of these, and a digest of the centroid."""
    clusters = centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))
    spread = clusters.assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in clusters.centroids.tolist()]
    total = sum(int(inertia) for _, inertia in spread)
    rows = [(cluster, int(inertia), total, digests[cluster]) for cluster, inertia in spread]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row per cluster.
    summary = F.broadcast(spark.createDataFrame(rows, schema))
    return clusters.assigned.join(summary, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def draw_benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tenth of the documents whose words resemble the benchmark texts most, with some chance for all."""
    _short_batches(spark)
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
