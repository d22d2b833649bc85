"""Draws documents that resemble a target corpus, by how much likelier their n-grams are there.

Each n-gram falls into one of a fixed number of buckets. The counts of the buckets in all documents and in the target
give every n-gram a gain; a document's gains add up to its weight, and a draw without replacement favours high weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.stored import stored
from shelfspark.llm.text import WordMemo

#: ASCII letters in lower case, digits and all bytes beyond ASCII make up words; everything else separates them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class NgramScanner:
    """Finds the buckets of all runs of 1 to `longest` words of a text."""

    def __init__(self, longest: int, buckets: int):
        # Runs of n words overlap, and start and end only at the bounds of words.
        self.runs = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(longest)]
        self.bucket = WordMemo(lambda run: zlib.crc32(run) % buckets)

    def scan(self, text: str) -> tuple[int, list[int]]:
        """The number of words, and the bucket of every run."""
        spaced = b" ".join(text.encode().translate(_WORD_BYTES).split())
        found = [[self.bucket[m.group()] for m in runs.finditer(spaced, overlapped=True)] for runs in self.runs]
        return len(found[0]), sum(found[1:], found[0])


def _scan(texts: DataFrame, longest: int, buckets: int, key_type: str) -> DataFrame:
    """Turn (key, text) into (key, n_words, buckets), the latter as little-endian unsigned 32-bit numbers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NgramScanner(longest, buckets)
        for batch in batches:
            found = [scanner.scan(text or "") for text in batch.column("text").to_pylist()]
            packed = pa.array([np.array(runs, "<u4").tobytes() for _, runs in found], "binary")
            columns = [batch.column("key"), pa.array([n for n, _ in found], "int64"), packed]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "buckets"])

    return texts.mapInArrow(scan, f"key {key_type}, n_words long, buckets binary")


def _bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams lie in each bucket: summed up in every task, then over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, "int64")
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column("buckets").to_pylist()), "<u4"), minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, "int64"), pa.array(counts[some], "int64")], ["bucket", "n"])

    total = np.zeros(buckets, "int64")
    for bucket, n in scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket: a thousand times the logarithm of how much likelier it is in the target, rounded down."""
    spread, all_target = float(everywhere.sum() + len(everywhere)), float(target.sum() + len(target))
    gains = [math.floor(1000 * math.log((t + 1.0) * spread / ((s + 1.0) * all_target))) for s, t in zip(everywhere.tolist(), target.tolist())]
    return np.array(gains, "int64")


def _luck(key: Column, seed: int) -> Column:
    """Noise of a standard Gumbel distribution, times a thousand and rounded down, drawn by a hash of seed and key."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
    seed: int = 2024, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Rank the documents drawn by importance towards the texts of `target`.

    Features are all runs of 1 to `longest` words, repeats included. Of the documents with at least `least_words` words,
    `percent` in a hundred are drawn (rounded down): those with the highest scores, ties to the smaller key. Returns every
    document's key, `n_features`, `weight`, `score` and `rank`, which is null for documents not drawn.

    Null and empty texts have no features and weigh 0. Rows with the same key are documents of their own, in any order
    among equals; those with a null key come last among equals. An empty target is even over all buckets. Other columns are
    left out.

    Texts are scanned once. Bucket counts are all that comes to the driver, and ranks follow from sorting by ranges.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    scanned = stored(_scan(texts, longest, buckets, kind), "ngram-buckets")
    aims = target.select(F.lit(0).alias("key"), F.col(text).cast("string").alias("text"))
    gains = bucket_gains(_bucket_counts(scanned, buckets), _bucket_counts(_scan(aims, longest, buckets, "int"), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, "<u4") for x in batch.column("buckets").to_pylist()]
            sizes, weights = pa.array(map(len, found), "int64"), pa.array([int(gains[x].sum()) for x in found], "int64")
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_words"), sizes, weights], ["key", "n_words", "n_features", "weight"])

    weighed = scanned.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _luck(F.col("key"), seed))
    eligible = F.col("n_words") >= least_words

    # Sorted by ranges: a row's place is its place in its own part plus the sizes of the parts before.
    order = [eligible.desc(), F.col("score").desc(), F.col("key").asc_nulls_last(), F.col("row")]
    ranges = scored.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "scored-documents")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if(eligible).alias("eligible"))
    parts = stored(parts, "scored-parts")
    drawn = (parts.agg(F.sum("eligible")).first()[0] or 0) * percent // 100
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ordered.withColumn("part", part).join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
