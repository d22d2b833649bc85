"""Document quality by supervised subword embeddings.

Words and their character n-grams are hashed to learned vectors. A document is the average of its words' vectors, and
a softmax over two classes turns that into a score. Training is plain stochastic gradient descent in numpy.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.text import WordMemo, words

BUCKETS, GRAM = 1 << 16, 4
#: Text without spaces is one long word, whose n-grams are taken in blocks of so many.
BLOCK = 1 << 16
#: Stands for a word that equals the one before it.
REPEATED = b"\0repeated"


def bucket_blocks(word: bytes) -> Iterator[list[int]]:
    """Buckets of a word and of all its n-grams of `GRAM` bytes, with marks at both of its ends; 0 is for repetition."""
    if word == REPEATED:
        yield [0]
        return
    marked, whole = b"<" + word + b">", [word]
    count = max(1, len(marked) - GRAM + 1)
    for start in range(0, count, BLOCK):
        grams = [marked[i : i + GRAM] for i in range(start, min(start + BLOCK, count))]
        yield [1 + gram % (BUCKETS - 1) for gram in map(crc32, whole + grams)]
        whole = []


def document_words(text: str | None) -> list[bytes]:
    """The words of a text, with an extra one for each that repeats the word before it."""
    found = words(text or "")
    return found + [REPEATED] * sum(map(operator.eq, found, found[1:]))


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of good quality when its vector is averaged, and the log-odds without words."""

    weights: np.ndarray
    bias: float

    def scorer(self) -> WordMemo:
        weights = self.weights.tolist()

        def word_weight(word: bytes) -> float:
            total = count = 0
            for buckets in bucket_blocks(word):
                total += sum(weights[b] for b in buckets)
                count += len(buckets)
            return total / count

        return WordMemo(word_weight)

    def score(self, text: str | None, memo: WordMemo) -> float:
        found = document_words(text)
        odds = self.bias + sum(map(memo.__getitem__, found)) / max(1, len(found))
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))


def train(
    documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 12, steps: int = 12_000,
    rate: float = 0.1, seed: int = 7,
) -> QualityModel:
    """Learn bucket vectors and class vectors from documents given as (buckets, their shares), in about so many steps.

    With documents of one class only, all weights stay at zero.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype("float32")
    classes, bias = np.zeros((2, size), "float32"), np.zeros(2, "float32")
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    epochs, done = -(-steps // max(1, len(documents))) if share.min() > 0 else 0, 0
    for _ in range(epochs):
        for i in draw.permutation(len(documents)):
            buckets, shares = documents[i]
            mean = shares @ vectors[buckets]
            odds = classes @ mean + bias
            wrong = np.exp(odds - odds.max())
            wrong = wrong / wrong.sum()
            wrong[labels[i]] -= 1
            wrong *= rate * (1 - done / (epochs * len(documents)))
            back = wrong @ classes
            classes -= np.outer(wrong, mean)
            bias -= wrong
            # Scaled up by the number of buckets, as each holds a small share of the document.
            vectors[buckets] -= np.outer(shares * min(len(buckets), 50), back)
            done += 1
    direction = classes[1] - classes[0]
    return QualityModel(vectors @ direction, float(bias[1] - bias[0]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: Column, sample: int = 4000, key: str = "doc_id", text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train on at most `sample` labelled documents for which `training` holds, chosen by a hash of their key.

    The bound keeps what reaches the driver small whatever the corpus: for each sampled document, the shares of its
    hashed features. Rows without a key or label are not used; the whole text of a sampled document is.
    """

    @F.pandas_udf("buckets array<int>, shares array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        memo, rows = WordMemo(lambda word: np.array(next(bucket_blocks(word))), entries=50_000), []
        for content in texts:
            whole = document_words(content)
            found = [memo[word] for word in whole if len(word) < BLOCK]
            sizes = np.array([len(buckets) for buckets in found], "int64")
            shares = np.repeat(1 / sizes, sizes) / max(1, len(whole))
            sums = np.bincount(np.concatenate([np.zeros(0, "int64"), *found]), shares, BUCKETS)
            for word in whole:
                if len(word) >= BLOCK:
                    counts = sum(np.bincount(buckets, minlength=BUCKETS) for buckets in bucket_blocks(word))
                    sums = sums + counts / counts.sum() / len(whole)
            used = np.flatnonzero(sums)
            rows.append((used.astype("int32"), sums[used].astype("float32")))
        return pd.DataFrame(rows, columns=["buckets", "shares"])

    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    usable = usable.withColumn(key, F.col("key")).where(F.col("label").isin(0, 1) & training)
    chosen = usable.orderBy(F.xxhash64("key"), "key", "label").limit(sample).select("key", "label")
    sampled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = sampled.select("key", "label", features("text").alias("f")).select("key", "label", "f.*").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])
    arrays = [[x.values.to_numpy() for x in rows[name]] for name in ("buckets", "shares")]
    return train(list(zip(*arrays)), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the column `score`, from 0 to 1: how likely the whole text is of good quality.

    Null and empty texts get the model's score for no words. A column that is already called so is replaced.
    """

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = model.scorer()
        for texts in batches:
            yield pd.Series([model.score(x, memo) for x in texts], dtype="float64")

    return docs.withColumn(score, judge(F.col(text)))
