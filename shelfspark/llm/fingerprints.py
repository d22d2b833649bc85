"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often it uses them. For each sample, every weighted word draws a value from
gamma variables that depend on the word alone, and the word with the least value is the sample. Two texts agree in a
sample with a probability equal to the generalised Jaccard similarity of their weights: the sum of the lesser weights
over the sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfspark.llm.text import words

SAMPLES = 128
#: Drawn variables; a word takes its own walk through them, one step per sample.
DRAWS = 1 << 16


@lru_cache(maxsize=1)
def _variables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per draw: r and log(c), both of gamma(2, 1), beta of [0, 1), and log(a) of a word that is used once."""
    draw = np.random.default_rng(20)
    r = draw.gamma(2.0, 1.0, DRAWS).astype("float32") + np.float32(1e-6)
    c = np.log(draw.gamma(2.0, 1.0, DRAWS)).astype("float32")
    beta = draw.random(DRAWS, dtype="float32")
    return r, c, beta, c - r * (np.float32(1) - beta)


def signature(text: str) -> np.ndarray:
    """The text's samples as 16-bit numbers. Texts without words have zeros."""
    found = words(text)
    if not found:
        return np.zeros(SAMPLES, "uint16")
    hashes, times = np.unique(np.fromiter(map(xxh64_intdigest, found), "uint64", len(found)), return_counts=True)
    r, c, beta, once = _variables()
    least = np.full(SAMPLES, np.inf, "float32")
    chosen = np.zeros(SAMPLES, "uint64")
    # In blocks, so that a text of any length needs the same memory.
    for at in range(0, len(hashes), 2048):
        block, weight = hashes[at : at + 2048], times[at : at + 2048]
        steps = np.arange(SAMPLES, dtype="uint32") * ((block >> 32).astype("uint32") | 1)[:, None]
        draws = (block.astype("uint32")[:, None] + steps) & np.uint32(DRAWS - 1)
        values, level = once[draws], np.zeros(0)
        often = np.flatnonzero(weight > 1)
        if len(often):
            own, size = draws[often], np.log(weight[often]).astype("float32")[:, None]
            level = np.floor(size / r[own] + beta[own])
            values[often] = c[own] - r[own] * (level - beta[own]) - r[own]
        best = values.argmin(axis=0)
        value = values[best, np.arange(SAMPLES)]
        word = block[best].copy()
        if len(often):
            row = np.full(len(block), -1)
            row[often] = np.arange(len(often))
            repeated = np.flatnonzero(row[best] >= 0)
            word[repeated] += level[row[best[repeated]], repeated].astype("int64").astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
        better = value < least
        least[better], chosen[better] = value[better], word[better]
    return ((chosen * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype("uint16")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated similarity of two texts by their signatures, from 0 to 1."""
    return float((one == other).mean())


def fingerprint_texts(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add the column `fingerprint`: the signature of each whole text in hexadecimal, four digits per sample.

    Null and empty texts have zeros. A column that is already called so is replaced.
    """

    @F.pandas_udf("string")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(x or "").astype(">u2").tobytes().hex() for x in texts], dtype=object)

    return docs.withColumn(fingerprint, sign(F.col(text)))


def in_order_with_next(docs: DataFrame, key: str, text: str, parts: int) -> DataFrame:
    """The rows (`part`, `extra`, `key`, `text`) so dealt out that each document's successor lies in the same part.

    Parts are ranges of the key. The first document of each is also in the part before it, marked `extra`; the very
    first one follows the last. Sorted by part, extra and key within partitions. Only the first key of every part
    reaches the driver.
    """
    # Documents without a key come before all others.
    number = F.coalesce(F.col(key), F.lit(-(2**63)))
    keys = docs.select(number.alias("key"))
    ranged = keys.repartitionByRange(parts, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("first"))
    firsts = np.array(sorted(row["first"] for row in ranged.collect()), "int64")

    @F.pandas_udf("array<int>")
    def parts_of(ids: pd.Series) -> pd.Series:
        own = np.maximum(np.searchsorted(firsts, ids.to_numpy("int64"), "right") - 1, 0)
        first = np.isin(ids, firsts)
        return pd.Series([[p, (p - 1) % len(firsts)] if x else [p] for p, x in zip(own.tolist(), first)], dtype=object)

    # Keys travel as text, because pandas would turn whole numbers next to nulls into floats.
    named = F.col(key).cast("string").alias("key")
    rows = docs.select(named, number.alias("number"), F.col(text).cast("string").alias("text"), parts_of(number).alias("parts"))
    dealt = rows.select("key", "number", "text", F.posexplode("parts").alias("extra", "part"))
    return dealt.repartition(max(1, parts // 4), "part").sortWithinPartitions("part", "extra", "number", "text")


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, and the same text with its second half replaced by the start of the next document.

    The next document is that with the next higher key (a whole number), after the last the first. The last half of
    the characters, rounded down, gives way to as many of the next text, or to all that it has. Returns the key, `n_chars`,
    the `edited` text, `fingerprint`, `edited_fingerprint`, and the likeness of the fingerprint to that of the edited text
    (`near_edited`) and to that of the next document (`near_next`). Null texts count as empty. Documents that share a key
    follow one another in the order of their texts; those without one come first, in the same order.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            done = []
            for part, extra, doc, content in zip(batch["part"], batch["extra"], batch["key"], batch["text"]):
                here = (part, extra, doc, content or "", signature(content or ""))
                if last is not None and last[0] == part and not last[1]:
                    done.append(compared(last, here))
                last = here
            yield pd.DataFrame(done, columns=range(7))

    def compared(own: tuple, after: tuple) -> tuple:
        *_, doc, content, signed = own
        half = len(content) // 2
        edited = content[: len(content) - half] + after[3][:half]
        signed_edited = signature(edited)
        prints = [x.astype(">u2").tobytes().hex() for x in (signed, signed_edited)]
        return doc, len(content), edited, *prints, likeness(signed, signed_edited), likeness(signed, after[4])

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"`{key}` string, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order_with_next(docs, key, text, parts).select("part", "extra", "key", "text").mapInPandas(compare, schema).withColumn(key, F.col(key).cast("long"))
