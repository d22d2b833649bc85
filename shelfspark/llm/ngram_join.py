"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Every set of n-grams is sorted rarest first. Two sets can only reach the similarity if they share one of the first
few n-grams, so only those are joined. Length, position and a digest of the whole set rule out most candidates, and
the rest are verified once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfspark.llm.components import components
from shelfspark.llm.stored import stored

#: N-grams are counted in so many buckets, which bounds the table of their frequencies. The order that follows from it
#: decides how fast the join is, not what it finds.
FREQUENCY_BUCKETS = 1 << 18
#: Bits of the digest that stands for a whole set when pairs are filtered.
DIGEST_BITS = 512
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "uint64")


def ngrams(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a text, with A-Z lower-cased.

    Words lie between spaces and the control characters 9 to 13. A text of fewer words has one n-gram, the whole
    sequence; a text without words has none.
    """
    words = text.encode().translate(bytes.maketrans(UPPER, LOWER)).split()
    if not words:
        return np.zeros(0, "uint64")
    hashes = np.fromiter(map(xxh64_intdigest, words), "uint64", len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, "uint64")
    for at in range(size):
        found = (found ^ hashes[at : at + len(found)]) * MIX[0]
        found ^= found >> np.uint64(32)
    return np.unique(found * MIX[1])


def set_name(grams: np.ndarray) -> int:
    """A number that stands for a whole set."""
    return xxh64_intdigest(grams.tobytes()) >> 1


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype("int64")


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have an n-gram of each bucket, over all rows of (`key`, `text`)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(FREQUENCY_BUCKETS, "int64")
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _bucket(ngrams(text or "", size)), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    summed = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, rows = np.zeros(FREQUENCY_BUCKETS, "int64"), summed.toPandas()
    table[rows["bucket"].to_numpy("int64")] = rows["n"]
    return table


def _digest(grams: np.ndarray) -> bytes:
    """One bit for each n-gram, so that bits which only one of two digests has stand for n-grams the other set lacks."""
    bits = np.zeros(DIGEST_BITS, bool)
    bits[(grams % np.uint64(DIGEST_BITS)).astype("int64")] = True
    return np.packbits(bits).tobytes()


def _profiles(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per row: `key`, `n` (size of its set), `grams` (a number for the set, null if empty), `digest` and `prefix`.

    Of equal sets in one task, only the first that has a key has a prefix. N-grams in it are cut to 40 bits; where two coincide, a pair
    of sets is verified in vain.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = frequencies.value, set()
        for batch in batches:
            if batch.empty:
                continue
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                key = int(key) if key else None
                found, prefix, name = ngrams(text or "", size), np.zeros(0, "int64"), None
                if len(found):
                    name = set_name(found)
                    if key is not None and name not in seen:
                        seen.add(name)
                        keep = len(found) - int(np.ceil(similarity * len(found) - 1e-9)) + 1
                        prefix = found[np.argsort(counts[_bucket(found)], kind="stable")[:keep]]
                        prefix = (prefix & np.uint64((1 << 40) - 1)).view("int64")
                rows.append((key, len(found), name, _digest(found), prefix))
            columns = dict(zip(["key", "n", "grams", "digest", "prefix"], zip(*rows)))
            # Whole numbers next to nulls would be rounded as floats.
            yield pd.DataFrame(columns | {c: pd.array(columns[c], dtype="Int64") for c in ("key", "grams")})

    # Keys come as text for the same reason.
    return docs.withColumn("key", F.col("key").cast("string")).mapInPandas(profile, "key long, n long, grams long, digest binary, prefix array<long>")


def _possible(n: Column, at: Column, other_n: Column, other_at: Column, similarity: float) -> Column:
    """Whether two sets can be similar enough, if the n-gram at these places is the first that they share.

    Then all they share lies from there on. Similar sets are also joined by their first shared n-gram, so none is lost.
    """
    shared = F.least(n - at, other_n - other_at)
    needed = (n + other_n) * (similarity / (1 + similarity)) - 1e-6
    return (F.least(n, other_n) >= F.greatest(n, other_n) * similarity - 1e-6) & (shared >= needed)


def _likely(pairs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The pairs of keys (a, b) whose digests leave room for the similarity."""
    percent = round(100 * similarity)

    @F.pandas_udf("boolean")
    def may_match(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(x), "uint8").reshape(-1, DIGEST_BITS // 8) for x in (a, b))
        lacking = [np.bitwise_count(x & ~y).sum(axis=1, dtype="int64") for x, y in ((one, other), (other, one))]
        shared = np.minimum(n - lacking[0], m - lacking[1])
        return 100 * shared >= percent * (n + m - shared)

    sides = [profiles.select(F.col("key").alias(x), F.col("digest").alias(f"digest_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    return joined.where(may_match("digest_a", "digest_b", "n_a", "n_b")).select("a", "b").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs of keys (a, b) whose documents have the similarity, by the whole sets."""
    percent = round(100 * similarity)

    @F.pandas_udf("binary")
    def members(texts: pd.Series) -> pd.Series:
        # Five bytes of each hash tell the n-grams of two documents apart, and keep what is shuffled small.
        return pd.Series([ngrams(text or "", size).view("uint8").reshape(-1, 8)[:, :5].tobytes() for text in texts], dtype=object)

    @F.pandas_udf("boolean")
    def match(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(a, b):
            x, y = (np.pad(np.frombuffer(s, "uint8").reshape(-1, 5), ((0, 0), (0, 3))).view("uint64").ravel() for s in (one, other))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    pairs = stored(pairs, "ngram-pairs")
    wanted = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "ngram-wanted")
    sets = stored(docs.join(wanted, "key").select("key", members("text").alias("members")), "ngram-sets")
    sides = [sets.select(F.col("key").alias(x), F.col("members").alias(f"members_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(match("members_a", "members_b")).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, similarity: float = 0.75, size: int = 5, hubs: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of their word n-grams of `similarity` or more.

    Returns one row per document: the key, `n_shingles` (size of its set) and `component_id`, the least key that links
    reach from it. Null texts and texts without words have an empty set and are linked with nothing. Keys are whole numbers.
    Rows that share a key each go by their own text, and a row without a key links no others.

    Equal sets are handled as one. Then each set is first verified against up to `hubs` others among those that share
    n-grams with it, which joins most groups with a number of pairs in proportion to their size. All remaining pairs between
    sets that are not yet in one component are verified after that, so no link is missed that would join two of them.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    profiles = stored(_profiles(rows, size, similarity), "ngram-profiles")
    # Equal sets are known by the least of their keys.
    named = profiles.where("grams is not null and key is not null").select("key", "grams")
    leaders = named.groupBy("grams").agg(F.min("key").alias("leader"))

    # N-grams in the prefixes of several sets.
    gram = Window.partitionBy("gram")
    prefixes = profiles.where("key is not null").select("key", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("at", "gram"))
    ends = {"first": F.min("key").over(gram), "last": F.max("key").over(gram)}
    several = stored(prefixes.withColumns(ends).where("first <> last").drop("first", "last"), "ngram-several")
    leader = named.join(leaders, "grams").select("key", "leader")
    shared = stored(several.join(leader, "key").select("gram", F.col("leader").alias("key"), "n", "at").distinct(), "ngram-shared")

    # Each set against a few of those that a hash picks among the sets with the same n-gram.
    hub = F.col("hub")
    near = shared.withColumn("hub", F.min(F.struct(F.xxhash64("key", "gram"), "key", "n", "at")).over(gram))
    near = near.where((F.col("key") != hub["key"]) & _possible(F.col("n"), F.col("at"), hub["n"], hub["at"], similarity))
    near = near.groupBy("key", hub["key"].alias("hub")).agg(F.count("*").alias("times"))
    best = Window.partitionBy("key").orderBy(F.desc("times"), "hub")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= hubs)
    near = near.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
    links = stored(_verified(_likely(near, profiles, similarity), rows, size, similarity), "ngram-links")
    groups = components(links).withColumnRenamed("node", "key")

    # What is left: n-grams whose sets are still in more than one component.
    labelled = shared.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    ends = {"first": F.min("component").over(gram), "last": F.max("component").over(gram)}
    apart = stored(labelled.withColumns(ends).where("first <> last").drop("first", "last"), "ngram-apart")
    other = apart.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("key", "n", "at", "component")))
    rest = apart.join(other, "gram").where("component < other_component")
    rest = rest.where(_possible(F.col("n"), F.col("at"), F.col("other_n"), F.col("other_at"), similarity))
    rest = rest.select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct()
    more = _verified(_likely(rest, profiles, similarity), rows, size, similarity)

    groups = components(links.union(more)).withColumnRenamed("node", "leader")
    result = profiles.select("key", "n", "grams").join(leaders, "grams", "left").join(groups, "leader", "left")
    component = F.coalesce("component", "leader", "key").alias("component_id")
    return result.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component)
