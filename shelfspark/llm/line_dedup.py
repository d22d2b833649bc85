"""Repeated lines across documents, found by an exact set-similarity join in DataFrame operations only.

A line is the set of its words. Sorted rarest first, two lines can only be similar if they share one of their first few
words, so lines are joined on those; length and position rule out most candidates, and the rest are verified. Texts stay
where they are read: what is shuffled are numbers that stand for lines and words.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.stored import stored
from shelfspark.llm.text import unused_name

#: Words are counted in so many buckets, which bounds the table of their frequencies. That table is part of each plan, of
#: which the driver keeps several copies. The order that follows from it decides how fast the join is, not what it finds.
FREQUENCY_BUCKETS = 1 << 16
#: The bits of a word's hash that are kept below its frequency.
LOW = (1 << 55) - 1
#: The bits by which rare words are joined. Where two words coincide, lines are compared in vain.
SHORT = (1 << 31) - 1
#: A document is known by its key and, where several texts share that, by a hash of the text.
DOCUMENT = ("key", "version")
PLACE = (*DOCUMENT, "at")
#: Together these rule out nearly all pairs that are not similar. For lines of few words the first is enough.
DIGESTS = ("bits", "half_bits")
FEW_WORDS = 48
#: A bitmap has so many bits, of which each wanted line gets `BITS_A_LINE`, as long as there are no more than `MOST_BITMAPS`.
BITMAP_BITS, BITS_A_LINE, MOST_BITMAPS = 1 << 15, 16, 1 << 12
#: What words lie between: spaces and the control characters 9 to 13.
SPACE = r"[ \t\n\x0B\f\r]+"


def _words(text: Column) -> Column:
    """The words of a text, and perhaps an empty one; case does not count."""
    return F.split(F.lower(text), SPACE)


def _bucket(word: Column) -> Column:
    return word.bitwiseAND(F.lit(FREQUENCY_BUCKETS - 1)).cast("int")


def _ranks(docs: DataFrame) -> Column:
    """A table of how frequent the words of each bucket are, as a constant; only the counts reach the driver."""
    words = docs.select(F.explode(_words(F.col("text"))).alias("word"))
    # As columns, the counts take far less of the driver's memory than as rows.
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().toArrow()
    ranks = [0] * FREQUENCY_BUCKETS
    for bucket, count in zip(*(counts[name].to_pylist() for name in ("bucket", "count"))):
        ranks[bucket] = int(4 * math.log2(count + 1))
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def _distinct(line: Column) -> Column:
    """The hashes of the distinct words of a line."""
    return F.array_distinct(F.array_remove(F.transform(_words(line), lambda word: F.xxhash64(word)), F.xxhash64(F.lit(""))))


def _similar(shared: Column, n: Column, m: Column, similarity: float) -> Column:
    percent = round(100 * similarity)
    return 100 * shared >= percent * (n + m - shared)


def _digest(words: Column, of_all: bool) -> Column:
    """64 bits, each of which says whether an odd number of words chose it; either all words choose, or half of them."""
    def with_word(bits: Column, word: Column) -> Column:
        one = F.lit(1).cast("long") if of_all else F.shiftright(word, 6).bitwiseAND(F.lit(1))
        return bits.bitwiseXOR(F.call_function("shiftleft", one, word.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(words, F.lit(0).cast("long"), with_word)


def _entry(words: Column, ranks: Column, similarity: float) -> Column:
    """The number of words, digests of them, the rare ones of which similar lines share at least one, and two of the hashes.

    The least and the greatest hash are the same for most pairs of similar lines.
    """
    n = F.size(words)
    keep = n - F.ceil(n * similarity - 1e-9).cast("int") + 1
    ranked = F.transform(words, lambda h: F.shiftleft(F.get(ranks, _bucket(h)), 55).bitwiseOR(h.bitwiseAND(F.lit(LOW))))
    rare = F.transform(F.slice(F.sort_array(ranked), F.lit(1), keep), lambda w: w.bitwiseAND(F.lit(SHORT)).cast("int"))
    of_half = F.when(n > FEW_WORDS, _digest(words, False)).otherwise(0)
    digests = [digest.alias(name) for name, digest in zip(DIGESTS, (_digest(words, True), of_half))]
    ends = [F.shiftright(end(words), 32).cast("int").alias(name) for name, end in (("least", F.array_min), ("greatest", F.array_max))]
    return F.struct(n.alias("n"), *digests, rare.alias("prefix"), *ends)


def _possible(n: Column, m: Column, similarity: float) -> Column:
    """Whether lines `a` and `b` of `n` and `m` words can be similar: every bit that differs stands for a word of only one."""
    of_all, of_half = (F.col(f"a.{digest}").bitwiseXOR(F.col(f"b.{digest}")) for digest in DIGESTS)
    both = F.bit_count(of_half) + F.bit_count(of_half.bitwiseXOR(of_all))
    only_one = F.when(F.least(n, m) > FEW_WORDS, both).otherwise(F.bit_count(of_all))
    return _similar(F.shiftright(n + m - only_one, 1), n, m, similarity)


def _likely(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose `line_id` is among the wanted ones, and a few others.

    Bitmaps of the wanted lines are small enough to be sent to all tasks, so that other texts need not be shuffled.
    """
    bitmaps = min(MOST_BITMAPS, 1 + wanted.count() * BITS_A_LINE // BITMAP_BITS)
    number, bit = F.pmod("line_id", F.lit(bitmaps)), F.shiftrightunsigned("line_id", 49)
    marked = wanted.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.call_function("getbit", byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return lines.join(F.broadcast(marked), (number == F.col("number")) & is_marked, "left_semi")


def _later(pairs: DataFrame, unique: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (`one`, `other`) of lines, the later line of each pair that is similar by its whole words."""
    pairs = stored(pairs.distinct(), "lines-pairs")
    wanted = pairs.select(F.explode(F.array("one", "other")).alias("id")).distinct()
    wanted = stored(unique.select("id", "line_id", "place").join(wanted, "id"), "lines-wanted")
    texts = _likely(lines.select("line_id", "line"), wanted).join(wanted, "line_id").groupBy("id").agg(F.first("line").alias("line"), F.first("place").alias("place"))
    for side in ("one", "other"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("place").alias(f"{side}_place"), F.col("line").alias(f"{side}_line")), side)
    words = [F.array(F.struct(*(_distinct(F.col(f"{side}_line")).alias(side) for side in ("one", "other"))))]
    similar = F.exists(*words, lambda w: _similar(F.size(F.array_intersect(w["one"], w["other"])), F.size(w["one"]), F.size(w["other"]), similarity))
    later = F.when(F.col("one_place") < F.col("other_place"), F.col("other")).otherwise(F.col("one"))
    return pairs.where(similar).select(later.alias("id")).distinct()


def repeated_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """Of the documents (`key`, `version`, `text`): the lines to remove, as one array of line numbers (`lines`) for each."""
    lines = docs.select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.col("line").rlike(r"[^ \t\n\x0B\f\r]")).withColumn("line_id", F.xxhash64("line"))

    # Equal lines count once, at their first place. The words are bound inside one expression, so that they are hashed and
    # sorted once for all that is made of them.
    ranks, words = _ranks(docs), F.array(_distinct(F.col("line")))
    described = lines.select("line_id", *PLACE, F.inline(F.transform(words, lambda w: _entry(w, ranks, similarity))))
    entry = [F.first(c).alias(c) for c in ("n", *DIGESTS, "prefix", "least", "greatest")]
    first = described.groupBy("line_id").agg(F.min(F.struct(*PLACE)).alias("place"), F.count("*").alias("times"), *entry)
    # Small numbers take less room than hashes where there is a row for every rare word of a line.
    unique = stored(first.withColumn("id", F.monotonically_increasing_id()), "lines-unique")

    # Most lines of a large group of similar ones are found by comparing each with an early one that has the same least or
    # greatest hash.
    candidate = F.struct(F.col("place.key").alias("key"), "id", "n", *DIGESTS)

    def near_by(end: str) -> DataFrame:
        early = unique.groupBy(end).agg(F.min(candidate).alias("early"), F.count("*").alias("rows"))
        early = early.where("rows > 1").select(end, "early.*")
        return unique.alias("a").join(early.alias("b"), end).where((F.col("a.id") != F.col("b.id")) & _possible(F.col("a.n"), F.col("b.n"), similarity))

    near = reduce(DataFrame.union, (near_by(end).select(F.col("a.id").alias("one"), F.col("b.id").alias("other")) for end in ("least", "greatest")))
    removed = stored(_later(near, unique, lines, similarity), "lines-removed")

    # The lines that are left are compared with all lines that share a word of the prefixes.
    # They are stored first, so that both sides of the join are read from one shuffle.
    known = unique.select("id", "n", *DIGESTS, "prefix").join(removed.withColumn("gone", F.lit(True)), "id", "left")
    known = stored(known, "lines-known")
    # The number of words, those before the rare one, and whether the line is still open, as one number.
    size = F.shiftleft(F.col("n").cast("long"), 32) + 2 * F.col("rank") + F.col("gone").isNull().cast("int")
    prefixes = known.select("id", "n", *DIGESTS, "gone", F.posexplode("prefix").alias("rank", "word")).select("word", "id", *DIGESTS, size.alias("size"))
    sizes = [F.col(f"{side}.size") for side in "ab"]
    n, m = (F.shiftright(size, 32) for size in sizes)
    # If the word that joins two lines is the first that they share, all they share lies from there on. Every similar pair is
    # also joined by its first shared word, so none is lost.
    left = F.least(*(count - F.shiftright(size.bitwiseAND(F.lit((1 << 32) - 1)), 1) for count, size in zip((n, m), sizes)))
    undecided = (F.col("a.id") < F.col("b.id")) & (sizes[0].bitwiseOR(sizes[1]).bitwiseAND(F.lit(1)) == 1)
    joined = prefixes.alias("a").join(
        prefixes.alias("b"), (F.col("a.word") == F.col("b.word")) & undecided & _similar(left, n, m, similarity) & _possible(n, m, similarity))
    rest = joined.select(F.col("a.id").alias("one"), F.col("b.id").alias("other"))
    more = _later(rest, unique, lines, similarity)
    removed = stored(removed.union(more).distinct(), "lines-all-removed")

    places = unique.select("id", "line_id", "place", "times").join(removed.withColumn("gone", F.lit(True)), "id", "left")
    places = stored(places.where(F.col("gone") | (F.col("times") > 1)).select("line_id", "place", "gone"), "lines-places")
    listed = lines.select("line_id", *PLACE).join(places, "line_id").where(F.col("gone") | (F.struct(*PLACE) != F.col("place")))
    return stored(listed.groupBy(*DOCUMENT).agg(F.collect_set("at").alias("lines")), "lines-repeated")


def _shared_keys(docs: DataFrame) -> DataFrame:
    """The keys (`shared`) that several different texts have, of documents (`key`, `text`)."""
    content = F.xxhash64("text")
    keys = docs.groupBy(F.col("key").alias("shared")).agg((F.min(content) < F.max(content)).alias("several"))
    return stored(keys.where("several and shared is not null").select("shared"), "lines-shared-keys")


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.75, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line whose words are similar enough (Jaccard) to those of an earlier line of any document.

    Earlier means a lower key, or the same key and a lower line number; the first of several similar lines always stays.
    Words lie between spaces and the control characters 9 to 13, and lines without a word stay. All columns and rows are
    kept. `n_lines` and `n_removed` are added or replaced; a null text has no lines and stays null. Rows without a key stay
    as they are. Different texts that share a key are documents of their own, in the order of a hash; rows that share both
    are one document, and all keep its first lines.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    version, shared, of_key, of_version, gone = (unused_name(own, c) for c in ("_version", "_shared", "_key", "_of", "_lines"))
    keys = _shared_keys(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))).toDF(shared)
    docs = docs.select(*own).join(keys, F.col(key) == F.col(shared), "left")
    content = F.xxhash64(F.col(text).cast("string"))
    docs = docs.withColumn(version, F.when(F.col(shared).isNull(), F.lit(0).cast("long")).otherwise(content))
    rows = docs.select(F.col(key).alias("key"), F.col(version).alias("version"), F.col(text).cast("string").alias("text"))
    repeated = repeated_lines(rows.where("key is not null and text is not null"), similarity).toDF(of_key, of_version, gone)
    joined = docs.join(repeated, (F.col(key) == F.col(of_key)) & (F.col(version) == F.col(of_version)), "left")

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
        return F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")

    lines = F.split(F.col(text), "\n")
    # The lines are bound inside one expression, so that a text is split once and not for each of its lines.
    new_text = F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.get(F.transform(F.array(lines), kept), F.lit(0))).alias(text)
    counts = [F.coalesce(F.size(x), F.lit(0)).cast("long") for x in (lines, F.col(gone))]
    return joined.select(
        *(new_text if c == text else F.col(c) for c in own), counts[0].alias("n_lines"), counts[1].alias("n_removed")
    )
