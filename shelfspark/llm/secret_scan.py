"""Secrets in texts: known shapes, and credential values that would be costly to guess."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.stored import stored

#: Shapes of secrets: kind, pattern, the group whose length counts, and its least length.
SHAPES = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)

#: Names of credentials.
NAMED = (
    r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?|bearer|"
    r"(?:api|access|private|client|encryption|signing)[_\x20-]?(?:key|secret))"
)
#: Places where a credential is named and then given; the value is judged by what it costs to guess.
CREDENTIAL = re.compile(
    rf"(?ai){NAMED}"
    r"""["']?(?:\x20*(?:[:=]|=>|:=)\x20*|\x20is\x20)["'`]?([^\s"'`<>]{8,})"""
)

#: Words that people build passwords from, or that stand in the place of one, most usual first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "user", "test", "guest", "root", "master", "monkey", "dragon",
    "football", "baseball", "princess", "sunshine", "shadow", "superman", "batman", "secret", "summer", "winter",
    "spring", "autumn", "love", "hello", "freedom", "flower", "pass", "word", "my", "your", "the", "key", "token",
    "api", "example", "sample", "changeme", "change", "me", "here", "insert", "value", "none", "null", "undefined",
    "true", "false", "default", "string", "xxxx", "redacted", "hidden", "required", "optional", "environment",
)
#: Rows of a keyboard and of the alphabet along which fingers or minds walk.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)?\d\d")


#: Words that are learned from the texts, most usual first, and the form that they have there.
LEARNED_WORDS, WORD = 50_000, r"(?<![\p{L}\p{N}])\p{Lu}?\p{Ll}{2,23}(?![\p{L}\p{N}])"


def learn_words(docs: DataFrame, text: str = "text", most: int = LEARNED_WORDS) -> dict[str, float]:
    """The usual words of all texts in lower case, with what each costs to guess: the logarithm of its place.

    There are at most `most` of them, and rarer ones are left out together. A word counts once per text. What stands where a credential is set is no word there, however often the text is copied.
    """
    prose = F.regexp_replace(F.col(text).cast("string"), F.lit(rf"""(?i){NAMED}["']?\x20*[:=]\S?\x20*\S+"""), F.lit(" "))
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(prose, F.lit(WORD), F.lit(0)))).alias("word"))
    counts = stored(found.groupBy(F.lower("word").alias("word")).count(), "usual-words")
    # How many words there are of each order of frequency tells which orders fit into the list.
    order = F.floor(4 * F.log2("count"))
    sizes, least = counts.groupBy(order.alias("order")).count().orderBy(F.col("order").desc()).collect(), math.inf
    for (level, _), total in zip(sizes, itertools.accumulate(size for _, size in sizes)):
        least = level if total <= most else least
    usual = counts.where(order >= least).collect()
    words = [*COMMON_WORDS, *(row["word"] for row in sorted(usual, key=lambda row: (-row["count"], row["word"])))]
    return {word: math.log2(rank + 2) for rank, word in reversed([*enumerate(words)])}


def guess_bits(value: str, words: dict[str, float], enough: float = math.inf) -> float:
    """The cost of guessing a value, as the binary logarithm of the number of guesses.

    Dynamic programming over its prefixes: the cheapest way to put it together from words (`words` has their cost),
    dates, repeated pieces, keyboard walks and single characters that have to be tried out. Costs of `enough` or more are
    not told apart: prefixes that cost as much are not continued, and the result may then be infinite.
    """
    lower, longest = value.lower(), max(map(len, words), default=0)
    best, furthest = [0.0] + [math.inf] * len(value), 0
    repeats = [0] * 9  # for each size of a piece: up to where characters equal those that far behind them
    for at in range(len(value)):
        here = best[at]
        if at > furthest:
            break
        if here >= enough:
            continue

        def reach(end: int, bits: float) -> None:
            nonlocal furthest
            best[end], furthest = min(best[end], here + bits), max(furthest, end)

        kind = value[at]
        reach(at + 1, math.log2(10 if kind.isdigit() else 26 if kind.isalpha() else 33) + (0.5 if kind.isupper() else 0))
        for end in range(at + 2, min(len(value), at + longest) + 1):
            if (cost := words.get(lower[at:end])) is not None:
                reach(end, cost + (0 if value[at:end].islower() else 1.5))
        if date := DATE.match(value, at):
            reach(date.end(), 15)
        for walk in WALKS:
            for row in (walk, walk[::-1]):
                end, start = at, row.find(lower[at])
                while end < len(value) and 0 <= start < len(row) and lower[end] == row[start]:
                    end, start = end + 1, start + 1
                if end - at >= 3:
                    reach(end, 5 + math.log2(end - at))
        for size in range(1, min(8, (len(value) - at) // 2) + 1):
            end = max(repeats[size], at)
            while end + size < len(value) and value[end] == value[end + size]:
                end += 1
            repeats[size], times = end, (end - at) // size + 1
            if times * size >= 3 and times > 1:
                reach(at + times * size, 5 * size + math.log2(times))
    return best[-1]


def find_secrets(text: str, least_bits: float, words: dict[str, float]) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of secrets in order of their start; spans of known shapes come first among equals.

    Of each shape the leftmost matches count that don't overlap. `value` spans are credential values that cost `least_bits`
    or more to guess, or of which a known shape covers only a part; values that lie within known shapes aren't listed again.
    """
    order, found = [kind for kind, *_ in SHAPES] + ["value"], []
    for kind, pattern, group, least in SHAPES:
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = sorted(span[:2] for span in found)
    for m in CREDENTIAL.finditer(text):
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)]}"))
        inside = [(a, b) for a, b in known if a < end and start < b]
        covered = start
        for a, b in inside:
            covered = max(covered, b) if a <= covered else covered
        if covered < end and (inside or guess_bits(text[start:end], words, least_bits) >= least_bits):
            found.append((start, end, "value"))
    return sorted(found, key=lambda span: (span[0], order.index(span[2])))


def scan_secrets(docs: DataFrame, least_bits: float = 45.0, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add the column `spans`: kind, start and end (in characters, end exclusive) of every secret in the whole text.

    Credential values made of words that the texts use elsewhere are cheap to guess, and so are no secrets. Null and empty
    texts have an empty list. A column that is already called so is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(learn_words(docs, text))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = sent.value
        for texts in batches:
            found = [find_secrets(x, least_bits, words) if x else [] for x in texts]
            yield pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found], dtype=object)

    return docs.withColumn(spans, scan(F.col(text)))


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by the mask; overlapping spans are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), new.alias("text"))

    return F.aggregate(spans, start, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
