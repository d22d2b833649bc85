"""Quality rules over whole texts as a short-circuit cascade, ordered by what each rule rejects for its cost."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.text import unused_name, words

WHITE_SPACE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


class Profile:
    """Counts of one text, each made when a rule or the output first asks for it."""

    def __init__(self, text: str):
        self.text, self.data = text, text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.text)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text) - len(self.data) + len(self.data.translate(None, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines that hold a word."""
        return sum(map(bool, map(bytes.strip, self.data.split(b"\n"))))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words which the text has twice or more."""
        n = len(self.words)
        if n < 4:
            return 0
        numbers = defaultdict(count().__next__)
        ids = np.fromiter(map(numbers.__getitem__, self.words), "int64", n)
        pairs = ids[:-1] * len(numbers) + ids[1:]
        if len(numbers) > 2_000_000:  # three numbers would not fit into 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[window] > 1)
        inside = np.zeros(n, bool)
        for shift in range(3):
            inside[starts + shift] = True
        return int(inside.sum())


def too_short(p: Profile) -> bool:
    return p.n_words < 50


def repetitive(p: Profile) -> bool:
    return 100 * p.n_repeat_words > 50 * p.n_words


def symbol_laden(p: Profile) -> bool:
    return p.n_symbols > 0.15 * p.n_words


def shouting(p: Profile) -> bool:
    """More than half of the longer words have no lower-case letter."""
    longer = [word for word in p.words if len(word) > 3]
    return 2 * sum(map(bytes.isupper, longer)) > len(longer)


def exclaiming(p: Profile) -> bool:
    return p.data.count(b"!") > 0.3 * p.n_words


def repeats_lines(p: Profile) -> bool:
    return 2 * p.n_dup_lines > p.n_lines


def odd_words(p: Profile) -> bool:
    return not 2 * p.n_words <= p.word_chars <= 25 * p.n_words


#: Rules that every text must pass whatever the others say, and the rules of the cascade. True means rejected.
BASE_RULES = (too_short, repetitive)
RULES = (symbol_laden, shouting, exclaiming, repeats_lines, odd_words)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: tuple[Callable, ...], sample: int, text: str = "text") -> list[Callable]:
    """The rules by rejected texts per second of work, best first, as estimated on at most `sample` rows.

    The order changes the time that the cascade takes, never a verdict. The sample is judged in a task; only one
    figure per rule comes back.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rule in enumerate(rules):
                profiles = [Profile(x or "") for x in batch["text"]]
                began = time.perf_counter()
                rejected = sum(map(rule, profiles))
                yield pd.DataFrame({"rule": [number], "cost": [time.perf_counter() - began], "rejected": [rejected]})

    rows = docs.select(F.col(text).alias("text")).limit(sample).mapInPandas(measure, "rule int, cost double, rejected long")
    found = rows.groupBy("rule").agg((F.sum("rejected") / (F.sum("cost") + 1e-9)).alias("worth")).collect()
    worth = {row.rule: row.worth for row in found}
    return sorted(rules, key=lambda rule: -worth.get(rules.index(rule), 0.0))


def apply_rules(
    docs: DataFrame, base: tuple[Callable, ...] = BASE_RULES, rules: tuple[Callable, ...] = RULES,
    sample: int = 400, text: str = "text",
) -> DataFrame:
    """Add the counts of every whole text, `base_failed` and `kept`; columns of these names are replaced.

    A text is kept if no base rule and no rule of the cascade rejects it. The cascade stops at the first rejection.
    Null and empty texts count zero of everything and fail the base rules.
    """
    ordered = order_rules(docs, rules, sample, text)
    kinds = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{kinds}, base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            profile = Profile(content or "")
            failed = any(rule(profile) for rule in base)
            kept = not failed and not any(rule(profile) for rule in ordered)
            rows.append((*(getattr(profile, name) for name in COUNTS), failed, kept))
        return pd.DataFrame(rows, columns=[*COUNTS, "base_failed", "kept"])

    own = [c for c in docs.columns if c not in (*COUNTS, "base_failed", "kept")]
    judged = unused_name(docs.columns, "judged")
    return docs.select(*own, judge(F.col(text)).alias(judged)).select(*own, f"{judged}.*")
