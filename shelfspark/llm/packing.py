"""Best-fit-decreasing packing of tokenised documents into training sequences of one fixed size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.bpe import SPLIT_PATTERN, parse_ranks, send_file

#: Tokens of unpacked remainders that a task holds at most; they are packed together.
POOL_TOKENS = 6_000_000

#: The string that the vocabulary has as one token of its own wherever it stands in a text.
END_OF_TEXT = "<|endoftext|>"


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, free: int, window: int) -> None:
        self.windows[free].append(window)
        self._change(free, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of at least `need`; None if all are fuller."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.windows[free].pop()

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of 1 to `size` tokens: the window of each, counted from 0, and its offset there."""
    window, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    opened, made = OpenWindows(size), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = opened.take_tightest(length)
        if found is None:
            found, made = (size, made), made + 1
        free, window[piece] = found
        offset[piece] = size - free
        if free > length:
            opened.put(free - length, found[1])
    return window, offset


@lru_cache(maxsize=2)
def _encoding(vocabulary_file: bytes) -> tiktoken.Encoding:
    ranks = parse_ranks(vocabulary_file)
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def pack_documents(
    docs: DataFrame, vocabulary_path: str, size: int = 2048, end_token: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack the tokens of every whole text, each closed by `end_token`, into sequences of at most `size` tokens.

    A document longer than a sequence is first cut into full sequences; only what remains is packed with others, whole.
    Returns one row per piece: the key, `start` (tokens of the document before the piece), `length`, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, and `ids` as little-endian unsigned 32-bit numbers. Null and empty texts
    are one end token. Rows with the same or a null key are packed as documents of their own.

    Every task packs the rows of its own partition in bounded pools, so nothing is shuffled, and a task that runs
    again after a loss makes the same sequences.
    """
    sent = send_file(docs, vocabulary_path)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, next_id = _encoding(sent.value).encode, TaskContext.get().partitionId() << 33
        pool, held = [], 0
        for batch in batches:
            full = []
            for doc, content in zip(batch["key"], batch["text"]):
                ids = np.array((encode(content, allowed_special="all") if content else []) + [end_token], "<u4")
                cut = len(ids) // size * size
                full += [(doc, start, len(ids), ids[start : start + size]) for start in range(0, cut, size)]
                if cut < len(ids):
                    pool.append((doc, cut, len(ids), ids[cut:].copy()))
                    held += len(ids) - cut
            if full:
                yield _rows(full, next_id + np.arange(len(full)), np.zeros(len(full), "int64"))
                next_id += len(full)
            if held >= POOL_TOKENS:
                yield from packed(pool, next_id)
                next_id += len(pool)
                pool, held = [], 0
        yield from packed(pool, next_id)

    def packed(pool: list[tuple], first_id: int) -> Iterator[pd.DataFrame]:
        if pool:
            window, offset = best_fit_decreasing(np.array([len(ids) for *_, ids in pool]), size)
            yield _rows(pool, first_id + window, offset)

    kind = docs.schema[key].dataType.simpleString()
    # Keys travel as text, because pandas would turn whole numbers next to nulls into floats.
    schema = f"`{key}` string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(pack, schema).withColumn(key, F.col(key).cast(kind))


def _rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pd.DataFrame:
    docs, starts, totals, ids = zip(*pieces)
    lengths = [len(x) for x in ids]
    columns = [pd.Series(docs), starts, lengths, totals, sequence, offset, pd.Series([x.tobytes() for x in ids])]
    return pd.DataFrame(dict(enumerate(columns)))
