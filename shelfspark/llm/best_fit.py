"""Packing of all tokenised documents together into as few sequences as possible, by best fit decreasing.

A document's place depends only on its length and on how many others have that length. So the sequences are laid out
once, from the number of pieces of each length, and every piece then looks up its place by its number among those of
its length. The pieces of all tasks share the sequences, however the documents are spread over files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.bpe import SPLIT_PATTERN, parse_ranks, send_file
from shelfspark.llm.stored import stored

#: The string that the vocabulary has as one token of its own wherever it stands in a text.
END_OF_TEXT = "<|endoftext|>"


class OpenSequences:
    """Runs of sequences (first number, how many) by the room left in them, with a segment tree over the room.

    A node of the tree says whether any run below it is open, so the tightest room of at least some length is found in
    as many steps as the tree has levels.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def tightest(self, length: int) -> int | None:
        """The least room of at least `length` that a sequence has; None if all are fuller."""
        node = length + self.leaves
        while True:
            # The highest node whose subtree starts at this room; if nothing below it is open, the next one's.
            while node % 2 == 0:
                node //= 2
            if self.open[node]:
                break
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.open[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]


@dataclass
class Layout:
    """Where pieces go: one entry for each run of pieces of one length that goes to neighbouring sequences.

    `start` is length * 2**48 + number of the run's first piece among those of its length, in ascending order. Each
    sequence from `sequence` on takes `each` pieces, the first of them at `offset`.
    """

    start: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers among their length."""
        wanted = (length.astype("int64") << 48) + number
        run = np.searchsorted(self.start, wanted, "right") - 1
        after, within = np.divmod(wanted - self.start[run], self.each[run])
        return self.sequence[run] + after, self.offset[run] + within * length


def lay_out(counts: dict[int, int], size: int) -> Layout:
    """Best fit decreasing for `counts[length]` pieces of each length from 1 to `size`.

    Gives the same number of sequences as placing the pieces one by one. Equal pieces go to equally full sequences in
    runs, so the work and the layout depend on `size` alone, not on the number of pieces: each length splits at most
    two runs, which leaves no more than 2 * size of them.
    """
    opened, made, entries = OpenSequences(size), 0, []
    for length in sorted(counts, reverse=True):
        left, number = counts[length], 0
        while left:
            room = opened.tightest(length)
            if room is None:
                room, first = size, made
                run = -(-left // (size // length))
                made += run
            else:
                first, run = opened.take(room)
            # A sequence with a piece more is the tightest for the next, so it is filled before another one is begun.
            each = room // length
            placed = min(left, run * each)
            full, rest = divmod(placed, each)
            entries.append(((length << 48) + number, each, first, size - room))
            opened.put(room - each * length, first, full)
            if rest:
                opened.put(room - rest * length, first + full, 1)
            untouched = full + (rest > 0)
            opened.put(room, first + untouched, run - untouched)
            left, number = left - placed, number + placed
    columns = np.array(sorted(entries), "int64").reshape(-1, 4).T
    return Layout(*(np.ascontiguousarray(column) for column in columns))


@lru_cache(maxsize=2)
def _encoding(vocabulary_file: bytes) -> tiktoken.Encoding:
    ranks = parse_ranks(vocabulary_file)
    return tiktoken.Encoding("best fit", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def pack_best_fit(
    docs: DataFrame, vocabulary_path: str, size: int = 1024, end_token: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack the tokens of every whole text, each closed by `end_token`, into as few sequences of `size` tokens as possible.

    Only documents longer than a sequence are cut, into a first piece of what is over and full sequences. Returns one row
    per piece: the key, `piece` from 0, `start` (tokens of the document before it), `length`, `ids` as little-endian
    unsigned 32-bit numbers with their checksum `ids_crc32`, `sequence_id`, and `offset` in the sequence. Null and empty
    texts are one end token. Rows with the same or a null key are packed as documents of their own. Other columns are
    left out. No documents give no rows.

    The documents are encoded once into a stored table, so a lost executor costs no more than its own tasks. Only the
    number of pieces of each length comes to the driver.
    """
    sent = send_file(docs, vocabulary_path)
    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length int, ids binary, ids_crc32 long, task int, number long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoding(sent.value).encode, TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            rows, pieces, starts, data, numbers = [], [], [], [], []
            for row, content in enumerate(batch.column("text").to_pylist()):
                ids = np.array((encode(content, allowed_special="all") if content else []) + [end_token], "<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(end - size, 0) if piece else 0
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    data.append(ids[start:end].tobytes())
                    numbers.append(seen[end - start])
                    seen[end - start] += 1
            columns = [
                batch.column("key").take(pa.array(rows, "int64")), pa.array(pieces, "int32"), pa.array(starts, "int64"),
                pa.array([len(x) // 4 for x in data], "int32"), pa.array(data, "binary"),
                pa.array(map(zlib.crc32, data), "int64"), pa.array([task] * len(rows), "int32"), pa.array(numbers, "int64"),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids", "ids_crc32", "task", "number"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(cut, schema), "best-fit-pieces")

    in_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = in_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = dict(pieces.groupBy("length").count().collect())
    layout = pieces.sparkSession.sparkContext.broadcast(lay_out(counts, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = layout.value.place(length.to_numpy("int64"), number.to_numpy("int64"))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("number")))
    return placed.select(
        F.col("key").alias(key), "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32", "place.*"
    )
