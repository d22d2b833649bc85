"""Byte-level BPE encoding and decoding of whole texts by prefix dynamic programming.

In a BPE encoding the last token of every byte prefix is unique: it is the one token that ends there and that
merging would leave beside the last token of the prefix before it. Storing that token for each prefix gives the
encoding of any prefix by walking back, makes appends exact, and confines an edit's re-encoding to the bytes near it.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split a text before merging; matches are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that a worker keeps of each of its memo tables before it starts them anew, and the longest word kept.
MEMO_ENTRIES, MEMO_CHARS = 300_000, 64


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from the content of a `.tiktoken` rank file or of a byte-level tokenizer's `.json`."""
    if not content.startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    # Printable Latin-1 characters stand for their own byte; the other bytes follow from code point 256 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}
    model = json.loads(content)
    added = {token["content"] for token in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}


class Vocabulary:
    """Ranked tokens, and the test of which two of them can stand side by side in an encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The lengths of the tokens that can end where a text has these last four bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) >= 4:
                lengths.setdefault(token[-4:], {n for n in (1, 2, 3) if token[-n:] in ranks}).add(len(token))
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items()}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._prefixes: dict[bytes, int] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """The encoding by its definition: merge the lowest-ranked neighbours until none merge."""
        parts, none = [data[i : i + 1] for i in range(len(data))], len(self.ranks) << 8
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == none:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def adjoin(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves just these two; a left of -1 stands for the text's start."""
        if len(self._pairs) >= 2 * MEMO_ENTRIES:
            self._pairs.clear()
        pair = [self.tokens[left], self.tokens[right]] if left >= 0 else [self.tokens[right]]
        joined = b"".join(pair)
        # What is a token as a whole merges into that token.
        known = self._pairs[left, right] = len(pair) == 1 if joined in self.ranks else self.merge(joined) == pair
        return known

    def last_token(self, data: bytes, end: int, before: Callable[[int], int]) -> int:
        """The last token of the first `end` bytes; `before(n)` gives that of the first n bytes, for n < end."""
        ranks, pairs = self.ranks, self._pairs
        for length in self.lengths.get(data[max(end - 4, 0) : end], (3, 2, 1)):
            if length <= end and (token := ranks.get(data[end - length : end])) is not None:
                left = before(end - length) if length < end else -1
                valid = pairs.get((left, token))
                if valid or valid is None and self.adjoin(left, token):
                    return token
        raise ValueError(f"no token of the vocabulary ends with byte {data[end - 1]} here")

    def encode(self, data: bytes) -> list[int]:
        """The encoding of a short string such as a word; the prefixes that words share are worked out once."""
        prefixes = self._prefixes
        if len(prefixes) >= 2 * MEMO_ENTRIES:
            prefixes.clear()

        def before(end: int) -> int:
            return prefixes[data[:end]]

        known = len(data)
        while known and data[:known] not in prefixes:
            known -= 1
        for end in range(known + 1, len(data) + 1):
            prefixes[data[:end]] = self.last_token(data, end, before)
        return self.walk_back(before, len(data))

    def walk_back(self, before: Callable[[int], int], end: int) -> list[int]:
        """The encoding of the first `end` bytes, from the last tokens of their prefixes."""
        found = []
        while end:
            found.append(before(end))
            end -= len(self.tokens[found[-1]])
        return found[::-1]


class PrefixEncoding:
    """The encoding of one string of bytes, which can grow and be edited.

    `last[i]` is the last token in the encoding of the first i + 1 bytes.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end. No stored entry changes."""
        self.data += more
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self.vocabulary.last_token(self.data, end, self._before))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put new bytes in the place of those from start to stop; returns how many prefixes were encoded again.

        An entry depends only on the bytes and entries within the longest token's length before it. So once that
        many entries behind the edit equal the old ones, all that follow do too.
        """
        old = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start:]
        edited, same = start + len(new), 0
        while len(self.last) < len(self.data) and same < self.vocabulary.longest:
            at = len(self.last) - edited
            self.last.append(self.vocabulary.last_token(self.data, len(self.last) + 1, self._before))
            same = same + 1 if at >= 0 and self.last[-1] == old[at] else 0
        again = len(self.last) - start
        self.last += old[len(self.last) - edited :]
        return again

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first `end` bytes, by default of all."""
        return self.vocabulary.walk_back(self._before, len(self.last) if end is None else end)

    def _before(self, end: int) -> int:
        return self.last[end - 1]


class _Words(dict):
    """Encodings of words without the space before them, filled in as they are asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() and not "\x1c" <= word[0] <= "\x1f":
            raise _SpaceRun
        found = self.encode(" " + word)
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[word] = found
        return found


class _SpaceRun(Exception):
    """A space is followed by more white space, or ends the text."""


class TextCodec:
    """Encodes texts as little-endian unsigned 32-bit ids and decodes them, remembering the words it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        # The pattern means Unicode white space, while \s here would also match the separators 28 to 31.
        exact = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self._matches = regex.compile(exact).findall
        self._at_words = regex.compile(r" (?=\P{White_Space})").split
        self._pieces: dict[str, bytes] = {}
        self._words = _Words(self._encode_matches)

    def encode(self, text: str) -> bytes:
        """The ids of the whole text.

        A space before anything but white space always starts a match of the pattern, so that words can be encoded
        one by one.
        """
        words = text.split(" ")
        try:
            return self._encode_matches(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))
        except _SpaceRun:
            words = self._at_words(text)
            return self._encode_matches(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the text."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, array("I", ids)))

    def _encode_matches(self, text: str) -> bytes:
        return b"".join(map(self._encode_piece, self._matches(text)))

    def _encode_piece(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        if found is None:
            data, words = piece.encode(), self.vocabulary
            if data in words.ranks:
                ids = [words.ranks[data]]
            else:
                ids = words.encode(data) if len(data) <= MEMO_CHARS else PrefixEncoding(words, data).ids()
            found = array("I", ids).tobytes()
            if len(piece) <= MEMO_CHARS:
                if len(self._pieces) >= MEMO_ENTRIES:
                    self._pieces.clear()
                self._pieces[piece] = found
        return found


@lru_cache(maxsize=2)
def codec(vocabulary_file: bytes) -> TextCodec:
    """The codec of a vocabulary file's content; a worker keeps it, with what it remembers, from task to task."""
    return TextCodec(parse_ranks(vocabulary_file))


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids`: the tokens of each whole text as little-endian unsigned 32-bit numbers.

    Null and empty texts have no tokens (empty bytes). All other columns and rows stay as they are; a column that is
    already called `ids` is replaced. The vocabulary file is read once and sent to the workers.
    """
    sent = send_file(docs, vocabulary_path)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(sent.value)
        for texts in batches:
            yield pd.Series([own.encode(x) if x else b"" for x in texts], dtype=object)

    return docs.withColumn(ids, encode(F.col(text)))


def decode_texts(docs: DataFrame, vocabulary_path: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the column `data`: the UTF-8 bytes that the tokens in `ids` stand for; null ids give empty bytes."""
    sent = send_file(docs, vocabulary_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(sent.value)
        for rows in batches:
            yield pd.Series([own.decode(x) if x else b"" for x in rows], dtype=object)

    return docs.withColumn(data, decode(F.col(ids)))


def send_file(docs: DataFrame, path: str):
    """Broadcasts a vocabulary file of a few megabytes at most."""
    with open(path, "rb") as file:
        content = file.read()
    if len(content) > 64 << 20:
        raise ValueError(f"{path} has {len(content)} bytes, too many for a vocabulary")
    return docs.sparkSession.sparkContext.broadcast(content)
