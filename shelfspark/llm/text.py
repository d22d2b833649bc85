"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable


def words(text: str) -> list[bytes]:
    """The words of a text in UTF-8: what lies between spaces and the control characters 9 to 13."""
    return text.encode().split()


class WordMemo(dict):
    """What a function gives for each word, worked out once; a full table is started anew, so its size is bounded."""

    def __init__(self, function: Callable, entries: int = 300_000, longest: int = 64):
        super().__init__()
        self.function, self.entries, self.longest = function, entries, longest

    def __missing__(self, word):
        found = self.function(word)
        if len(word) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[word] = found
        return found


def unused_name(columns: list[str], wanted: str) -> str:
    """A column name that a table does not have yet: the wanted one, with underscores as long as it is taken."""
    taken = {column.lower() for column in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
