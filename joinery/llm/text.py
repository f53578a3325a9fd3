"""Helpers shared by the text operators: bounded slices of a batch and cached word lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa

SLICE_CHARS = 4_000_000
KNOWN_WORDS = 500_000
BLOCK = 8_000


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of at most ``most`` characters (one text at least)."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def columns(batch, *names: str) -> list[list]:
    """Columns of an Arrow batch as Python lists."""
    return [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names]


def utf8(batch, name: str) -> list[bytes]:
    """A column of texts as UTF-8 bytes, null texts as empty ones."""
    return [t or b"" for t in batch.column(batch.schema.get_field_index(name)).cast(pa.binary()).to_pylist()]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word) -> int:
        self[word] = number = len(self)
        return number


class WordTokens:
    """Token ids of words, encoded when first met.

    ``encode`` takes a list of words and gives their token ids end to end and
    the number of tokens of each; ``special`` words have the one id given here.
    Words are encoded ``BLOCK`` at a time. The store starts afresh once it has grown to
    ``KNOWN_WORDS``, so its memory stays bounded.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], special: dict | None = None):
        self.encode, self.special = encode, special or {}
        self.clear()

    def clear(self) -> None:
        self.known = Numbers((word, i) for i, word in enumerate(self.special))
        self.ids = np.array([*self.special.values()], np.uint32)
        self.counts = np.ones(len(self.special), np.int64)
        self.starts = np.arange(len(self.special))

    def numbers(self, rows: list[list]) -> np.ndarray:
        """A number for each word of all rows, end to end; equal words have equal numbers."""
        before = len(self.known)
        if before > KNOWN_WORDS:
            self.clear()
            before = len(self.known)
        total = sum(map(len, rows))
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(rows)), np.int64, total)
        if len(self.known) > before:
            new = list(islice(self.known, before, None))
            blocks = [self.encode(new[i:i + BLOCK]) for i in range(0, len(new), BLOCK)]
            self.ids = np.concatenate([self.ids, *(ids.astype(np.uint32) for ids, _ in blocks)])
            self.counts = np.concatenate([self.counts, *(counts for _, counts in blocks)])
            self.starts = np.cumsum(self.counts) - self.counts
        return found

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The token ids of these words, end to end."""
        counts = self.counts[numbers]
        ends = np.cumsum(counts)
        shift = self.starts[numbers] - (ends - counts) if len(numbers) else ends
        return self.ids[np.repeat(shift, counts) + np.arange(ends[-1] if len(ends) else 0)]


def bounds(rows: list[list], values: np.ndarray | None = None) -> list[int]:
    """Where each row begins, and the last ends, among all words or among what ``values`` counts per word."""
    ends = np.cumsum([0, *map(len, rows)])
    if values is not None:
        ends = np.append(0, np.cumsum(values))[ends]
    return ends.tolist()
