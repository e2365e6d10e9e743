"""Encode texts word by word, each different word once."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable

import numpy as np


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordIds:
    """The ids of words met so far in a task.

    ``encode`` gives the ids of a list of words, one after the other, and the
    number of ids of each word.  Past ``most`` different words the memory starts
    anew, so it stays bounded on any corpus.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 600_000) -> None:
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.numbers = defaultdict(itertools.count().__next__)
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def texts(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the number of ids of each; texts come as lists of words."""
        if len(self.numbers) > self.most:
            self._forget()
        words = [w for text in split for w in text]
        codes = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > len(self.lengths):
            ids, lengths = self.encode(list(itertools.islice(self.numbers, len(self.lengths), None)))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[codes]
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum([len(text) for text in split], dtype=np.int64)]]
        return gather(self.ids, starts[codes], lengths), np.diff(ends)
