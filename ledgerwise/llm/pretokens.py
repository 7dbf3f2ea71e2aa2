"""Splitting texts into pre-tokens, and encoding each different pre-token once.

Byte-level BPE never merges across pre-tokens: an optional space with the
letters, digits or other characters that follow it, a contraction such as
``'ll``, or white space. A corpus repeats most of its pre-tokens all the time,
so texts are split with array operations, and only pre-tokens that a task has
not met yet go to an encoder.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import regex

from ledgerwise.llm.text_arrays import CHUNK_CHARS, CUT, chunks_of, code_points, gathered, span_hashes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Letters after an apostrophe that form a pre-token with it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _kinds() -> np.ndarray:
    table = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
    return table


def split_points(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where the pre-tokens start; ``breaks`` are the starts of the texts."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _kinds()[codes]
    text_start = np.zeros(n + 1, bool)
    text_start[breaks] = True
    start = text_start[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands apart from a longer run;
    # if it is a plain space, it belongs to what follows.
    last_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~text_start[1:n])
    start[last_space] = True
    start[last_space[codes[last_space] == 32] + 1] = False
    quotes = np.flatnonzero(start & (codes == 39))
    for ending in CONTRACTIONS:
        at = quotes[quotes + len(ending) < n]
        fits = np.ones(len(at), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (codes[at + k] == ord(letter)) & ~text_start[at + k]
        at = at[fits]
        start[at + 1] = False
        start[(rest := at + len(ending) + 1)[rest < n]] = True
    return np.flatnonzero(start)


EncodeNew = Callable[[list[str], np.ndarray], Iterable[Iterable[int]]]
Split = Callable[[np.ndarray, np.ndarray], np.ndarray]
_shared: dict[str, "PretokenEncoder"] = {}


class PretokenEncoder:
    """Token ids of whole texts, from a function that encodes single pre-tokens.

    ``encode_new`` gets different pre-tokens and their hashes and returns the
    ids of each. They are remembered, up to ``capacity`` pre-tokens at a time.
    ``split`` tells where pre-tokens start, ``cut`` where long texts may be cut.
    """

    def __init__(
        self, encode_new: EncodeNew, split: Split = split_points, cut: re.Pattern = CUT, capacity: int = 800_000
    ):
        self._encode_new = encode_new
        self._split, self._cut = split, cut
        self._capacity = capacity
        self._forget()

    @classmethod
    def shared(cls, key: str, encode_new: EncodeNew, split: Split = split_points, cut: re.Pattern = CUT) -> "PretokenEncoder":
        """This process's encoder for the vocabulary ``key``, so that a worker's next task knows its pre-tokens."""
        if key not in _shared:
            _shared.clear()
            _shared[key] = cls(encode_new, split, cut)
        return _shared[key]

    def _forget(self) -> None:
        self._index: dict[int, int] = {}
        self._ids, self._starts = array("I"), array("q", [0])

    def _places(self, hashes: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of different pre-tokens are remembered, after encoding the new ones."""
        if len(self._index) > self._capacity:
            self._forget()
        index, keys = self._index, hashes.tolist()
        places = list(map(index.get, keys))
        new = [i for i, place in enumerate(places) if place is None]
        found = self._encode_new([text[starts[i] : ends[i]] for i in new], hashes[new])
        for i, ids in zip(new, found, strict=True):
            places[i] = index[keys[i]] = len(self._starts) - 1
            self._ids.extend(ids)
            self._starts.append(len(self._ids))
        return np.array(places, np.int64)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """(row number, ids) of consecutive parts of the texts; each row comes at least once."""
        for rows, pieces in chunks_of(texts, 2 * CHUNK_CHARS, self._cut):
            codes, breaks = code_points(pieces)
            starts = self._split(codes, breaks)
            ends = np.append(starts[1:], len(codes))[: len(starts)]
            hashes, first, which = np.unique(
                span_hashes(codes, starts, ends), return_index=True, return_inverse=True
            )
            places = self._places(hashes, "".join(pieces), starts[first], ends[first])[which]
            at = np.frombuffer(self._starts, np.int64)
            sizes = at[places + 1] - at[places]
            ids = np.frombuffer(self._ids, np.uint32)[gathered(at[places], sizes)] if len(places) else np.zeros(0, np.uint32)
            del at  # a view would keep the store from growing
            bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, breaks)].tolist()
            for k, row in enumerate(rows.tolist()):
                yield row, ids[bounds[k] : bounds[k + 1]]
