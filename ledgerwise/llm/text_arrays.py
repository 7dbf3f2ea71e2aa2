"""Whole texts as numpy arrays: code points, word spans and rolling hashes.

The corpus operators run inside ``mapInArrow`` tasks. They look at every
character, so they work on arrays of many texts at once rather than on one
text at a time. Memory stays bounded by ``CHUNK_CHARS``: long texts are cut
into pieces, always in front of white space that follows other characters,
where neither a word nor a pre-token can be interrupted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_CHARS = 1 << 19
LONG_SPAN = 512
CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])[ \t\n\r]")
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def rows_of(column: pa.Array | pa.ChunkedArray, size: int = 512) -> Iterator[str | None]:
    """The texts of an Arrow column, turned into Python strings a few rows at a time."""
    for at in range(0, len(column), size):
        yield from column.slice(at, size).to_pylist()


def pieces_of(text: str, limit: int = CHUNK_CHARS, cut: re.Pattern = CUT) -> Iterator[str]:
    """``text`` in consecutive pieces that start where ``cut`` matches (the first one excepted)."""
    at = 0
    while len(text) - at > limit and (found := cut.search(text, at + limit)):
        yield text[at : found.start()]
        at = found.start()
    yield text[at:] if at else text


def chunks_of(
    texts: Iterable[str | None], limit: int = CHUNK_CHARS, cut: re.Pattern = CUT
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(row numbers, pieces) of about ``limit`` characters; a null text is an empty one."""
    rows: list[int] = []
    pieces: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for piece in pieces_of(text or "", limit, cut):
            rows.append(row)
            pieces.append(piece)
            size += len(piece)
            if size >= limit:
                yield np.array(rows, np.int64), pieces
                rows, pieces, size = [], [], 0
    if pieces:
        yield np.array(rows, np.int64), pieces


def code_points(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all pieces, and where each piece starts (with the end as last entry)."""
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])


def spans(inside: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run also ends at every break."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = breaks[(breaks > 0) & (breaks < len(inside))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points, the same wherever the span stands.

    A polynomial modulo 2**64 can't tell some regular texts of 1,024 letters
    apart, so long spans are hashed by their bytes.
    """
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(_BASE, len(codes)), out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(codes) + 1)[starts])
    for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(codes[starts[i] : ends[i]].astype("<u4").tobytes())
    return hashes


def sequence_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive item hashes."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(_BASE, length + 1)[1:]):
        total += items[k : k + n] * factor
    return mixed(total)


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def lowered(codes: np.ndarray) -> np.ndarray:
    """The code points with A-Z turned into a-z, all others as they are."""
    return codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))


def words_of(
    texts: Iterable[str | None], is_word: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Each text in turn (null as an empty one) with the hashes, starts and ends of its words.

    A-Z is lower-cased before ``is_word`` tells which code points belong to
    words; white space must not. Spans refer to the text as it is.
    """
    current, parts, done = 0, [], 0

    def joined() -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        if len(parts) == 1:
            return parts[0]
        return ("".join(p[0] for p in parts), *(np.concatenate([p[k] for p in parts]) for k in (1, 2, 3)))

    for rows, pieces in chunks_of(texts):
        codes, breaks = code_points(pieces)
        codes = lowered(codes)
        starts, ends = spans(is_word(codes), breaks)
        hashes, cuts = span_hashes(codes, starts, ends), np.searchsorted(starts, breaks)
        for k, (row, piece) in enumerate(zip(rows.tolist(), pieces, strict=True)):
            if row != current:
                yield joined()
                current, parts, done = row, [], 0
            a, b, shift = cuts[k], cuts[k + 1], done - breaks[k]
            parts.append((piece, hashes[a:b], starts[a:b] + shift, ends[a:b] + shift))
            done += len(piece)
    if parts:
        yield joined()
