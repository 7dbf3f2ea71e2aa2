"""Byte-level BPE with rank files: encoding and decoding.

Encoding looks a pre-token up in two tiers. A minimal perfect hash over the
vocabulary resolves whole pre-tokens that are tokens themselves. The others
are merged byte by byte: a heap hands out the pair of neighbours with the
lowest rank, links between the bytes keep the neighbours.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwise.llm.mapping import with_text_columns
from ledgerwise.llm.pretokens import PretokenEncoder
from ledgerwise.llm.text_arrays import code_points, gathered, mixed, span_hashes


class PerfectHash:
    """A minimal perfect hash: n keys of 64 bits to n slots, without gaps.

    Keys are grouped into buckets. The largest bucket first, each gets the
    first displacement that sends its keys to free slots; a bucket with a
    single key gets a free slot itself, stored as a negative number.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        n = max(1, len(keys))
        self.displacement = np.zeros(max(1, n // 3), np.int64)
        self.keys, self.values = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        free = np.ones(n, bool)
        bucket = (keys % np.uint64(len(self.displacement))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, starts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
        singles = []
        for k in np.argsort(-sizes, kind="stable").tolist():
            rows = order[starts[k] : starts[k] + sizes[k]]
            if len(rows) == 1:
                singles.append((found[k], rows[0]))
                continue
            step, width = 0, 8
            while True:  # try more and more displacements at a time
                slots = self._slots(keys[rows], np.arange(step, step + width)[:, None])
                fits = free[slots].all(1)
                for i in np.flatnonzero(fits).tolist():
                    if len(set(slots[i].tolist())) == len(rows):
                        break
                else:
                    step, width = step + width, min(4096, 4 * width)
                    continue
                self._put(found[k], step + i, slots[i], keys[rows], values[rows], free)
                break
        for (at, row), slot in zip(singles, np.flatnonzero(free), strict=False):
            self._put(at, -1 - slot, slot, keys[row], values[row], free)

    def _slots(self, keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
        moved = mixed(keys + np.asarray(steps).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        return (moved % np.uint64(len(self.keys))).astype(np.int64)

    def _put(self, bucket, step, slots, keys, values, free) -> None:
        self.displacement[bucket] = step
        self.keys[slots], self.values[slots], free[slots] = keys, values, False

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for keys that were not given."""
        steps = self.displacement[(keys % np.uint64(len(self.displacement))).astype(np.int64)]
        slots = np.where(steps < 0, -1 - steps, self._slots(keys, np.maximum(steps, 0)))
        return np.where(self.keys[slots] == keys, self.values[slots], -1)


@dataclass
class ByteBpe:
    """``ranks`` maps the bytes of each token to its id, which is also its rank among merges."""

    ranks: dict[bytes, int]

    @staticmethod
    def from_file(path: str) -> "ByteBpe":
        """Read a rank file: on each line a token in base64, a space and its rank."""
        with open(path, "rb") as lines:
            return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_words": self._words, "_key": self._key}

    @cached_property
    def _key(self) -> str:
        return hashlib.sha256(repr(sorted(self.ranks.items())).encode()).hexdigest()

    @cached_property
    def _words(self) -> PerfectHash:
        """The tokens that are whole UTF-8 strings, by the hash that pre-tokens get."""
        texts, ids = [], []
        for token, rank in self.ranks.items():
            try:
                texts.append(token.decode())
            except UnicodeDecodeError:
                continue
            ids.append(rank)
        codes, starts = code_points(texts)
        return PerfectHash(span_hashes(codes, starts[:-1], starts[1:]), np.array(ids, np.int64))

    @cached_property
    def _encoder(self) -> PretokenEncoder:
        return PretokenEncoder.shared(self._key, self._encode_new)

    @cached_property
    def _token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, and where each id starts."""
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)])
        return np.frombuffer(b"".join(tokens), np.uint8), starts

    def merge(self, word: bytes) -> list[int]:
        """The ids that byte-pair merging leaves of ``word``."""
        ranks, n = self.ranks, len(word)
        end = list(range(1, n + 1))  # where the part that starts here ends
        before = list(range(-1, n - 1))
        pair = [ranks.get(word[i : i + 2], -1) for i in range(n - 1)]  # what each part forms with the next
        pair.append(-1)
        heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), n)
            if pair[left] != rank:
                continue  # one of the two has been merged with another since
            right = end[left]
            end[left] = after = end[right]
            pair[right] = pair[left] = -1
            if after < n:
                before[after] = left
                if (rank := ranks.get(word[left : end[after]], -1)) >= 0:
                    pair[left] = rank
                    heappush(heap, rank * n + left)
            if left:
                first = before[left]
                pair[first] = rank = ranks.get(word[first:after], -1)
                if rank >= 0:
                    heappush(heap, rank * n + first)
        out, at = [], 0
        while at < n:
            out.append(ranks[word[at : end[at]]])
            at = end[at]
        return out

    def _encode_new(self, words: list[str], hashes: np.ndarray) -> Iterable[list[int]]:
        whole = self._words.get(hashes).tolist()
        for word, token in zip(words, whole, strict=True):
            yield [token] if token >= 0 else self.merge(word.encode("utf-8", "surrogatepass"))

    def encode_parts(self, texts: Iterable[str | None]) -> Iterable[tuple[int, np.ndarray]]:
        """(row number, ids) of consecutive parts of the texts."""
        return self._encoder(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        every, starts = self._token_bytes
        at = ids.astype(np.int64)
        return every[gathered(starts[at], starts[at + 1] - starts[at])].tobytes()


def encode_texts(docs: DataFrame, bpe: ByteBpe, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` to the columns ``keep`` (default: all).

    ``lossless`` tells whether the decoded ids are the text again; null counts
    as empty.
    """

    def compute(texts: Iterable[str | None]) -> list:
        texts = list(texts)
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        for row, ids in bpe.encode_parts(texts):
            parts[row].append(ids)
        whole = [np.concatenate(p) for p in parts]
        same = [bpe.decode(ids) == (t or "").encode("utf-8", "surrogatepass") for ids, t in zip(whole, texts, strict=True)]
        sizes = np.array([len(ids) for ids in whole], np.int64)
        flat = np.concatenate([*whole, np.zeros(0, np.uint32)]).astype(np.int32)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, flat), sizes, pa.array(same, pa.bool_())]

    new = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_text_columns(docs, text, keep or docs.columns, new, compute)


def encoding_digests(docs: DataFrame, bpe: ByteBpe, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode each text, decode the ids again, and add what identifies both.

    The new columns are ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded bytes, which are the text's UTF-8). Null counts as empty.
    """

    def compute(texts: Iterable[str | None]) -> list:
        texts = list(texts)
        sizes = np.zeros(len(texts), np.int64)
        encoded, decoded = ([hashlib.sha256() for _ in texts] for _ in range(2))
        for row, ids in bpe.encode_parts(texts):
            sizes[row] += len(ids)
            encoded[row].update(ids.astype("<u4").tobytes())
            decoded[row].update(bpe.decode(ids))
        return [sizes, *(pa.array([x.hexdigest() for x in of], pa.string()) for of in (encoded, decoded))]

    new = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_text_columns(docs, text, keep or docs.columns, new, compute)
