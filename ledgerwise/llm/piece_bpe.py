"""SentencePiece BPE models: encoding and decoding.

Merging characters in the order of the pieces' scores never needs to be
repeated for each text. The encoding of a prefix is that of a shorter prefix
and one last token, and only one token fits there: it ends where the prefix
ends, and merging it together with the token before it gives back these two.
So an automaton finds the pieces that end at each character, the one that fits
goes into a table, and the ids are read from the table backwards.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwise.llm.mapping import with_text_columns
from ledgerwise.llm.pretokens import PretokenEncoder
from ledgerwise.llm.text_arrays import gathered

SPACE = "▁"  # stands for a space in pieces
_CUT = re.compile(f"(?<=[^ {SPACE}]) ")
_PAIRS = 1_000_000


def word_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where a space follows another character, or a text starts; no piece reaches over such a place."""
    space = (codes == 32) | (codes == ord(SPACE))
    start = np.zeros(len(codes) + 1, bool)
    start[1:-1] = space[1:] & ~space[:-1]
    start[breaks] = True
    return np.flatnonzero(start[:-1])


@dataclass
class PieceBpe:
    """``scores`` has the score and id of each piece, ``first_byte`` the id of the token for byte 0."""

    scores: dict[str, tuple[float, int]]
    first_byte: int
    end_token: int
    key: str

    @staticmethod
    def from_file(path: str) -> "PieceBpe":
        """Read a model file. It has to be a BPE model with byte fallback that takes texts as they are."""
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        with open(path, "rb") as content:
            raw = content.read()
        told, model = ModelProto.FromString(raw), SentencePieceProcessor(model_proto=raw)
        normal = told.normalizer_spec
        if (
            told.trainer_spec.model_type != TrainerSpec.BPE
            or not told.trainer_spec.byte_fallback
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not normal.add_dummy_prefix
            or not normal.escape_whitespaces
        ):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        kinds = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        scores = {p.piece: (p.score, i) for i, p in enumerate(told.pieces) if not any(kind(i) for kind in kinds)}
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("only models whose pieces have spaces at the front alone are supported")
        return PieceBpe(scores, model.piece_to_id("<0x00>"), model.eos_id(), hashlib.sha256(raw).hexdigest())

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("scores", "first_byte", "end_token", "key")}

    @cached_property
    def _ending(self):
        """An automaton that finds all pieces in a text."""
        from ahocorasick import Automaton

        automaton = Automaton()
        for piece in self.scores:
            automaton.add_word(piece, (piece, len(piece)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _encoder(self) -> PretokenEncoder:
        return PretokenEncoder.shared(self.key, lambda words, _: map(self.encode_word, words), word_starts, _CUT)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: the best score first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[pair][0], i) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.scores]
            if not found:
                break
            _, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    @cached_property
    def _compatible(self) -> dict[tuple[str, str], bool]:
        return {}

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before``: merging both together leaves them as they are."""
        if len(self._compatible) >= _PAIRS:
            self._compatible.clear()
        fits = self.merged(before + token) == ([before, token] if before else [token])
        self._compatible[before, token] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """The ids of a text without a leading space of its own."""
        word = word.replace(" ", SPACE)
        if (whole := self.scores.get(word)) and self.fits("", word):
            return [whole[1]]
        last, known = [""] * len(word), self._compatible
        for end, (token, size) in self._ending.iter(word):
            if size == 1 or last[end]:
                continue
            at = end - size
            before = "" if at < 0 else last[at] or word[at]
            fits = known.get((before, token))
            if fits or fits is None and self.fits(before, token):
                last[end] = token
        ids, at = [], len(word) - 1
        while at >= 0:
            token = last[at] or word[at]  # a character that nothing longer fits stands alone
            at -= len(token)
            if token in self.scores:
                ids.append(self.scores[token][1])
            else:
                ids.extend(self.first_byte + b for b in reversed(token.encode("utf-8", "surrogatepass")))
        return ids[::-1]

    def encode_parts(self, texts: Iterable[str | None]) -> Iterable[tuple[int, np.ndarray]]:
        """(row number, ids) of consecutive parts of the texts, without end tokens."""
        return self._encoder(" " + t if t else "" for t in texts)

    @cached_property
    def _token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = {self.first_byte + b: bytes([b]) for b in range(256)}
        tokens |= {i: piece.replace(SPACE, " ").encode() for piece, (_, i) in self.scores.items()}
        return _table(tokens)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 of the text that ``encode_parts`` made these ids of, with its first space; other tokens are empty."""
        return _joined(self._token_bytes, ids)

    @cached_property
    def _digits(self) -> tuple[np.ndarray, np.ndarray]:
        top = max(self.first_byte + 255, self.end_token, *(i for _, i in self.scores.values()))
        return _table({i: b"%d " % i for i in range(top + 1)})

    def listed(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers, each followed by a space."""
        return _joined(self._digits, ids)


def _table(tokens: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and where each id starts."""
    rows = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])


def _joined(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
    every, starts = table
    at = ids.astype(np.int64)
    return every[gathered(starts[at], starts[at + 1] - starts[at])].tobytes()


def piece_digests(docs: DataFrame, bpe: PieceBpe, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode each whole text with an end token, decode the ids again, and add what identifies both.

    The new columns are ``n_tokens``, ``ids_sha256`` (of the decimal ids with
    a space between them) and ``decoded_sha256`` (of the decoded text in
    UTF-8). Null counts as empty, which leaves the end token alone. The
    decoded text is the given one, but for U+2581, which becomes a space. A
    kept column with the name of a new one is left out.
    """

    def compute(texts: Iterable[str | None]) -> list:
        texts = list(texts)
        sizes = np.ones(len(texts), np.int64)
        encoded, decoded = ([hashlib.sha256() for _ in texts] for _ in range(2))
        started = np.zeros(len(texts), bool)
        for row, ids in bpe.encode_parts(texts):
            sizes[row] += len(ids)
            encoded[row].update(bpe.listed(ids))
            part = bpe.decode(ids)
            decoded[row].update(part if started[row] else part[1:])
            started[row] = True
        for digest in encoded:
            digest.update(b"%d" % bpe.end_token)
        return [sizes, *(pa.array([x.hexdigest() for x in of], pa.string()) for of in (encoded, decoded))]

    new = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_text_columns(docs, text, keep or docs.columns, new, compute)
