"""Token ids of a corpus in binary files that a training job can map into memory.

A file holds the documents of a range of ids, in ascending order: one long
array of token ids, and the ends of the documents in it. The ends are
Elias-Fano encoded: their low bits are packed side by side, their high bits
are counts in a bit vector, whose sampled ones make any end quick to find.
That takes about two bits and the low bits for each document, not 64.

Layout, all numbers little-endian::

    8 bytes   magic
    6 x u64   documents, documents without an id, tokens, bytes per token id, least document id, place among the files
    ids       tokens x (2 or 4) bytes, padded to 8
    2 x seq   Elias-Fano sequences: document ends, and document ids less the least one

    sequence: u64 length, u64 low bits, u64 words of high bits, low words, high words, sampled positions
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.pretokens import PretokenEncoder
from ledgerwise.llm.staging import staged
from ledgerwise.llm.text_arrays import rows_of

MAGIC = b"TOKENS01"
FILE_TOKENS = 1 << 22
_SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    """An ascending sequence of numbers from 0 on; equal neighbours are allowed."""

    length: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return EliasFano(0, 0, *(np.zeros(0, np.uint64) for _ in range(3)))
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return EliasFano(n, low_bits, _packed(bits.ravel().astype(np.uint8)), _packed(high), ones[::_SAMPLE].astype(np.uint64))

    def __getitem__(self, i: int) -> int:
        """The number at place ``i``: the i-th one of the high bits is looked for from the sample before it."""
        at, left = int(self.samples[i // _SAMPLE]), i % _SAMPLE
        word, skipped = at // 64, at % 64
        value = int(self.high[word]) >> skipped << skipped
        while (ones := value.bit_count()) <= left:
            left -= ones
            word += 1
            value = int(self.high[word])
        for _ in range(left):
            value &= value - 1
        one = 64 * word + (value & -value).bit_length() - 1
        return (one - i) << self.low_bits | self._low(i)

    def _low(self, i: int) -> int:
        if not self.low_bits:
            return 0
        word, skipped = divmod(i * self.low_bits, 64)
        both = int(self.low[word]) | (int(self.low[word + 1]) << 64 if word + 1 < len(self.low) else 0)
        return both >> skipped & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(_bits(self.high))[: self.length] - np.arange(self.length)
        low = _bits(self.low)[: self.length * self.low_bits].reshape(self.length, self.low_bits)
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (ones.astype(np.uint64) << np.uint64(self.low_bits)) + (low * weights).sum(1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        head = np.array([self.length, self.low_bits, len(self.high)], "<u8")
        return b"".join(x.astype("<u8").tobytes() for x in (head, self.low, self.high, self.samples))

    @staticmethod
    def read(words: np.ndarray) -> tuple["EliasFano", np.ndarray]:
        """The sequence at the start of these 64-bit words, and the words after it."""
        n, low_bits, highs = (int(x) for x in words[:3])
        ends = np.cumsum([3, -(-n * low_bits // 64), highs, -(-n // _SAMPLE)])
        low, high, samples = (words[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        return EliasFano(n, low_bits, low, high, samples), words[ends[-1] :]


def _packed(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint8)
    padded[: len(bits)] = bits
    return np.packbits(padded, bitorder="little").view("<u8").astype(np.uint64)


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little")


@dataclass(frozen=True)
class TokenFile:
    """A file's documents: token ids, document ends and document ids (null ids come first)."""

    tokens: np.ndarray
    ends: EliasFano
    ids: EliasFano
    least_id: int
    without_id: int
    place: int

    @staticmethod
    def write(doc_ids: list[int | None], documents: list[np.ndarray], place: int = 0) -> bytes:
        known = np.array([x for x in doc_ids if x is not None], np.int64)
        ends = np.cumsum([len(d) for d in documents], dtype=np.int64)
        n = int(ends[-1]) if len(ends) else 0
        width = 2 if max((int(d.max()) for d in documents if len(d)), default=0) < 1 << 16 else 4
        least = int(known[0]) if len(known) else 0
        head = np.array([len(doc_ids), len(doc_ids) - len(known), n, width, least, place], "<i8")
        ids = (d.astype(f"<u{width}").tobytes() for d in documents)  # converted one by one to hold them once
        less = EliasFano.of((known - least).astype(np.uint64))
        return b"".join((MAGIC, head.tobytes(), *ids, bytes(-n * width % 8), EliasFano.of(ends).to_bytes(), less.to_bytes()))

    @staticmethod
    def read(content: bytes | memoryview) -> "TokenFile":
        if bytes(content[:8]) != MAGIC:
            raise ValueError("this is no token file")
        _, without, n, width, least, place = (int(x) for x in np.frombuffer(content, "<i8", 6, 8))
        tokens = np.frombuffer(content, f"<u{width}", n, 56)
        after = 56 + -(-n * width // 8) * 8
        words = np.frombuffer(content, "<u8", (len(content) - after) // 8, after)
        ends, words = EliasFano.read(words)
        return TokenFile(tokens, ends, EliasFano.read(words)[0], least, without, place)

    def document(self, i: int) -> np.ndarray:
        """The token ids of the i-th document."""
        return self.tokens[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_id(self, i: int) -> int | None:
        """The id of the i-th document."""
        return None if i < self.without_id else self.ids[i - self.without_id] + self.least_id


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def library_encoder(tokenizer_json: str) -> PretokenEncoder:
    """Encode with the model of a byte-level tokenizer; special tokens in a text are ordinary text."""
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(tokenizer_json).model, str.maketrans(_byte_letters())

    def encode_new(words: list[str], _: np.ndarray) -> Iterator[list[int]]:
        for word in words:
            shown = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(letters)
            yield [token.id for token in model.tokenize(shown)]

    return PretokenEncoder.shared(str(hash(tokenizer_json)), encode_new)


def check_byte_level(tokenizer_json: str) -> None:
    """Refuse a tokenizer that does more than split pre-tokens and encode their bytes."""
    told = json.loads(tokenizer_json)
    before = told.get("pre_tokenizer") or {}
    if told.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError("only byte-level tokenizers without normalisation or added prefix are supported")


def whole_documents(encoder: PretokenEncoder, texts: Iterable[str | None], end_token: int) -> Iterator[np.ndarray]:
    """The token ids of each text in turn, with the end token."""
    current, parts = 0, []
    for row, ids in encoder(texts):
        if row != current:
            yield np.append(np.concatenate(parts), np.uint32(end_token))
            current, parts = row, []
        parts.append(ids)
    if parts:
        yield np.append(np.concatenate(parts), np.uint32(end_token))


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    path: str,
    end_token: int,
    text: str = "text",
    key: str = "doc_id",
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Encode every whole text and write the files of ``path``, a folder that does not exist yet.

    Documents are ordered by ``key``; null keys come first, and rows that
    share a key stand side by side. Each document ends with ``end_token``; a
    null or empty text has nothing else. A file is closed once it holds
    ``file_tokens`` ids. Spark's text writer puts the bytes in place (and a
    line feed after them, which readers ignore), so any file system that Spark
    knows will do, and a lost task leaves nothing behind.
    """
    check_byte_level(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer_json), TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        documents: list[np.ndarray] = []
        size = 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for doc_id, tokens in zip(keys, whole_documents(encoder, rows_of(batch.column(1)), end_token), strict=True):
                ids.append(doc_id)
                documents.append(tokens)
                size += len(tokens)
                if size >= file_tokens:
                    yield _one_row(TokenFile.write(ids, documents, part))
                    ids, documents, size, part = [], [], 0, part + 1
        if ids:
            yield _one_row(TokenFile.write(ids, documents, part))

    order = [F.col(key), F.xxhash64(text)]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col(key).cast("long"), text)
    files = rows.mapInArrow(run, "content binary").select(F.col("content").cast("string").alias("value"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def _one_row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is the unsigned crc32 of the document's ids as little-endian
    unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file, rows, start = TokenFile.read(content.as_buffer()), [], 0
                for i in range(file.ends.length):
                    tokens = file.document(i)
                    rows.append((file.place, file.doc_id(i), start, len(tokens), zlib.crc32(tokens.astype("<u4"))))
                    start += len(tokens)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["place", "doc_id", "start_in_file", "n_tokens", "ids_crc32"])

    found = files.mapInArrow(documents, "place long, doc_id long, start_in_file long, n_tokens long, ids_crc32 long")
    rows = staged(found, "token_documents")
    # One row per file: few enough to be summed up in one task.
    before = F.sum("size").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy("place").agg(F.sum("n_tokens").alias("size")).select("place", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(offsets, "place").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
