"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every letter counts with itself, with the character before it, and with both
of its neighbours, hashed into a fixed number of buckets. The model is a
matrix of log-probabilities, buckets by languages, which is small enough to
go to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.mapping import with_text_columns
from ledgerwise.llm.text_arrays import chunks_of, code_points, rows_of

UNDETERMINED = "und"
_SEEDS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, label]`` are log-probabilities, ``prior[label]`` the log share of documents."""

    labels: list[str]
    weights: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_ngrams(texts: Iterable[str | None], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, buckets) of the n-grams of a chunk of texts; buckets has one row per n-gram length."""
    shift = np.uint32(32 - bits)
    for rows, pieces in chunks_of(texts):
        codes, starts = code_points([f" {p.lower()} " for p in pieces])
        letter = _letters()[codes]
        at = np.flatnonzero(letter)
        codes = np.where(letter, codes, np.uint32(0))
        before, here, after = codes[at - 1], codes[at], codes[(at + 1) % max(1, len(codes))]
        one, two = _SEEDS[0] * here, _SEEDS[1] * before + _SEEDS[2] * here
        three = _SEEDS[3] * before + _SEEDS[4] * here + _SEEDS[5] * after
        hashes = np.stack([one, two, three])
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x2C1B3C6D)
        yield rows[np.searchsorted(starts, at, "right") - 1], hashes >> shift


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    max_rows: int = 20_000,
    bits: int = 15,
) -> LanguageModel:
    """Learn from the rows whose label is not null.

    At most about ``max_rows`` of each language are used, chosen by a hash of
    ``key``, so that rare languages count too; one without any letter is left out;
    n-grams are counted by the tasks and summed by Spark, so that only one row
    per language and bucket reaches the driver. Without any labelled row the
    model has no labels, and every text is undetermined.
    """
    rows = docs.select(
        F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(key).alias("pick")
    ).filter("label IS NOT NULL")
    counted = rows.groupBy("label").count().orderBy("label").collect()
    labels, sizes = [r[0] for r in counted], np.array([r[1] for r in counted], float)
    if not labels:
        return LanguageModel([], np.zeros((1 << bits, 0), np.float32), np.zeros(0))
    limits = (np.minimum(1.0, max_rows / sizes) * (1 << 30)).astype(int).tolist()
    limit = F.create_map(*(F.lit(x) for pair in zip(labels, limits, strict=True) for x in pair))[F.col("label")]
    width = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(labels) * width, np.int64)
        index = {name: i for i, name in enumerate(labels)}
        for batch in batches:
            of = np.array([index[x] for x in batch.column(1).to_pylist()], np.int64)
            for at, buckets in letter_ngrams(rows_of(batch.column(0)), bits):
                for part in buckets:
                    found += np.bincount(of[at] * width + part, minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["cell", "n"])

    sums = (
        rows.filter(F.pmod("pick", F.lit(1 << 30)) < limit)
        .select("text", "label")
        .mapInArrow(count, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.zeros(len(labels) * width)
    counts[sums["cell"].to_numpy(np.int64)] = sums["n"].to_numpy()
    counts = counts.reshape(len(labels), width)
    known = counts.any(1)
    labels, sizes, counts = [x for x, k in zip(labels, known, strict=True) if k], sizes[known], counts[known] + 0.5
    weights = np.log(counts / counts.sum(1, keepdims=True))
    return LanguageModel(labels, np.ascontiguousarray(weights.T, np.float32), np.log(sizes / sizes.sum()))


def score_languages(texts: Iterable[str | None], n: int, model: LanguageModel) -> np.ndarray:
    """Probability of each label (columns) for each of ``n`` texts; all zero for a text without letters."""
    total = np.zeros((n, len(model.labels)))
    letters = np.zeros(n, np.int64)
    bits = len(model.weights).bit_length() - 1
    for at, buckets in letter_ngrams(texts, bits):
        if len(at):
            firsts = np.flatnonzero(np.diff(at, prepend=-1))
            for part in buckets:
                total[at[firsts]] += np.add.reduceat(model.weights[part], firsts, axis=0, dtype=np.float64)
            letters[at[firsts]] += np.diff(firsts, append=len(at))
    if not model.labels:
        return total
    total += model.prior
    odds = np.exp(total - total.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True) * (letters > 0)[:, None]


def predict_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to the columns ``keep`` (default: all).

    A text that is null or has no letter gets ``und`` with score 0. An equal
    probability goes to the label that sorts first.
    """
    names = np.array([*model.labels, UNDETERMINED], object)

    def compute(texts: Iterable[str | None]) -> list:
        texts = list(texts)
        chances = score_languages(texts, len(texts), model)
        if not model.labels:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(len(texts))]
        best = chances.argmax(1)
        score = chances[np.arange(len(texts)), best]
        return [pa.array(names[np.where(score > 0, best, len(model.labels))], pa.string()), score]

    return with_text_columns(docs, text, keep or docs.columns, "lang_pred string, score double", compute)
