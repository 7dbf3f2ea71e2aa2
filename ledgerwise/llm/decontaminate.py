"""Benchmark passages in training texts, found by a prefix-filtered containment join.

A benchmark item is cut into windows of ten words (a shorter item is one
window). A document contains a window only if it contains all of the window's
shingles, so looking for one of them is enough: the rarest in the corpus, the
window's prefix. Documents and windows meet on that shingle alone; bounds on
position and length drop windows that would reach beyond the document, and the
words themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.bit_filter import bit_filter, passes
from ledgerwise.llm.staging import staged
from ledgerwise.llm.text_arrays import rows_of, sequence_hashes, words_of

WINDOW = 10
SHINGLE = 5


_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _is_word(codes: np.ndarray) -> np.ndarray:
    """Words are runs of letters and digits, and of everything outside of ASCII."""
    return (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))


def _words(text: str, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    return [text[a:b].translate(_LOWER) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def benchmark_windows(items: DataFrame, text: str, item: str) -> DataFrame:
    """(item_id, window, n_words, tokens): every window of every item, with its shingles' hashes in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows, sizes, tokens = [], [], [], []
            for item_id, (text, hashes, starts, ends) in zip(
                batch.column(0).to_pylist(), words_of(rows_of(batch.column(1)), _is_word), strict=True
            ):
                n, words = min(WINDOW, len(hashes)), _words(text, starts, ends)
                shingles = sequence_hashes(hashes, min(SHINGLE, n)).view(np.int64)
                for at in range(len(words) - n + 1 if n else 0):
                    ids.append(item_id)
                    windows.append(" ".join(words[at : at + n]))
                    sizes.append(n)
                    tokens.append(shingles[at : at + n - min(SHINGLE, n) + 1])
            columns = [pa.array(ids, pa.string()), pa.array(windows, pa.string()), pa.array(sizes, pa.int32())]
            columns.append(pa.array(tokens, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "window", "n_words", "tokens"])

    rows = items.select(F.col(item).cast("string"), text)
    return rows.mapInArrow(run, "item_id string, window string, n_words int, tokens array<long>")


def _hits(hashes: np.ndarray, sizes: list[int], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's shingles that pass the filter."""
    tokens, places = [], []
    for size in sizes:
        found = sequence_hashes(hashes, size)
        at = np.flatnonzero(passes(known, found))
        tokens.append(found[at].view(np.int64))
        places.append(at)
    return np.concatenate(tokens), np.concatenate(places)


def shingle_counts(docs: DataFrame, text: str, sizes: list[int], known: np.ndarray) -> DataFrame:
    """How often each shingle that passes the filter stands in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hits(w[1], sizes, known)[0] for w in words_of(rows_of(batch.column(0)), _is_word)]
            tokens, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "n"])

    return docs.select(text).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def scan_documents(docs: DataFrame, text: str, sizes: list[int], known: np.ndarray) -> DataFrame:
    """The other columns of ``docs``, a number for each row, and where its text has shingles that pass the filter.

    ``candidates`` holds, for each, the shingle's hash, its place, and the
    words around it that a window with this shingle could cover.
    """
    reach = WINDOW - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            counts, found = [], []
            for text, hashes, starts, ends in words_of(rows_of(batch.column(len(batch.schema) - 1)), _is_word):
                counts.append(len(hashes))
                rows = []
                for token, at in zip(*(x.tolist() for x in _hits(hashes, sizes, known)), strict=True):
                    first, last = max(0, at - reach), min(len(hashes), at + reach + 1)
                    words = _words(text, starts[first:last], ends[first:last])
                    rows.append({"token": token, "place": at, "first": first, "words": words})
                found.append(rows)
            numbers = np.arange(number, number + len(counts))
            number += len(counts)
            columns = [*batch.columns[:-1], pa.array(numbers), pa.array(counts, pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    kind = pa.list_(pa.struct({"token": pa.int64(), "place": pa.int32(), "first": pa.int32(), "words": pa.list_(pa.string())}))
    new = "row_number long, n_words long, candidates array<struct<token: long, place: int, first: int, words: array<string>>>"
    others = docs.drop(text)
    schema = T.StructType([*others.schema, *T.StructType.fromDDL(new)])
    return docs.select(*others.columns, text).mapInArrow(run, schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_text: str = "text",
    item: str = "item_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to the columns ``keep`` (default: all) what each document shares with the benchmark.

    ``n_words`` counts its words, ``n_hit`` those inside of an occurrence of a
    window, ``items`` lists the ids of the items with such windows, sorted as
    strings. Null and empty texts have no words, and an item without words has
    no window. An item whose id is null counts for ``n_hit`` but is not
    listed. Each input row gives one row, repeated ones too; kept columns with
    the names of new ones are left out.
    """
    new = {"n_words", "n_hit", "items"}
    kept = [c for c in keep or docs.columns if c.lower() not in new]
    windows = staged(benchmark_windows(benchmark, item_text, item), "benchmark_windows")
    tokens = windows.select("n_words", F.explode("tokens").alias("token"))
    sizes = [r[0] for r in tokens.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect()]  # 1 to SHINGLE
    sizes = sizes or [SHINGLE]
    counts = shingle_counts(docs, text, sizes, bit_filter(tokens.select("token")))

    each = windows.select("item_id", "window", "n_words", F.posexplode("tokens").alias("offset", "token"))
    ranked = each.join(counts, "token", "left").groupBy("item_id", "window", "n_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("rarest")
    )
    # A window with a shingle that no document has can't occur.
    prefixes = staged(
        ranked.filter("rarest.n > 0").select("item_id", "window", "n_words", "rarest.token", "rarest.offset"),
        "benchmark_prefixes",
    )
    # Kept columns travel in one of their own, where their names can't clash.
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col(f"`{text}`").alias("text"))
    scanned = staged(scan_documents(texts, "text", sizes, bit_filter(prefixes.select("token"))), "benchmark_candidates")

    candidate = scanned.filter(F.size("candidates") > 0).select(
        "row_number", F.col("n_words").alias("doc_words"), F.explode("candidates").alias("c")
    )
    start = F.col("place") - F.col("offset")
    found = (
        candidate.select("row_number", "doc_words", "c.*")
        .join(prefixes, "token")
        .filter((start >= 0) & (start + F.col("n_words") <= F.col("doc_words")))
        .filter(F.array_join(F.slice("words", start - F.col("first") + 1, F.col("n_words")), " ") == F.col("window"))
        .select("row_number", "item_id", start.alias("start"), (start + F.col("n_words")).alias("end"))
    )
    # Words covered by several windows count once: each window adds what lies beyond all earlier ones.
    reached = F.max("end").over(
        Window.partitionBy("row_number").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = found.groupBy("row_number", "start", "end").agg(F.collect_set("item_id").alias("ids"))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))))
    hits = (
        covered.select("row_number", "ids", fresh.alias("fresh"))
        .groupBy("row_number")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    )
    return scanned.join(hits, "row_number", "left").select(
        *(F.col(f"kept.`{c}`") for c in kept),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
