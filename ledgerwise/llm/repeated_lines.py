"""Removal of text that documents share, by lines and by sentences.

Every line and every sentence is normalised and hashed, the digests are
grouped over the whole corpus, and the first document that has one keeps it.
Elsewhere it is a repeat. A repeated line goes by itself. Sentences within a
line also repeat by chance, so they only go where repeats stand side by side
and make up a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.staging import staged
from ledgerwise.llm.text_arrays import rows_of

PASSAGE_WORDS = 30
LINE_WORDS = 3
_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*\s+(?=\S)|[。！？][」』”’）]*\s*(?=[^\s。！？])")
_REMOVED = "array<struct<number:int,start:int,end:int>>"


class Unit(NamedTuple):
    """A sentence, a line, or both; ``number`` counts lines, ``start`` and ``end`` are offsets in the text."""

    number: int
    start: int
    end: int
    words: list[str]
    sentence: bool
    line: bool


def units_of(text: str) -> Iterator[Unit]:
    """The sentences of each line that has words, and after them the line if it has more than one."""
    at = 0
    for number, line in enumerate(text.split("\n")):
        if words := line.lower().split():
            ends = [m.end() for m in _SENTENCE_END.finditer(line)]
            if not ends:
                yield Unit(number, at, at + len(line), words, True, True)
            else:
                for start, end in zip([0, *ends], [*ends, len(line)], strict=True):
                    yield Unit(number, at + start, at + end, line[start:end].lower().split(), True, False)
                yield Unit(number, at, at + len(line), words, False, True)
        at += len(line) + 1


def unit_digests(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(doc, version, unit, digest) for each line and sentence.

    ``doc`` and ``version``, a hash of the text, name the document; ``unit``
    is the place in ``units_of``. The 128-bit digest ignores case and the
    amount of white space.
    """
    schema = T.StructType([T.StructField("doc", docs.schema[key].dataType), *T.StructType.fromDDL("version long, unit int, digest binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of: list[int] = []
            units: list[int] = []
            digests: list[bytes] = []
            for row, text in enumerate(rows_of(batch.column(2))):
                for n, unit in enumerate(units_of(text or "")):
                    of.append(row)
                    units.append(n)
                    digests.append(xxhash.xxh3_128_digest(" ".join(unit.words).encode("utf-8", "surrogatepass")))
            names = (batch.column(c).take(pa.array(of, pa.int32())) for c in (0, 1))
            yield pa.RecordBatch.from_arrays([*names, pa.array(units, pa.int32()), pa.array(digests, pa.binary())], schema.names)

    return docs.select(F.col(key), F.xxhash64(text), F.col(text)).mapInArrow(run, schema)


def repeated_units(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc, version, repeats): the units of each document that are not the first with their digest.

    The order is that of ``key`` and then of the text; null keys come last.
    """
    units = staged(unit_digests(docs, text, key), "units")
    place = F.struct(F.col("doc").isNull().alias("unknown"), "doc", "version", "unit")
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = staged(firsts.filter("n > 1").select("digest", "first"), "unit_firsts")
    repeats = units.join(firsts, "digest").filter(place != F.col("first"))
    return repeats.groupBy("doc", "version").agg(F.collect_set("unit").alias("repeats"))


def cut_repeats(text: str, repeats: set[int], passage_words: int, line_words: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without its repeated lines and passages, and (number, start, end) of each part of a line that is gone.

    A line that goes as a whole takes its line feed along.
    """
    gone: list[Unit] = []
    passage: list[Unit] = []

    def close_passage() -> None:
        if sum(len(u.words) for u in passage) >= passage_words:
            gone.extend(passage)
        passage.clear()

    for n, unit in enumerate(units_of(text)):
        if n in repeats and unit.line and len(unit.words) >= line_words:
            gone.append(unit)
        if unit.sentence:
            if n in repeats:
                passage.append(unit)
            else:
                close_passage()
    close_passage()

    removed: list[tuple[int, int, int]] = []
    for number, start, end in sorted({u[:3] for u in gone}):
        if removed and removed[-1][0] == number and start <= removed[-1][2]:
            _, start, before = removed.pop()
            end = max(end, before)
        removed.append((number, start, end))
    lines, at, kept = "\n" + text, 0, []
    for _, start, end in removed:
        whole = lines[start] == "\n" and lines[end + 1 : end + 2] in ("", "\n")
        kept.append(lines[at : start if whole else start + 1])
        at = end + 1
    return "".join([*kept, lines[at:]])[1:], removed


def without_repeated_passages(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    passage_words: int = PASSAGE_WORDS,
    line_words: int = LINE_WORDS,
) -> DataFrame:
    """``docs`` with the repeated lines and passages taken out of its texts, and the column ``removed``.

    A repeated line goes if it has ``line_words`` words, as shorter ones repeat
    by chance. Repeated sentences that follow each other, also across lines, go
    if they have ``passage_words`` words together. ``removed`` lists what is
    gone, each part with the number of its line and its start and end in the
    original text; it is empty for an unchanged document. Null and empty texts
    stay as they are. Rows that repeat both the key and the text are one
    document and are treated alike.
    """
    same = F.col(f"docs.`{key}`").eqNullSafe(F.col("units.doc")) & (F.xxhash64(f"docs.`{text}`") == F.col("units.version"))
    kept = [f for f in docs.schema if f.name.lower() != "removed"]
    at = [f.name for f in kept].index(text)
    schema = T.StructType([*kept, *T.StructType.fromDDL(f"removed {_REMOVED}")])
    part = pa.struct([pa.field(n, pa.int32()) for n in ("number", "start", "end")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str | None] = []
            removed: list[list[dict]] = []
            for old, repeats in zip(rows_of(batch.column(at)), batch.column(len(kept)), strict=True):
                new, gone = cut_repeats(old, set(repeats.as_py()), passage_words, line_words) if repeats.is_valid else (None, [])
                texts.append(new if gone else None)
                removed.append([dict(zip(("number", "start", "end"), g, strict=True)) for g in gone])
            columns = batch.columns[: len(kept)]
            columns[at] = pc.coalesce(pa.array(texts, columns[at].type), columns[at])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.list_(part))], schema.names)

    joined = docs.alias("docs").join(repeated_units(docs, text, key).alias("units"), same, "left")
    return joined.select(*(F.col(f"docs.`{f.name}`") for f in kept), "units.repeats").mapInArrow(run, schema)
