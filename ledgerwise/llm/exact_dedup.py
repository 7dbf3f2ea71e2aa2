"""Exact deduplication by Grace hashing.

Texts are equal when they are identical without their ASCII white space. Rows
are partitioned by a digest of that content, first among Spark's tasks and,
where a task gets more than its memory holds, again and again into spill
files. What fits is grouped in an open-addressing table that compares whole
contents. Before the shuffle each task merges the copies it has, so a content
that a third of the corpus shares arrives once per task, not once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"
_DIGEST, _ROWS, _CHARS = "text_sha256", "group_size", "_text_chars"
_WAYS, _LEVELS = 16, 24


def text_digest(text: str | Column) -> Column:
    """Lower-case hex SHA-256 of a text without its ASCII white space; null counts as empty."""
    bare = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE, "")
    return F.sha2(bare, 256)


def first_equal(contents: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """For each content the place of the first one that equals it, by open addressing with linear probing."""
    n = len(contents)
    mask = (1 << (2 * n).bit_length()) - 1
    table, owner = np.full(mask + 1, -1, np.int64), np.zeros(n, np.int64)
    slot, pending = (hashes & np.uint64(mask)).astype(np.int64), np.arange(n)
    while len(pending):
        claims = pending[table[slot[pending]] < 0][::-1]
        table[slot[claims]] = claims  # of several claims to a slot, the first row's is written last
        found = table[slot[pending]]
        same = hashes[found] == hashes[pending]
        for i in np.flatnonzero(same & (found != pending)).tolist():
            same[i] = contents[pending[i]] == contents[found[i]]
        owner[pending[same]] = found[same]
        pending = pending[~same]
        slot[pending] = (slot[pending] + 1) & mask
    return owner


def merge_copies(batches: list[pa.RecordBatch], text: str, key: str) -> pa.Table:
    """One row for each content: the longest text, then the smallest key (null last), and the number of rows."""
    table = pa.Table.from_batches(batches)
    if table.num_rows < 2:
        return table
    digests = table.column(_DIGEST).to_pylist()
    texts = table.column(text).cast(pa.binary()).to_pylist()
    contents = [(t or b"").translate(None, WHITE_SPACE.encode()) for t in texts]
    owner = first_equal(contents, np.array([int(d[:16], 16) for d in digests], np.uint64))
    ranked = pa.table({"owner": owner, "chars": table.column(_CHARS), "key": table.column(key)})
    order = [("owner", "ascending"), ("chars", "descending"), ("key", "ascending")]
    places = pc.sort_indices(ranked, sort_keys=order, null_placement="at_end").to_numpy()
    best = places[np.flatnonzero(np.diff(owner[places], prepend=-1))]
    rows = np.bincount(owner, table.column(_ROWS).to_numpy(), len(owner)).astype(np.int64)
    return table.take(best).set_column(table.schema.get_field_index(_ROWS), _ROWS, pa.array(rows[owner[best]]))


def grace_merge(
    batches: Iterable[pa.RecordBatch], text: str, key: str, memory: int, level: int = 0
) -> Iterator[pa.RecordBatch]:
    """Merge copies among any number of rows, holding about ``memory`` bytes of them at a time.

    Rows that exceed it even without their copies are dealt out to spill files
    by their digest, and each file is merged in the same way. The files are
    scratch space of the running task: nameless, gone with it, never read by
    another one.
    """
    held: list[pa.RecordBatch] = []
    spills: list[tuple] = []
    size = 0

    def spill() -> None:
        merged = merge_copies(held, text, key)
        way = np.array([int(d[16 + level], 16) for d in merged.column(_DIGEST).to_pylist()])
        if not spills:
            for _ in range(_WAYS):
                file = TemporaryFile()
                options = pa.ipc.IpcWriteOptions(compression="lz4")
                spills.append((file, pa.ipc.new_stream(file, merged.schema, options=options)))
        for k, (_, writer) in enumerate(spills):
            writer.write_table(merged.filter(pa.array(way == k)))
        held.clear()

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > memory:
            merged = merge_copies(held, text, key)
            held[:] = merged.to_batches()
            size = merged.nbytes
            if spills or (size > memory // 2 and merged.num_rows > 1 and level < _LEVELS):
                spill()
                size = 0
    if not spills:
        if held:
            yield from merge_copies(held, text, key).to_batches()
        return
    if held:
        spill()
    for file, writer in spills:
        writer.close()
        file.seek(0)
        with file, pa.ipc.open_stream(file) as reader:
            yield from grace_merge(reader, text, key, memory, level + 1)


def distinct_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", memory: int = 64 << 20) -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns.

    Of equal texts the row with the most code points stays, then the one with
    the smallest key; null keys come last, and of rows that are alike in all
    that, any one stays. Null and empty texts and those of white space alone
    are equal. ``group_size`` counts the rows that had the text, and
    ``text_sha256`` is its digest; columns of ``docs`` with these names are
    replaced.
    """
    added = T.StructType.fromDDL(f"{_DIGEST} string, {_ROWS} long, {_CHARS} int")
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    schema = T.StructType([*kept, *added])
    rows = docs.select(
        *(F.col(f"`{f.name}`") for f in kept),
        text_digest(text).alias(_DIGEST),
        F.lit(1).cast("long").alias(_ROWS),
        F.coalesce(F.length(text), F.lit(0)).alias(_CHARS),
    )

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > memory:
                yield from merge_copies(held, text, key).to_batches()
                held, size = [], 0
        if held:
            yield from merge_copies(held, text, key).to_batches()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from grace_merge(batches, text, key, memory)

    merged = rows.mapInArrow(within_task, schema).repartition(_DIGEST).mapInArrow(whole, schema)
    return merged.drop(_CHARS)


def duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row its key, the key of the row that stays, the group's size, and whether it is that row.

    Rows that repeat both the key and the text of the row that stays are one
    document, and all say ``kept``.
    """
    stays = distinct_texts(docs.select(key, text), text, key).select(_DIGEST, F.col(key).alias("keep_id"), _ROWS)
    rows = docs.select(F.col(key), text_digest(text).alias(_DIGEST))
    kept = F.col(key).eqNullSafe(F.col("keep_id")).alias("kept")
    return rows.join(stays, _DIGEST).select(key, "keep_id", _ROWS, kept, _DIGEST)
