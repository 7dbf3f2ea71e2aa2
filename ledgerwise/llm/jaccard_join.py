"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two sets that are similar enough share one of their first n-grams, whatever
the order, as long as it is the same for all. With rare n-grams first, few
documents meet. Pairs that the filters leave are verified on whole sets, once.

Large groups of near copies would still meet in all pairs. So each n-gram
first links its documents with a single leader, the most typical of them. Pairs that this has put into
one component need no further look, and only what is still apart, but shares
an n-gram, is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.bit_filter import bit_filter, passes
from ledgerwise.llm.staging import staged
from ledgerwise.llm.text_arrays import rows_of, sequence_hashes, words_of
from ledgerwise.operators.components import connected_components

NGRAM = 5
_RARITY_BITS, _BLOCK_BITS, _OUTLINE = 20, 14, 256


def _is_word(codes: np.ndarray) -> np.ndarray:
    return (codes != 32) & ((codes < 9) | (codes > 13))


def ngram_sets(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """For each text the id of its set and the set: sorted hashes of its different n-grams.

    A text with fewer words has them all as its only n-gram; one without any
    has no id and an empty set. The id is a 64-bit fingerprint of the set.
    """
    for _, words, _, _ in words_of(rows_of(batch.column(column)), _is_word):
        found = np.unique(sequence_hashes(words, min(NGRAM, len(words)))) if len(words) else words
        yield (xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None), found


@dataclass(frozen=True)
class Similarity:
    """A least Jaccard similarity of ``percent`` / 100, in whole numbers."""

    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many first n-grams of a set to look at: a similar one has at least one of them in its own prefix."""
        return size + (-self.percent * size) // 100 + 1

    def enough(self, shared: Column, one: Column, other: Column) -> Column:
        return 100 * shared >= self.percent * (one + other - shared)


def _sets_and_rarity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, set_id, size, outline, odd) for documents, and rows (block, counts) on how frequent n-grams are.

    N-grams are counted in a fixed number of buckets, each set once per task.
    The outline has how many of a set's n-grams fall into each of 256 classes,
    ``odd`` a bit for each class with an odd number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = np.zeros(1 << _RARITY_BITS, np.int64), set()
        for batch in batches:
            ids, sizes, outlines, odd, new = [], [], [], [], []
            for set_id, found in ngram_sets(batch, 1):
                ids.append(set_id)
                sizes.append(len(found))
                counts = np.bincount((found & np.uint64(_OUTLINE - 1)).astype(np.int64), minlength=_OUTLINE)
                outlines.append(counts.astype(np.uint8).tobytes() if set_id is not None and set_id not in seen else None)
                odd.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist())
                if outlines[-1] is not None:
                    seen.add(set_id)
                    new.append(found >> np.uint64(64 - _RARITY_BITS))
            if new:
                frequent += np.bincount(np.concatenate(new).astype(np.int64), minlength=len(frequent))
            nothing = pa.nulls(len(ids))
            columns = [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(outlines, pa.binary())]
            columns += [pa.array(odd, pa.list_(pa.int64())), nothing.cast(pa.int32()), nothing.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        blocks = frequent.astype("<u4").reshape(-1, 1 << _BLOCK_BITS)
        if seen:
            nothing = [pa.nulls(len(blocks), t) for t in (key_type, pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))]
            counts = pa.array([b.tobytes() for b in blocks], pa.binary())
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(len(blocks)), pa.int32()), counts], schema.names)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(docs.schema[key].dataType)
    new = T.StructType.fromDDL("set_id long, size long, outline binary, odd array<long>, block int, counts binary")
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *new])
    return docs.select(F.col(key).alias("key"), text).mapInArrow(run, schema)


def _rarity(counts: DataFrame) -> np.ndarray:
    """The sums of all tasks' counts, added up block by block; their number is fixed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(found, "<u4").astype(np.int64)
        columns = [pa.array(total.keys(), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "counts"])

    rows = counts.repartition("block").mapInArrow(run, "block int, counts binary").toPandas()
    out = np.zeros((1 << (_RARITY_BITS - _BLOCK_BITS), 1 << _BLOCK_BITS), np.int64)
    for block, found in zip(rows["block"], rows["counts"], strict=True):
        out[block] = np.frombuffer(found, np.int64)
    return out.ravel()


def _prefixes(docs: DataFrame, text: str, rarity: np.ndarray, similar: Similarity) -> DataFrame:
    """(token, set_id, size, place) for the rarest n-grams of each set."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(rarity, (1 << 32) - 1).astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, seen = shared.value, set()
        for batch in batches:
            tokens, ids, sizes = [], [], []
            for set_id, found in ngram_sets(batch, 0):
                if set_id is None or set_id in seen:
                    continue
                seen.add(set_id)
                order = np.lexsort((found, rare[(found >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)]))
                tokens.append(found[order[: similar.prefix(len(found))]].view(np.int64))
                ids.append(set_id)
                sizes.append(len(found))
            lengths = [len(t) for t in tokens]
            columns = [
                np.concatenate(tokens or [np.zeros(0, np.int64)]),
                np.repeat(np.array(ids, np.int64), lengths),
                np.repeat(np.array(sizes, np.int32), lengths),
                np.concatenate([np.arange(n, dtype=np.int32) for n in lengths] or [np.zeros(0, np.int32)]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "set_id", "size", "place"])

    return docs.select(text).mapInArrow(run, "token long, set_id long, size int, place int")


def _shared(prefixes: DataFrame) -> DataFrame:
    """The rows of ``prefixes`` whose n-gram stands in another row as well, and a few others.

    Rows are sorted once, so that equal n-grams are neighbours; a very frequent
    one may span several tasks. A task keeps its first and last row, as it
    can't see what is next to them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, wanted = None, True  # the last row waits for the one after it
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            tokens = rows.column(0).to_numpy()
            keep = np.zeros(len(tokens), bool)
            keep[0] = wanted
            same = tokens[1:] == tokens[:-1]
            keep[1:] |= same
            keep[:-1] |= same
            held, wanted = rows.slice(len(tokens) - 1), bool(keep[-1])
            yield rows.slice(0, len(tokens) - 1).filter(pa.array(keep[:-1]))
        if held is not None:
            yield held

    order = ["token", "set_id"]
    return prefixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, prefixes.schema)


def _close_pairs(members: DataFrame, similar: Similarity) -> DataFrame:
    """Pairs (a, b) of sets from different parts that share an n-gram of ``members`` and may be similar enough.

    A set outside its n-gram's main part is compared with all others there, one
    inside only with those outside.
    """
    one = members.filter("part != main").select(
        "token", F.col("set_id").alias("a"), F.col("size").alias("n"), F.col("place").alias("i"),
        F.col("previous").alias("before_a"), F.col("part").alias("part_a"), F.col("odd").alias("odd_a"),
    )
    other = members.select(
        F.col("token").alias("t"), F.col("set_id").alias("b"), F.col("size").alias("m"), F.col("place").alias("j"),
        F.col("previous").alias("before_b"), F.col("part").alias("part_b"), F.col("odd").alias("odd_b"), "main",
    )
    # A pair need only be found at its first common n-gram. Nothing is shared before that, so what is left has to be enough.
    most = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    # Where one set has an odd number of a class and the other an even one, at least one n-gram is not shared.
    apart = sum(F.bit_count(F.col("odd_a")[k].bitwiseXOR(F.col("odd_b")[k])) for k in range(_OUTLINE // 64))
    suffix = F.floor((F.col("n") + F.col("m") - apart) / 2)
    return one.join(
        other,
        (F.col("token") == F.col("t"))
        & ~F.coalesce(F.col("before_a") == F.col("before_b"), F.lit(False))
        & (F.col("part_a") != F.col("part_b"))
        & ((F.col("part_b") == F.col("main")) | (F.col("a") < F.col("b")))
        & (100 * F.least("n", "m") >= similar.percent * F.greatest("n", "m"))
        & similar.enough(most, F.col("n"), F.col("m"))
        & similar.enough(suffix, F.col("n"), F.col("m")),
    ).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _alike_outlines(similar: Similarity):
    """Whether two sets can be similar by their outlines: each n-gram that a class has more of is not shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _OUTLINE).astype(np.int16)
                for c in ("outline_a", "outline_b")
            )
            apart = np.abs(one - other)
            apart = np.minimum(apart, 256 - apart).sum(1)  # counts are kept modulo 256
            both = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            most = (both - apart) // 2
            fits = 100 * most >= similar.percent * (both - most)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return run


def _verified(pairs: DataFrame, outlines: DataFrame, docs: DataFrame, text: str, similar: Similarity) -> DataFrame:
    """Those pairs (a, b) of set ids whose sets are similar enough."""
    for side in "ab":
        columns = [F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("outline").alias(f"outline_{side}")]
        pairs = pairs.join(outlines.select(*columns), side)
    left = staged(pairs.mapInArrow(_alike_outlines(similar), "a long, b long"), "ngram_pairs")
    known = bit_filter(left.select(F.explode(F.array("a", "b"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            ids, sets = [], []
            for set_id, found in ngram_sets(batch, 0):
                if set_id is not None and set_id not in seen and passes(known, np.array([set_id]))[0]:
                    seen.add(set_id)
                    ids.append(set_id)
                    sets.append(found.view(np.int64))
            lengths = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            ngrams = pa.ListArray.from_arrays(lengths, np.concatenate(sets or [np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), ngrams], ["set_id", "ngrams"])

    needed = left.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = docs.select(text).mapInArrow(run, "set_id long, ngrams array<long>")
    sets = staged(sets.join(needed, "set_id", "left_semi").dropDuplicates(["set_id"]), "ngram_sets")
    for side in "ab":
        left = left.join(sets.select(F.col("set_id").alias(side), F.col("ngrams").alias(f"ngrams_{side}")), side)
    shared = F.size(F.array_intersect("ngrams_a", "ngrams_b"))
    return left.filter(similar.enough(shared, F.size("ngrams_a"), F.size("ngrams_b"))).select("a", "b")


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Rows are linked when their sets have a Jaccard similarity of ``percent``
    / 100 or more; ``component_id`` is the smallest key that links lead to. A
    row without words is linked with nothing. Rows that repeat a key or a text
    are rows like others; a null key is never the smallest, unless a group has
    no other.
    """
    similar = Similarity(percent)
    found = staged(_sets_and_rarity(docs, key, text), "ngram_outlines")
    rows = found.filter("block IS NULL").select("key", "set_id", "size")
    outlines = found.filter("outline IS NOT NULL").select("set_id", "size", "outline", "odd").dropDuplicates(["set_id"])
    outlines = staged(outlines, "ngram_outlines")
    rarity = _rarity(found.filter("block IS NOT NULL").select("block", "counts"))

    prefixes = staged(_prefixes(docs, text, rarity, similar), "ngram_prefixes")
    prefixes = staged(_shared(prefixes), "ngram_prefixes")
    # The n-grams of a passage have the same documents, so the first of them stands for all;
    # set ids are random, so their exclusive or tells groups apart.
    same = [F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first"), F.max("set_id").alias("last"), F.bit_xor("set_id").alias("all")]
    same.append(F.min(F.struct("set_id", "place")).alias("at"))
    groups = prefixes.groupBy("token").agg(*same).filter("first < last")
    groups = groups.groupBy("n", "first", "last", "all").agg(
        F.min(F.struct("at.place", "token")).alias("earliest"), F.count(F.lit(1)).alias("weight")
    )
    groups = staged(groups.select("earliest.token", "weight"), "ngram_groups")
    members = staged(prefixes.join(groups, "token"), "ngram_members")

    # The more of its rarest n-grams a document shares, the less it has of its own:
    # of many edited copies the original leads.
    common = members.groupBy("set_id").agg(F.sum("weight").alias("common"))
    common = staged(common.join(outlines.select("set_id", "odd"), "set_id"), "ngram_common")
    previous = F.lag("token").over(Window.partitionBy("set_id").orderBy("place")).alias("previous")
    members = staged(members.join(common, "set_id").select("*", previous), "ngram_members")
    typical = F.struct((F.col("common") / F.col("size")).alias("share"), "set_id")
    leaders = members.groupBy("token").agg(F.max(typical).alias("leader"))
    leaders = staged(leaders.select("token", F.col("leader.set_id").alias("leader")), "ngram_groups")
    with_leader = members.join(leaders, "token").filter("set_id != leader")
    with_leader = with_leader.select(F.greatest("set_id", "leader").alias("a"), F.least("set_id", "leader").alias("b"))
    with_leader = staged(with_leader.distinct(), "ngram_pairs")
    links = staged(_verified(with_leader, outlines, docs, text, similar), "ngram_links")
    parts = staged(connected_components(links), "ngram_components")

    placed = members.join(parts, F.col("set_id") == F.col("vertex"), "left").select(
        "token", "set_id", "size", "place", "previous", "odd", F.coalesce("component", "set_id").alias("part")
    )
    placed = staged(placed, "ngram_members")
    # The largest part of each n-gram's documents is only compared with the others.
    largest = placed.groupBy("token", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("token").agg(
        F.max(F.struct("n", "part")).alias("most"), F.count(F.lit(1)).alias("parts")
    )
    mixed = staged(largest.filter("parts > 1").select("token", F.col("most.part").alias("main")), "ngram_groups")
    pairs = _close_pairs(placed.join(mixed, "token"), similar)
    pairs = staged(pairs.distinct().join(with_leader, ["a", "b"], "left_anti"), "ngram_pairs")
    more = _verified(pairs, outlines, docs, text, similar)
    every = parts.select(F.col("vertex").alias("a"), F.col("component").alias("b")).unionByName(more)
    parts = staged(connected_components(every), "ngram_components")

    firsts = rows.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("key").alias("first"))
    firsts = staged(
        firsts.join(parts, F.col("set_id") == F.col("vertex"), "left").select(
            "set_id", "first", F.coalesce("component", "set_id").alias("part")
        ),
        "ngram_firsts",
    )
    smallest = firsts.groupBy("part").agg(F.min("first").alias("component_id"))
    named = staged(firsts.join(smallest, "part").select("set_id", "component_id"), "ngram_groups")
    return rows.join(named, "set_id", "left").select(
        F.col("key").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )
