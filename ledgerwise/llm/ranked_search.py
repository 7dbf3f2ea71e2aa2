"""The best documents for each query, by exact sums of term scores.

A task indexes its documents in shards: for each query term a list of the
documents that hold it, the highest scores first. Lists are read from the top,
without looking anything up. What has been read of a document is the least it
can score; where its other terms stand in their lists bounds what may still
come. Reading goes on until no other document can reach the best ones and
their scores are final. The best of all tasks are then ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.staging import staged
from ledgerwise.llm.text_arrays import rows_of, words_of

QUERY_TERMS = 1_000_000
SHARD_POSTINGS = 1 << 21
_FIRST_READ, _NO_ID = 256, np.iinfo(np.int64).max


def _is_term(codes: np.ndarray) -> np.ndarray:
    """ASCII letters and digits, and everything beyond ASCII."""
    return (codes > 127) | ((codes >= 48) & (codes <= 57)) | ((codes >= 97) & (codes <= 122))


def _terms_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, hashes, _, _ in words_of(rows_of(texts), _is_term):
        yield hashes


def _query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(query, term) with each different term of a query once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(found) for found in _terms_of(batch.column(1))]
            rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            every = np.concatenate([*terms, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(every)], ["query", "term"])

    schema = T.StructType([T.StructField("query", queries.schema[key].dataType), T.StructField("term", T.LongType())])
    return queries.select(F.col(key), F.col(text)).mapInArrow(run, schema).distinct()


@dataclass
class Statistics:
    """How many documents have terms, how many terms these are, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    def scores(self, term: np.ndarray, times: np.ndarray, length: int) -> np.ndarray:
        """What each query term adds to the score of a document of this length."""
        norm = 50 + 50 * length * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))


def _found(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``vocabulary`` of the terms that a document has, and how often it has them."""
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    return np.unique(at[vocabulary[at] == hashes], return_counts=True)


def _statistics(docs: DataFrame, text: str, vocabulary: np.ndarray) -> Statistics:
    """Counted over all documents; a task sends one number for each query term at most."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        holding, documents, terms = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for hashes in _terms_of(batch.column(0)):
                holding[_found(hashes, known)[0]] += 1
                documents += len(hashes) > 0
                terms += len(hashes)
        some = np.flatnonzero(holding)
        columns = [np.append(some, [-1, -2]), np.append(holding[some], [documents, terms])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

    counts = docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counts["term"].tolist(), counts["n"].tolist(), strict=True))
    documents = counts.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(vocabulary))]
    return Statistics(documents, counts.get(-2, 0), np.array(weights, np.int64))


def resolved(lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents, of ``n``, that may be among the ``k`` best, and their final scores.

    A list has document numbers and scores above 0 in descending order. Documents
    that can't reach ``floor`` are left out; equals of the k-th best are all kept.
    """
    least, read, upto = np.zeros(n, np.int64), 0, _FIRST_READ
    while True:
        nexts = []
        for found, scores in lists:
            least[found[read:upto]] += scores[read:upto]
            nexts.append(int(scores[upto]) if upto < len(scores) else 0)
        bar = max(floor, int(np.partition(least, n - k)[n - k])) if n > k else floor
        if sum(nexts) < bar:  # so no unread document can get there
            open_ = np.full(n, sum(nexts))
            for (found, _), score in zip(lists, nexts, strict=True):
                if score:
                    open_[found[:upto]] -= score
            if not open_[least + open_ >= bar].any():
                best = np.flatnonzero(least >= bar)
                return best, least[best]
        read, upto = upto, 4 * upto


@dataclass
class _Shard:
    """The scores of query terms in some of a task's documents."""

    ids: list[int] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, doc_id: int, terms: np.ndarray, scores: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.terms.append(terms.astype(np.int32))
        self.scores.append(scores)
        self.size += len(terms)

    def search(self, queries: list[np.ndarray], k: int, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Replace each query's ``best`` (ids, scores) by the best of these and of this shard."""
        if not self.size:
            return
        docs = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(t) for t in self.terms])
        terms, scores, ids = np.concatenate(self.terms), np.concatenate(self.scores), np.array(self.ids, np.int64)
        order = np.lexsort((-scores, terms))
        terms, scores, docs = terms[order], scores[order], docs[order]
        starts = np.searchsorted(terms, np.arange(max(int(terms[-1]) + 2, 1)))
        for i, query in enumerate(queries):
            spans = [slice(starts[t], starts[t + 1]) for t in query.tolist() if t + 1 < len(starts)]
            old_ids, old = best[i]
            floor = int(old[-1]) if len(old) >= k else 1
            found, new = resolved([(docs[s], scores[s]) for s in spans], len(ids), k, floor)
            new_ids, new = np.concatenate([old_ids, ids[found]]), np.concatenate([old, new])
            first = np.lexsort((new_ids, -new))[:k]
            best[i] = new_ids[first], new[first]


def _search(docs: DataFrame, key: str, text: str, queries: list[np.ndarray], k: int) -> DataFrame:
    """(query number, doc_id, score) of the best documents of each task; a query is given by its terms."""
    vocabulary = np.unique(np.concatenate(queries))
    queries = [np.searchsorted(vocabulary, terms) for terms in queries]
    statistics = _statistics(docs, text, vocabulary)
    queries = [places[statistics.weights[places] > 0] for places in queries]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, queries, statistics))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, queries, counted = shared.value
        nothing = np.zeros(0, np.int64)
        best, shard = [(nothing, nothing)] * len(queries), _Shard()
        for batch in batches:
            for doc_id, hashes in zip(batch.column(0).to_pylist(), _terms_of(batch.column(1)), strict=True):
                terms, times = _found(hashes, known)
                if len(terms):
                    scores = counted.scores(terms, times, len(hashes))
                    held = scores > 0
                    shard.add(_NO_ID if doc_id is None else doc_id, terms[held], scores[held])
                if shard.size >= SHARD_POSTINGS:
                    shard.search(queries, k, best)
                    shard = _Shard()
        shard.search(queries, k, best)
        numbers = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([*(b[c] for b in best), nothing]) for c in (0, 1))
        columns = [pa.array(numbers), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, "number long, doc_id long, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    text: str = "text",
    key: str = "doc_id",
    query_key: str = "item_id",
    block_terms: int = QUERY_TERMS,
) -> DataFrame:
    """(query_key, rank, doc_id, score) for the ``k`` best documents of each query.

    A term's weight falls with the share of documents that hold it; a document
    gains with each repetition, less so the longer it is. Documents that score
    0 are left out, equal scores are ranked by ascending id (null last). Null
    and empty texts have no terms. Queries that share an id are one query; rows
    of ``docs`` that share an id are ranked as they are. Queries are answered
    in blocks of about ``block_terms`` terms, which every task gets.
    """
    terms = staged(_query_terms(queries, query_key, text), "search_terms")
    blocks = terms.count() // block_terms + 1
    out = None
    for block in range(blocks):
        rows = terms.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        asked = rows.toArrow()
        if not len(asked):
            continue
        ids = asked["query"].combine_chunks().dictionary_encode("encode")
        numbers = ids.indices.to_numpy()
        order = np.argsort(numbers, kind="stable")
        hashes = asked["term"].to_numpy()[order].view(np.uint64)
        names = pa.table({"number": np.arange(len(ids.dictionary)), "query": ids.dictionary})
        names = docs.sparkSession.createDataFrame(names)
        found = _search(docs, key, text, np.split(hashes, np.flatnonzero(np.diff(numbers[order])) + 1), k)
        # First among a share of the tasks' results, so that no task gets them all.
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for part in (["number", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["number"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
            found = found.filter(F.col("rank") <= k)
        found = found.join(F.broadcast(names), "number").select(F.col("query").alias(query_key), "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        schema = T.StructType([T.StructField(query_key, queries.schema[query_key].dataType)])
        for name, kind in (("rank", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType())):
            schema = schema.add(name, kind)
        out = docs.sparkSession.createDataFrame([], schema)
    return out
