"""Ranked search against SQL over the given tables, and against a plain sum on small rows made up for these tests."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from datapaths import data_dir

from ledgerwise.llm import queries, ranked_search

SQL = Path(queries.__file__).with_name("benchmark_neighbours.sql").read_text()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_benchmark_neighbours_equal_sql(spark, scale):
    path = data_dir(scale)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    found = [tuple(r) for r in queries.benchmark_neighbours(spark, path).collect()]
    assert sorted(found) == sorted(con.execute(SQL).fetchall())


def plain(docs, items, k):
    terms = {i: TERM.findall((t or "").translate(UPPER)) for i, t in docs}
    held = [t for t in terms.values() if t]
    n, every, df = len(held), sum(map(len, held)), Counter(w for t in held for w in set(t))
    out = []
    for item in {i for i, _ in items}:
        asked = {w for i, t in items if i == item for w in TERM.findall((t or "").translate(UPPER))}
        scores = []
        for doc_id, found in terms.items():
            tf = Counter(found)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                * (10**9 * tf[w] // (1000 * tf[w] + 20 * (50 + 50 * len(found) * n // every)))
                for w in asked & set(found)
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_with_ties_odd_texts_and_small_shards(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 50)
    monkeypatch.setattr(ranked_search, "_FIRST_READ", 2)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["Été", "naïve", "ÉTÉ", "a-b", "中文"]
    docs = [(i, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(1, 30)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?! \n"), (2003, "w1 " * 5000)]
    items = [(i, " ".join(rng.sample(words, 6))) for i in range(12)] + [(12, None), (13, "unknown"), (1, "w7 w7"), (14, "W1")]
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, term int").repartition(3)
    asked = spark.createDataFrame([(*i, 3) for i in items], "item_id long, text string, rank int")
    for block_terms in (ranked_search.QUERY_TERMS, 20):
        found = ranked_search.search(rows, asked, 7, block_terms=block_terms)
        assert sorted(tuple(r) for r in found.collect()) == plain(docs, items, 7)


def test_search_of_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (4, "six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [(None, 1, 3), (None, 2, None)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    none = ranked_search.search(docs, items.limit(0))
    assert none.count() == 0 and none.columns == ["item_id", "rank", "doc_id", "score"]
