"""The stages of the corpus pipeline on small documents made up for these tests."""

import os
import random

import pytest

import corpus_pipeline as P

COLUMNS = (
    "doc_id long, text string, lang string, score int, lang_pred string, group_size int, text_sha256 string,"
    " n_words int, n_hit int, items string, row_number int, candidates int, key int, label int, kept_columns int"
)
CLASHING = (7, "x", 8, "y", 9, 10, "z", 11, 12, 13, 14, 15)
WORDS = "the river runs along old stone walls while children watch small boats drift towards evening light".split()


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ly"]) for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, "en", *CLASHING) for i, text in rows], COLUMNS)


def kept(stage, docs, path=""):
    """(doc_id, text) of what a stage keeps, whose other columns must be as they were."""
    found = stage(docs.sparkSession, docs, path)
    assert found.columns == docs.columns
    rows = [tuple(r) for r in found.collect()]
    assert all(r[2:] == ("en", *CLASHING) for r in rows)
    return sorted((r[:2] for r in rows), key=repr)


@pytest.fixture
def bench(spark, tmp_path):
    spark.createDataFrame([(0, prose(1000, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_language_goes_where_it_cannot_be_told(spark):
    rows = [(i, prose(i)) for i in range(20)]
    assert kept(P.identify_language, docs_of(spark, [*rows, (30, None), (31, ""), (32, "123 !?")])) == sorted(rows, key=repr)


def test_one_of_each_exact_and_near_copy_stays(spark):
    near = prose(1).split()
    near[5] = "changed"
    rows = [(1, prose(1)), (2, prose(2)), (3, prose(1) + " "), (4, " ".join(near)), (5, prose(5)), (5, " ".join(near[:-1])), (None, prose(6))]
    left = kept(P.drop_exact_copies, docs_of(spark, rows))
    assert len(left) == 6 and {i for i, _ in left} == {None, 2, 3, 4, 5}  # the longest of equal texts stays
    found = kept(P.drop_near_copies, docs_of(spark, left))
    # Two documents have the id 5: only the near copy goes.
    assert found == sorted([(2, prose(2)), (3, prose(1) + " "), (5, prose(5)), (None, prose(6))], key=repr)


def test_benchmark_texts_go(spark, bench):
    clean, leaked = (1, prose(1)), (2, f"{prose(2)} {prose(1000, 20)}")
    assert kept(P.drop_benchmark_texts, docs_of(spark, [clean, leaked]), bench) == [clean]


def test_all_stages(spark, bench):
    rows = [(i, prose(i)) for i in range(12)]
    docs = docs_of(spark, [*rows, (20, prose(3)), (21, None), (22, prose(1000, 20))])
    docs.write.parquet(os.path.join(bench, "documents.parquet"))
    found = P.run(spark, bench).collect()
    assert sorted(r.doc_id for r in found) == list(range(12))
    assert all(r.lossless and len(r.token_ids) == r.n_tokens > 0 for r in found)


@pytest.mark.parametrize("stage", [stage for _, stage in P.STAGES])
def test_no_documents(spark, bench, stage):
    assert stage(spark, docs_of(spark, []), bench).count() == 0
