"""Distributed ranking equals the single-window version."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankdata import make_bank, tx
from ledgerwise.functions.ledger import ledger, with_distinct_ledger
from ledgerwise.operators.ranking import RankSpec, ntile, rank_columns, row_numbers


def test_ranks_match_window_functions(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") % 37).alias("a"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 11).alias("b")
    )
    specs = [RankSpec("a", rank="ra", dense="da", row_number="na", total="n"), RankSpec("b", rank="rb", row_number="nb")]
    cols = ["id", "ra", "da", "na", "rb", "nb", "n"]
    distributed = rank_columns(df, "id", specs).select(*cols, ntile("na", "n", 4).alias("qa"))
    wa = Window.orderBy(F.col("a").desc())
    wb = Window.orderBy(F.col("b").desc())
    want = df.select(
        "id",
        F.rank().over(wa).alias("ra"),
        F.dense_rank().over(wa).alias("da"),
        F.row_number().over(Window.orderBy(F.col("a").desc(), "id")).alias("na"),
        F.rank().over(wb).alias("rb"),
        F.row_number().over(Window.orderBy(F.col("b").desc(), "id")).alias("nb"),
        F.lit(5000).alias("n"),
        F.ntile(4).over(Window.orderBy(F.col("a").desc(), "id")).alias("qa"),
    )
    expected = sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, distributed.collect())) == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(1, 400), st.integers(1, 9))
def test_ntile_sizes(spark, n, buckets):
    df = spark.range(0, n)
    want = sorted(map(tuple, df.select(F.ntile(buckets).over(Window.orderBy("id")).alias("q"), "id").collect()))
    got = row_numbers(df, [F.col("id")], out="rn", total="n")
    assert sorted(map(tuple, got.select(ntile("rn", "n", buckets).alias("q"), "id").collect())) == want


def test_a_distinct_ledger_has_each_row_once_and_is_stored_once(spark):
    rows = [tx(i, 1 + i % 3, 10 + i) for i in range(6)]
    bank = make_bank(spark, transactions=rows + rows[:4])
    once = with_distinct_ledger(bank, "amount")
    assert sorted(r.id for r in once.transactions.collect()) == list(range(6))
    assert with_distinct_ledger(once, "amount") is once
    assert ledger(once, "amount").count() == 6
    assert not once.replace(transactions=bank.transactions).distinct_ledger
