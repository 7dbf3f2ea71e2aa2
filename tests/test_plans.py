"""Physical plan shape: pushed filters, pruned columns, no Python row UDFs, no all-pairs joins."""

import pytest

from datapaths import data_dir
from ledgerwise import load_bank
from ledgerwise.plans import  integrity, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def bank(spark):
    return load_bank(spark, data_dir("sf0.01"))


def test_removing_repeats_shuffles_the_ledger_once(bank, monkeypatch):
    from ledgerwise.functions import ledger

    written = []
    monkeypatch.setattr(ledger, "stored", lambda rows, job: written.append(rows) or rows)
    ledger.with_distinct_ledger(bank, "amount")
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_references_are_checked_without_shuffling_the_rows_that_hold_them(bank):
    plan = integrity.check_foreign_keys(bank)._jdf.queryExecution().executedPlan().toString()
    assert "missing_references" in plan
    assert plan.count("Exchange hashpartitioning(") == 1  # of the rows found


def test_distributed_ranks_only_window_over_partition_offsets(spark):
    from pyspark.sql import functions as F

    from ledgerwise.operators.ranking import RankSpec, rank_columns

    df = spark.range(0, 3000).select("id", (F.col("id") % 7).alias("v"))
    ranked = rank_columns(df, "id", [RankSpec("v", rank="r", dense="d", row_number="n")])
    plan = plan_of(ranked)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("_rk_pid" in line for line in windows)
    assert "CartesianProduct" not in plan


def test_top_customers_are_ranked_without_sorting_all(spark, bank, monkeypatch):
    alone = reports.top_customers(bank, 25)
    assert "rangepartitioning" not in plan_of(alone)
    found = sorted(map(tuple, alone.collect()))
    monkeypatch.setattr(reports, "MOST_RANKED_ALONE", 3)  # as if very many shared a volume
    assert sorted(map(tuple, reports.top_customers(bank, 25).collect())) == found
