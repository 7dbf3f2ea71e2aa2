"""Approximate jobs stay within their stated error; status history and defaults keep their laws."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from datapaths import data_dir
from ledgerwise import load_bank
from ledgerwise.plans import profiles, transfers as TR


def ledger_frame(scale):
    t = pd.read_parquet(os.path.join(data_dir(scale), "transactions.parquet")).drop_duplicates("id")
    return t


def test_prefix_cardinality_estimates_within_five_percent(spark):
    bank = load_bank(spark, data_dir("sf0.01"))
    exact = {r["seq"]: r["cardinality"] for r in profiles.column_profile(bank).collect()}
    for r in profiles.column_profile_approx(bank).collect():
        want = exact[r["seq"]]
        assert abs(r["cardinality_estimate"] - want) <= max(0.05 * want, 10 if want < 1000 else 0)


def test_quantiles_rank_error_within_one_percent(spark):
    bank = load_bank(spark, data_dir("sf0.01"))
    t = ledger_frame("sf0.01")
    t = t[(t.status.str.strip().str.lower() == "completed") & (t.amount > 0) & t.type_id.notna()]
    for r in profiles.approx_amount_quantiles(bank).collect():
        amounts = t[t.type_id == r["type_id"]].amount.astype(float).to_numpy()
        v, q = r["amount"], r["q"]
        assert (amounts <= v).mean() >= q - 0.01
        assert (amounts < v).mean() <= q + 0.01


def test_monthly_active_accounts_within_five_percent(spark):
    bank = load_bank(spark, data_dir("sf0.01"))
    t = ledger_frame("sf0.01")
    t = t[(t.status.str.strip().str.lower() == "completed") & (t.amount > 0) & t.date.notna() & t.account_id.notna()]
    exact = t.groupby([t.date.dt.year, t.date.dt.month]).account_id.nunique()
    got = {(r["annee"], r["mois"]): r["active_accounts"] for r in profiles.approx_monthly_active_accounts(bank).collect()}
    assert set(got) == set(exact.index)
    for key, want in exact.items():
        assert got[key] == want if want < 100 else abs(got[key] - want) <= 0.05 * want


def test_heavy_hitters_match_exact_counts(spark):
    bank = load_bank(spark, data_dir("sf0.01"))
    t = ledger_frame("sf0.01")
    t = t[t.account_id.notna()]
    counts = t.groupby("account_id").size()
    n = len(t)
    got = {r["account_id"]: r["est_rows"] for r in profiles.heavy_hitter_accounts(bank).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[a] >= 0.009 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_status_as_of_after_every_change_equals_applied_status(spark):
    bank = load_bank(spark, data_dir("odd"))
    late = bank.account_status_changes.agg(F.max("changed_at")).first()[0] + dt.timedelta(seconds=1)
    as_of = {r["id"]: r["statut"] for r in TR.account_status_as_of(bank, late).collect()}
    applied = {r["id"]: r["statut_after"] for r in TR.set_account_status(bank).collect()}
    def norm(v):
        return None if v is None else v.strip().lower()

    assert {k: norm(v) for k, v in applied.items()} == as_of


def test_defaults_fill_only_omitted_columns(spark):
    bank = load_bank(spark, data_dir("odd"))
    now = dt.datetime(2026, 7, 1, 9, 30)
    staged = TR.apply_defaults(bank.transfer_requests, now)
    reqs = bank.transfer_requests.dropDuplicates(["request_id"])
    assert staged.count() == reqs.count()
    assert staged.filter(F.col("devise").isNull()).count() == reqs.filter(F.col("devise").isNull()).count()
    assert staged.filter(F.col("amount").isNull()).count() == reqs.filter(F.col("amount").isNull()).count()
    row = staged.filter(F.col("devise").isNotNull()).first()
    assert (row["status"], row["direction"], row["type_id"], row["payment_method_id"], row["date"]) == (
        "pending", "D", 1, 2, now
    )
    assert row["parent_transfer_id"] is None and row["card_id"] is None
