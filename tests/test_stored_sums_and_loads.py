"""Deposit sums kept from run to run, and loads under all constraints, on rows made up for the tests."""

import datetime as dt
import os
import random
import unicodedata

import pytest

from bankdata import TYPES, account, customer, make_bank, tx
from datapaths import data_dir
from ledgerwise import load_bank
from ledgerwise.plans import constrained_load, integrity, profiles, reports, stored_profiles
from ledgerwise.sources.loader import Bank
from ledgerwise.sources.schema import BANK_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_COLUMNS

REPORTS = (reports.monthly_deposit_totals, reports.monthly_deposits, reports.deposit_rollup)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_profile_merges_stored_sketches(spark, tmp_path):
    bank, store = load_bank(spark, data_dir("sf0.01")), str(tmp_path)
    for part in range(3):
        stored_profiles.add_to_profile(bank.transactions.filter(f"id % 3 = {part} or id % 10 = 0"), store)
    stored_profiles.add_to_profile(bank.transactions.limit(0), store)
    exact = {r.seq: r for r in profiles.column_profile(bank).collect()}
    found = stored_profiles.stored_profile(spark, store).collect()
    assert len(found) == len(exact)
    for row in found:
        want = exact[row.seq]
        assert (row.column_name, row.nullable) == (want.column_name, want.nullable)
        assert abs(row.cardinality_estimate - want.cardinality) <= max(0.05 * want.cardinality, 1)


def folded(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return plain.casefold().rstrip(" ")


def load_serially(batch, held, broken):
    """Take the rows one by one, as a database would; ``held`` is the loaded bank so far."""
    refused = set()
    for table in BANK_TABLES:
        keys = PRIMARY_KEYS[table]
        old = held.setdefault(table, [])
        for row in sorted(set(batch[table]), key=lambda r: [getattr(r, k) for k in keys]):
            if row in old:
                continue
            key = ",".join(str(getattr(row, k)) for k in keys)
            same = [
                r for r in old
                if all(getattr(r, k) == getattr(row, k) for k in keys)
                or any(getattr(r, c) is not None and getattr(row, c) is not None and folded(getattr(r, c)) == folded(getattr(row, c))
                       for c in UNIQUE_COLUMNS.get(table, ()))
            ]
            lost = [
                c for child, c, parent, _ in FOREIGN_KEYS
                if child == table and getattr(row, c) is not None and not any(r.id == getattr(row, c) for r in held.get(parent, []))
                and not (parent == table and getattr(row, c) == row.id)
            ]
            reason = "invalid" if (table, key) in broken else "not_unique" if same else "no_parent" if lost else None
            if reason:
                refused.add((table, key, reason))
            else:
                old.append(row)
    return refused


def messy_bank(spark, rng, start):
    """Customers that collide in turn by email and phone, and a long chain of ledger rows that refer to each other."""
    emails = ["a@example.test", "Á@example.test ", "b@example.test", "c@example.test", " c@example.test"]
    people = [customer(start + i) for i in range(40)]
    for i, person in enumerate(people):
        person["email"] = rng.choice([*emails, None, f"p{start + i}@example.test", f"chain{i // 2}@example.test"])
        person["phone"] = rng.choice([person["phone"], f"+{(i + 1) // 2}"])
    accounts = [account(start + i, rng.choice([1, 1, 1, -1]), customer_id=rng.randrange(1, start + 45)) for i in range(60)]
    for a in accounts[:6]:
        a["num_acc"] = "SAME"
    day = dt.datetime(2025, 1, 1)
    ids = range(start, start + 300)
    rows = [tx(i, rng.randrange(1, start + 60), 1, date=day, type_id=rng.choice([1, 2]), parent=rng.choice([None, i, i - 1, i - 7, i + 1])) for i in ids]
    good = account(start + 90, 1, customer_id=start + 41)
    chain = [tx(start + 400 + i, good["id"], 1, date=day, parent=start + 399 + i if i else None) for i in range(70)]
    chain[20]["amount"] = None  # all rows after it fall with it
    return make_bank(
        spark, transaction_types=TYPES, payment_methods=[{"id": 2, "label": "SEPA"}], customers=people + [customer(start + 41)],
        accounts=accounts + [good], transactions=rows + chain + rows[:30],
        logs=[{"customer_id": start + i, "audit_log_id": 1} for i in range(3)],
        audit_logs=[{"id": start + i, "time": day, "transaction_id": start + 400 + i} for i in range(40)],
    )


def test_batches_load_as_if_row_by_row(spark, tmp_path):
    rng, held = random.Random(3), {}
    for start in (1, 1001):
        bank = messy_bank(spark, rng, start)
        checks = (integrity.check_not_null, integrity.check_domains, integrity.check_types)
        broken = {(r.table_name, r.key) for check in checks for r in check(bank).collect()}
        want = load_serially({t: bank.table(t).collect() for t in BANK_TABLES}, held, broken)
        refused = {tuple(r) for r in constrained_load.constrained_load(bank, str(tmp_path)).collect()}
        assert {r[2] for r in want} == {"invalid", "not_unique", "no_parent"}
        assert refused == want
        loaded = constrained_load.loaded_bank(spark, str(tmp_path))
        for table in ("customers", "accounts", "transactions", "audit_logs"):
            assert sorted(map(repr, loaded.table(table).collect())) == sorted(map(repr, held[table]))
    assert integrity.all_violations(loaded).isEmpty()


def test_rows_are_not_shuffled_to_find_orphans(spark, monkeypatch):
    plans, pin = [], constrained_load.pin
    monkeypatch.setattr(
        constrained_load, "pin", lambda rows: plans.append(rows._jdf.queryExecution().sparkPlan().toString()) or pin(rows)
    )
    cards = spark.range(100_000).selectExpr("id", "id % 10 AS account_id", "false AS _orphan")
    loaded = Bank.from_frames(spark, {"accounts": spark.range(1, 10).toDF("id")})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        marked = constrained_load._mark_orphans(cards, "cards", loaded)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
    assert marked.filter("_orphan").count() == marked.filter("account_id = 0").count() == 10_000
