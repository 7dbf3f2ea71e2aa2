"""Transfer validation and settlement: a documented scenario and serial replay."""

import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bankdata import account, customer, make_bank, request
from ledgerwise.plans import transfers as TR

OPENING = [3254.80, 8900.00, 1520.30, 15000.00, 780.50]


def scenario_bank(spark, requests, blocked=()):
    accounts = [account(i + 1, a, "blocked" if i + 1 in blocked else "active") for i, a in enumerate(OPENING)]
    return make_bank(
        spark,
        accounts=accounts,
        customers=[customer(i + 1) for i in range(5)],
        transfer_requests=requests,
    )


def outcomes(df):
    return {r["request_id"]: (r["accepted"], r["code"], r["reason"]) for r in df.collect()}


def test_transfer_scenario(spark):
    bank = scenario_bank(
        spark,
        [
            request(1, 1, 2, 500.00),
            request(2, 3, 4, 99999.00),
            request(3, 1, 5, 100.00),
            request(4, 1, 2, -50.00),
            request(5, 1, 1, 100.00),
            request(6, None, 2, 10.00),
            request(7, 1, 99, 10.00),
            request(8, 1, 2, None),
        ],
        blocked=(5,),
    )
    got = outcomes(TR.settle_transfers(bank))
    assert got[1] == (True, None, None)
    assert got[2] == (False, "45005", "insufficient_funds")
    assert got[3] == (False, "45004", "dest_not_active")
    assert got[4] == (False, "45000", "amount_not_positive")
    assert got[5] == (False, "45000", "same_account")
    assert got[6] == (False, "45001", "source_not_found")
    assert got[7] == (False, "45002", "dest_not_found")
    assert got[8] == (False, None, "invalid_input")
    settled = TR.settle_transfers(bank)
    balances = {r["id"]: r["amount_after"] for r in TR.apply_balance_changes(bank, settled).collect()}
    assert balances[1] == Decimal("2754.80") and balances[2] == Decimal("9400.00")


def test_two_opposite_moves_and_receipts(spark):
    # The two opposite moves follow the first 500.00 transfer of the scenario.
    bank = scenario_bank(spark, [request(1, 1, 2, 500.00), request(2, 1, 2, 200.00), request(3, 2, 1, 300.00)])
    settled = TR.settle_transfers(bank)
    balances = {r["id"]: r["amount_after"] for r in TR.apply_balance_changes(bank, settled).collect()}
    assert balances[1] == Decimal("2854.80") and balances[2] == Decimal("9300.00")
    numbered = TR.accepted_transfers(settled, bank)
    legs = TR.post_transfer_legs(numbered).orderBy("id").collect()
    assert [(r["id"], r["direction"], r["parent_transfer_id"]) for r in legs] == [
        (1, "D", None), (2, "C", 1), (3, "D", None), (4, "C", 3), (5, "D", None), (6, "C", 5)
    ]
    audit = TR.audit_transfers(numbered).orderBy("id").collect()
    assert audit[1]["operation"] == "VIREMENT 200.00 EUR | source:#1 → dest:#2 | tx_debit:#3 tx_credit:#4"
    links = TR.link_audit_customers(bank, numbered).orderBy("audit_log_id").collect()
    assert [(r["customer_id"], r["audit_log_id"]) for r in links] == [(1, 1), (1, 2), (2, 3)]


def test_credit_funds_later_debit_and_exact_drain(spark):
    # Account 5 holds 780.50: the first debit fails, a credit arrives, then a larger debit passes,
    # and the last request drains the account exactly.
    bank = scenario_bank(
        spark,
        [request(1, 5, 1, 1000.00), request(2, 4, 5, 500.00), request(3, 5, 1, 1000.00), request(4, 5, 2, 280.50)],
    )
    got = outcomes(TR.settle_transfers(bank))
    assert got[1][2] == "insufficient_funds"
    assert got[2][0] and got[3][0] and got[4][0]
    after = {r["request_id"]: r["solde_source_apres"] for r in TR.settle_transfers(bank).collect()}
    assert after[4] == Decimal("0.00")


def serial_replay(opening, reqs):
    bal = dict(opening)
    out = {}
    for rid, s, d, a in sorted(reqs):
        if a <= 0:
            out[rid] = "amount_not_positive"
        elif s == d:
            out[rid] = "same_account"
        elif bal[s] < a:
            out[rid] = "insufficient_funds"
        else:
            bal[s] -= a
            bal[d] += a
            out[rid] = "accepted"
    return out, bal


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(-5, 400)),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.integers(0, 300), min_size=4, max_size=4),
)
def test_settlement_equals_serial_replay(spark, reqs, opening):
    numbered = [(i + 1, s, d, Decimal(a)) for i, (s, d, a) in enumerate(reqs)]
    bank = make_bank(
        spark,
        accounts=[account(i + 1, opening[i]) for i in range(4)],
        customers=[customer(i + 1) for i in range(4)],
        transfer_requests=[request(rid, s, d, a) for rid, s, d, a in reversed(numbered)],
    )
    settled = TR.settle_transfers(bank)
    got = {r["request_id"]: (r["reason"] or "accepted") for r in settled.collect()}
    want, final = serial_replay({i + 1: Decimal(opening[i]) for i in range(4)}, numbered)
    assert got == want
    after = {r["id"]: r["amount_after"] for r in TR.apply_balance_changes(bank, settled).collect()}
    assert after == final
    assert sum(after.values()) == sum(Decimal(x) for x in opening)
    assert all(v >= 0 for v in after.values())


def chained(spark, n):
    """Each transfer passes on what the one before it brought; a last one finds the first account empty."""
    return make_bank(
        spark,
        accounts=[account(i, 100 if i == 1 else 0) for i in range(1, n + 2)],
        customers=[customer(1)],
        transfer_requests=[request(i, i, i + 1, Decimal(100)) for i in range(1, n + 1)] + [request(n + 1, 1, 2, Decimal(1))],
    )


def test_validate_uses_snapshot_only(spark):
    bank = scenario_bank(spark, [request(1, 5, 1, 700.00), request(2, 5, 1, 700.00)])
    got = outcomes(TR.validate_transfers(bank))
    assert got[1][0] and got[2][0]
    settled = outcomes(TR.settle_transfers(bank))
    assert settled[1][0] and settled[2][2] == "insufficient_funds"


def test_status_changes_latest_valid_wins(spark):
    import datetime as dt

    from bankdata import T0

    changes = [
        {"change_id": 1, "account_id": 1, "new_statut": "Blocked", "changed_at": T0},
        {"change_id": 2, "account_id": 1, "new_statut": "frozen", "changed_at": T0 + dt.timedelta(days=1)},
        {"change_id": 3, "account_id": 2, "new_statut": "closed", "changed_at": T0},
        {"change_id": 4, "account_id": 2, "new_statut": "active ", "changed_at": T0},
        {"change_id": 5, "account_id": 42, "new_statut": "blocked", "changed_at": T0},
    ]
    bank = make_bank(spark, accounts=[account(i + 1, 10) for i in range(3)], account_status_changes=changes)
    got = {r["id"]: (r["statut_after"], r["change_id"]) for r in TR.set_account_status(bank).collect()}
    assert got == {1: ("blocked", 1), 2: ("active", 4), 3: ("active", None)}
    before = {r["id"]: r["statut"] for r in TR.account_status_as_of(bank, T0 - dt.timedelta(days=1)).collect()}
    assert before == {1: "active", 2: "active", 3: "active"}
