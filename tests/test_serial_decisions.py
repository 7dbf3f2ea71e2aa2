"""Jobs that decide rows in order, against plain serial versions, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from bankdata import account, make_bank, tx
from datapaths import data_dir
from ledgerwise import load_bank
from ledgerwise.plans import blocked_funds, card_authorisation
from ledgerwise.sources.loader import table_path

START = dt.datetime(2025, 5, 1)
TRANSFER = "transfer_id bigint, source_id bigint, dest_id bigint, amount decimal(15,2), executed_at timestamp_ntz"


def trace(accounts, transfers):
    blocked = {i for i, status in accounts if (status or "").strip().lower() == "blocked"}
    since, received = {}, defaultdict(list)
    for i, source, dest, amount, at in sorted(set(transfers), key=lambda t: (t[4], t[0])):
        if amount and amount > 0 and source is not None and source != dest:
            if source in blocked or since.get(source, at) < at:
                since.setdefault(dest, at)
                received[dest].append((at, i, source, amount))
    return {
        (dest, len(rows), sum(r[3] for r in rows), *min(rows)[:3]) for dest, rows in received.items() if dest not in blocked
    }


def traced(spark, accounts, transfers, block):
    bank = make_bank(spark, accounts=[account(i, 1, status) for i, status in accounts])
    found = blocked_funds.trace_blocked_funds(bank.accounts, spark.createDataFrame(transfers, TRANSFER), block)
    return set(map(tuple, found.collect()))


def test_money_is_followed_over_many_accounts_and_blocks(spark):
    rng = random.Random(5)
    accounts = [(i, rng.choice([" Blocked", "active", "active", "closed", None])) for i in range(1, 9)]
    chain = [(i, i, i + 1, Decimal(5), START + dt.timedelta(minutes=i)) for i in range(100, 400)]
    late = [(1000, 1, 100, Decimal(3), START), (1001, 250, 100, Decimal(3), START + dt.timedelta(days=2))]
    others = [
        (2000 + i, rng.choice([None, *range(1, 60)]), rng.randrange(1, 60), rng.choice([None, Decimal(-1), Decimal(0), Decimal("2.50")]),
         START + dt.timedelta(hours=rng.randrange(40)))
        for i in range(600)
    ]
    transfers = chain + late + others + others[:50]
    accounts[0] = (1, "BLOCKED")
    want = trace(accounts, transfers)
    assert {400, 101} <= {row[0] for row in want}
    assert traced(spark, accounts, transfers, 150) == want


def test_payments_at_the_same_moment_dont_pass_money_on(spark):
    transfers = [(1, 1, 2, Decimal(1), START), (2, 2, 3, Decimal(1), START)]
    assert {row[0] for row in traced(spark, [(1, "blocked")], transfers, 10)} == {2}
    assert traced(spark, [(1, "active")], transfers, 10) == set()


def test_funds_traced_in_the_raw_tables(spark):
    path = data_dir("odd")
    bank, transfers = load_bank(spark, path), spark.read.parquet(table_path(path, "instant_transfers"))
    rows = [tuple(r) for r in transfers.select("transfer_id", "source_id", "dest_id", "amount", "executed_at").collect()]
    found = {tuple(r) for r in blocked_funds.trace_blocked_funds(bank.accounts, transfers).collect()}
    assert found == trace([tuple(r) for r in bank.accounts.select("id", "statut").collect()], rows)


def authorise(cards, attempts):
    cards, spent, out = {c["id"]: c for c in cards}, defaultdict(Decimal), set()
    chosen = {
        (r["date"], r["id"], r["card_id"], r["type_id"], r["amount"])
        for r in attempts
        if r["type_id"] in (2, 3) and (r["direction"] or "").strip().upper() == "D" and None not in (r["amount"], r["date"], r["card_id"]) and r["amount"] > 0
    }
    for date, i, card_id, kind, amount in sorted(chosen):
        card, budget = cards.get(card_id), (card_id, kind, date.year, date.month)
        before, reason = spent[budget], None
        if card is None:
            reason = "card_not_found"
        elif (card["status"] or "").strip().lower() != "active":
            reason = "card_not_active"
        elif date.date() > card["expiry_date"]:
            reason = "card_expired"
        elif before + amount > card["payment_limit" if kind == 2 else "withdrawal_limit"]:
            reason = "over_limit"
        else:
            spent[budget] += amount
        out.add((i, card_id, before, reason is None, reason))
    return out


def authorised(bank):
    return {tuple(r) for r in card_authorisation.authorise_card_payments(bank).collect()}


def card(i, status="active", payment=100, expiry=dt.date(2025, 6, 15)):
    return {"id": i, "status": status, "payment_limit": Decimal(payment), "withdrawal_limit": Decimal(40), "expiry_date": expiry}


def test_a_busy_cards_attempts_are_decided_in_order_over_all_tasks(spark):
    rng = random.Random(7)
    cards = [card(1, " Active "), card(2, "blocked"), card(3, None), card(4, payment=3)]
    rows = [
        tx(i, 1, Decimal(rng.choice([1, 30, 250, 999, 4000, 20000])) / 100, rng.choice(["D", " d", "C"]), type_id=rng.choice([2, 2, 3, 5]),
           date=START + dt.timedelta(hours=rng.randrange(60 * 24)), card_id=rng.choice([1] * 12 + [2, 3, 4, 9, None]))
        for i in range(1, 3000)
    ]
    rows += rows[:40] + [tx(5000, 1, 5, date=None, card_id=1), tx(5001, 1, None, card_id=1)]
    want = authorise(cards, rows)
    assert {r[4] for r in want} == {None, "card_not_found", "card_not_active", "card_expired", "over_limit"}
    assert authorised(make_bank(spark, cards=cards, transactions=rows)) == want
    assert authorised(make_bank(spark)) == set()


def test_raw_card_payments_are_decided_as_one_by_one(spark):
    bank = load_bank(spark, data_dir("odd"))
    want = authorise([r.asDict() for r in bank.cards.collect()], [r.asDict() for r in bank.transactions.collect()])
    assert authorised(bank) == want
