"""New customers and cards, forecasts and the day's close, on hand-built banks (all values are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from bankdata import T0, TYPES, account, customer, make_bank, request, tx
from datapaths import data_dir

from ledgerwise import load_bank
from ledgerwise.plans import deletes
from ledgerwise.plans.appends import with_defaults
from ledgerwise.plans.customers import onboard_customers, renew_cards
from ledgerwise.plans.day_close import CLOSING, close_day
from ledgerwise.plans.dormancy import dormancy_forecast
from ledgerwise.sources import writers
from ledgerwise.sources.loader import Bank

HOUR = dt.timedelta(hours=1)


def test_defaults_fill_omitted_columns_only(spark):
    rows = spark.createDataFrame([(7, None)], "id long, devise string")
    (row,) = with_defaults(rows, "accounts", T0).collect()
    assert (row.id, row.devise, row.amount, row.statut, row.created_at, row.type) == (7, None, Decimal(0), "active", T0, None)


def test_onboarding_refuses_long_names_and_taken_numbers(spark, tmp_path):
    bank = make_bank(spark, accounts=[account(5, 1)], customers=[customer(9)], audit_logs=[], logs=[])
    asked = [(1, "A", "acc000005 "), (2, "B" * 51, "N1"), (3, "C", "n1"), (4, "D", "N1"), (6, "É", "N2")]
    asked = spark.createDataFrame([(*a, f"{a[0]}@x.test", f"+{a[0]}") for a in asked], "application_id long, name string, num_acc string, email string, phone string")
    found = {r.application_id: r for r in onboard_customers(bank, asked, T0, str(tmp_path)).collect()}
    assert {k: r.reason for k, r in found.items()} == {1: "num_acc_taken", 2: "too_long", 3: None, 4: "num_acc_taken", 6: None}
    assert [(found[k].customer_id, found[k].account_id, found[k].audit_log_id) for k in (3, 6)] == [(10, 6, 1), (11, 7, 2)]
    after = Bank(spark, writers.latest_version(spark, str(tmp_path)))
    assert {r.id: (r.customer_id, r.devise, r.created_at) for r in after.accounts.filter("id > 5").collect()} == {6: (10, "EUR", T0), 7: (11, "EUR", T0)}
    assert after.customers.count() == 3 and after.audit_logs.count() == after.logs.count() == 2


def test_renewed_cards_need_no_renewal(spark, tmp_path):
    bank, day = load_bank(spark, data_dir("sf0.001")), dt.date(2026, 7, 1)
    found = renew_cards(bank, day, output=str(tmp_path)).collect()
    after = Bank(spark, writers.latest_version(spark, str(tmp_path)), {"accounts": bank.accounts})
    new = [r.new_card_id for r in sorted(found) if r.new_card_id]
    assert new == list(range(bank.cards.count() + 1, after.cards.count() + 1)) and len(new) > 0
    numbers = [r.card_number for r in after.cards.collect()]
    assert len(set(numbers)) == len(numbers)
    assert renew_cards(after, day, output=str(tmp_path / "again")).count() == 0


def test_forecast_ignores_the_month_and_beats_the_last_rate(spark):
    bank = load_bank(spark, data_dir("sf0.01"))
    found = dormancy_forecast(bank, dt.date(2026, 6, 1)).toPandas().set_index("account_id").sort_index()
    before = bank.replace(transactions=bank.transactions.filter("date < '2026-06-01'"))
    blind = dormancy_forecast(before, dt.date(2026, 6, 1)).toPandas().set_index("account_id").sort_index()
    assert (blind.nb_tx == 0).all() and (blind.p_inactif == found.p_inactif).all()
    rate = dormancy_forecast(before, dt.date(2026, 5, 1)).filter("nb_tx = 0").count() / len(found)
    idle = (found.nb_tx == 0).astype(float)
    assert ((found.p_inactif - idle) ** 2).mean() <= 0.9 * ((rate - idle) ** 2).mean()


def test_each_close_starts_from_the_last_and_decides_new_requests_only(spark, tmp_path):
    bank = make_bank(
        spark, accounts=[account(1, 100), account(2, 0), account(3, 0)], customers=[customer(i) for i in (1, 2, 3)], transaction_types=TYPES,
        transactions=[tx(1, 1, 5)], transfer_requests=[request(1, 1, 2, 60), request(2, 1, 2, 10, at=T0 + 2 * HOUR), request(3, 1, 2, 60)],
        account_status_changes=[{"change_id": 1, "account_id": 2, "new_statut": "blocked", "changed_at": T0 + HOUR}],
    )

    def close(requests):
        version = close_day(bank, str(tmp_path), requests)
        rows = spark.read.parquet(f"{version}/{CLOSING}.parquet").collect()
        refused = spark.read.parquet(f"{version}/refused_requests.parquet").collect()
        return {r.account_id: (int(r.solde_cloture), r.nb_refuses, r.statut_cloture) for r in rows}, {r.request_id: r.reason for r in refused}

    # Account 2 is blocked an hour after the first request.
    assert close(None) == ({1: (40, 2, "active"), 2: (60, 0, "blocked"), 3: (0, 0, "active")}, {2: "dest_not_active", 3: "insufficient_funds"})
    more = bank.transfer_requests.unionByName(bank.transfer_requests.filter("request_id = 1").selectExpr("4L AS request_id", "source_id", "3L AS dest_id", "CAST(15 AS decimal(15,2)) AS amount", "devise", "requested_at"))
    assert close(more) == ({1: (25, 0, "active"), 2: (60, 0, "blocked"), 3: (15, 0, "active")}, {})
    after = Bank(spark, writers.latest_version(spark, str(tmp_path)))
    assert sorted(r.id for r in after.transactions.collect()) == [1, 2, 3, 4, 5]
    # This one arrives late, but was made before account 2 was blocked.
    late = bank.transfer_requests.filter("request_id = 1").selectExpr("5L AS request_id", "source_id", "dest_id", "CAST(5 AS decimal(15,2)) AS amount", "devise", "requested_at")
    assert close(late) == ({1: (20, 0, "active"), 2: (65, 0, "blocked"), 3: (15, 0, "active")}, {})


def test_a_close_stores_its_ledger_once(spark, tmp_path, monkeypatch):
    from ledgerwise.functions import ledger

    bank = make_bank(
        spark, accounts=[account(1, 100), account(2, 0)], customers=[customer(1), customer(2)], transaction_types=TYPES,
        transactions=[tx(1, 1, 5), tx(1, 1, 5)], transfer_requests=[request(1, 1, 2, 60)], account_status_changes=[],
    )
    monkeypatch.delattr(ledger, "stored")  # the reports need no ledger of their own
    version = close_day(bank, str(tmp_path))
    (best, other) = spark.read.parquet(f"{version}/reports/top_customers.parquet").orderBy("rang").collect()
    assert (best.nb_transactions, other.nb_transactions) == (2, 1)


def all_accounts_restrict(bank):
    return deletes.delete_restrict(bank, "accounts", bank.accounts.select("id"))


@pytest.mark.parametrize(
    "job",
    [ all_accounts_restrict],
)
def test_a_busy_accounts_rows_are_split_in_joins(spark, job):
    # Partitions are split where map tasks end, so there must be several of them.
    low = {"coalescePartitions.enabled": "false", "advisoryPartitionSizeInBytes": "4k"}
    low |= {"skewJoin.skewedPartitionThresholdInBytes": "4k", "skewJoin.skewedPartitionFactor": "1.1"}
    for key, value in low.items():
        spark.conf.set(f"spark.sql.adaptive.{key}", value)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = job(load_bank(spark, data_dir("sf0.01")))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in low:
            spark.conf.unset(f"spark.sql.adaptive.{key}")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
