"""Injected faults are reported under their rule; loads, deletes and merges keep their laws."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from bankdata import TYPES, T0, account, customer, make_bank, tx
from datapaths import data_dir
from ledgerwise import load_bank
from ledgerwise.plans import deletes, integrity
from ledgerwise.sources.loader import SchemaMismatch, read_table


def faulty_bank(spark):
    customers = [customer(1), customer(2), customer(3)]
    customers[1]["email"] = "C1@EXAMPLE.TEST "  # made-up address equal to customer 1's up to case and trailing space
    customers[2]["name"] = None
    accounts = [account(1, 10), account(2, -5, statut="suspended"), account(3, 1, customer_id=99)]
    accounts[0]["num_acc"] = "X" * 35
    rows = [
        tx(1, 1, 5),
        tx(1, 1, 5),
        tx(2, 1, 0, direction="X"),
        tx(3, 42, 5, parent=777),
        tx(4, 1, 5, type_id=9),
    ]
    rows[4]["status"] = "done"
    return make_bank(
        spark, customers=customers, accounts=accounts, transactions=rows, transaction_types=TYPES,
        payment_methods=[{"id": 2, "label": "Virement SEPA"}],
    )


def rules_of(df):
    return {(r["table_name"], r["key"], r["rule"]) for r in df.collect()}


def test_each_fault_is_reported(spark):
    b = faulty_bank(spark)
    assert ("customers", "3", "not_null:name") in rules_of(integrity.check_not_null(b))
    assert rules_of(integrity.check_unique(b)) == {
        ("customers", "1", "unique:email"), ("customers", "2", "unique:email")
    }
    assert {
        ("accounts", "2", "domain:amount"), ("accounts", "2", "domain:statut"),
        ("transactions", "2", "domain:amount"), ("transactions", "2", "domain:direction"),
        ("transactions", "4", "domain:status"),
    } <= rules_of(integrity.check_domains(b))
    assert ("accounts", "1", "type:num_acc") in rules_of(integrity.check_types(b))
    fks = rules_of(integrity.check_foreign_keys(b))
    assert {
        ("accounts", "3", "fk:customer_id"), ("transactions", "3", "fk:account_id"),
        ("transactions", "3", "fk:parent_transfer_id"), ("transactions", "4", "fk:type_id"),
    } <= fks
    pk = {(r["table_name"], r["key"], r["nb_rows"]) for r in integrity.check_primary_keys(b).collect()}
    assert pk == {("transactions", "1", 2)}


def test_clean_rows_add_no_violation(spark):
    b = make_bank(spark, customers=[customer(1)], accounts=[account(1, 10)], transactions=[tx(1, 1, 5)],
                  transaction_types=TYPES, payment_methods=[{"id": 2, "label": "Virement SEPA"}])
    assert integrity.all_violations(b).count() == 0


def test_read_rejects_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="ledgerwise-test-")
    spark.range(3).withColumnRenamed("id", "id").write.parquet(os.path.join(folder, "payment_methods.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "payment_methods")


def test_delete_policies(spark):
    b = make_bank(
        spark,
        customers=[customer(1), customer(2)],
        accounts=[account(1, 10, customer_id=1)],
        transactions=[tx(1, 1, 5, type_id=1), tx(2, 1, 5, direction="C", parent=1, card_id=7)],
        registered_as=[{"customer_id": 2, "beneficiary_id": 9}, {"customer_id": 2, "beneficiary_id": 9}],
        logs=[{"customer_id": 2, "audit_log_id": 4}],
        audit_logs=[{"id": 4, "time": T0, "operation": "x", "table_name": "transactions", "transaction_id": 1}],
    )
    refused = {(r["table_name"], r["key"], r["action"]) for r in deletes.delete_rows(b, "customers", [1, 2]).collect()}
    assert refused == {("customers", "1", "refused")}
    done = {(r["table_name"], r["key"], r["action"]) for r in
            deletes.delete_rows(b, "customers", [2, 3], tempfile.mkdtemp(prefix="ledgerwise-del-")).collect()}
    assert done == {("customers", "2", "deleted"), ("registered_as", "2,9", "cascaded"), ("logs", "2,4", "cascaded")}
    cleared = {(r["table_name"], r["key"], r["column"]) for r in deletes.delete_set_null(b, "transactions", [1]).collect()}
    assert cleared == {("transactions", 2, "parent_transfer_id"), ("audit_logs", 4, "transaction_id")}


def test_deleting_absent_customers_changes_nothing(spark):
    # Accounts refer to both, but neither exists.
    bank = load_bank(spark, data_dir("odd"))
    assert bank.customers.filter("id IN (2770, 3090)").count() == 0 < bank.accounts.filter("customer_id IN (2770, 3090)").count()
    assert deletes.delete_rows(bank, "customers", [2770, 3090], tempfile.mkdtemp(prefix="ledgerwise-del-")).count() == 0


def test_integrity_report_adds_up_the_checks(spark):
    b = load_bank(spark, data_dir("odd"))
    report = {
        (r["table_name"], r["rule"]): r["nb_violations"]
        for r in integrity.integrity_report(b, tempfile.mkdtemp(prefix="ledgerwise-ir-")).collect()
    }
    want = {}
    for r in integrity.all_violations(b).collect():
        want[(r["table_name"], r["rule"])] = want.get((r["table_name"], r["rule"]), 0) + 1
    assert report == want and report
