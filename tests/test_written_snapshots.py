"""What jobs write, and candidates of the alert rules, on hand-built banks (all values are made up)."""

import datetime as dt
import os

from bankdata import  customer, make_bank
from datapaths import data_dir
from ledgerwise import jobs, load_bank
from ledgerwise.plans import deletes
from ledgerwise.session import ensure_checkpoint_dir
from ledgerwise.sources import writers


def test_deleting_an_unknown_customer_changes_nothing(spark, tmp_path):
    bank = make_bank(spark, customers=[customer(1)], registered_as=[{"customer_id": 99, "beneficiary_id": 1}])
    assert deletes.delete_rows(bank, "customers", [99], str(tmp_path)).count() == 0


def test_status_changes_are_written(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(writers, "work_folder", lambda *_: str(tmp_path))
    path = data_dir("sf0.001")
    after = {r.id: r.statut_after for r in jobs.set_account_status(spark, path).collect()}
    (written,) = (os.path.join(d, n) for d, names, _ in os.walk(tmp_path) for n in names if n == "accounts.parquet")
    accounts = spark.read.parquet(written)
    assert {r.id: r.statut for r in accounts.collect()} == after
    assert accounts.columns == load_bank(spark, path).accounts.columns


def test_the_checkpoint_folder_stays(spark):
    before = spark.sparkContext.getCheckpointDir()
    for _ in range(200):
        load_bank(spark, "unused")
    assert spark.sparkContext.getCheckpointDir() == before == ensure_checkpoint_dir(spark)
