"""The close of a bank's day: transfers and status changes applied together, new books, and the reports on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.lineage import pin, stored
from ledgerwise.plans import integrity, loads, transfers
from ledgerwise.plans.manifest import write_reports
from ledgerwise.sources import writers
from ledgerwise.sources.loader import Bank
from ledgerwise.sources.schema import BANK_TABLES

CLOSING = "closing_balances"
OPENING = "opening_statuses"


def closing_balances(bank: Bank, settled: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each account's balance before and after the close, what moved it, and the status it ends with."""
    nothing = F.lit(None).cast("decimal(15,2)")
    moved = F.when(F.col("accepted"), F.col("amount"))
    out = F.struct(F.col("source_id").alias("id"), moved.alias("sent"), nothing.alias("got"), (~F.col("accepted")).alias("refused"))
    into = F.struct(F.col("dest_id").alias("id"), nothing.alias("sent"), moved.alias("got"), F.lit(False).alias("refused"))
    sums = settled.select(F.inline(F.array(out, into))).groupBy("id").agg(
        F.sum("sent").alias("sent"), F.sum("got").alias("got"), F.count_if("refused").alias("refused")
    )
    sent, got = (F.coalesce(c, F.lit(0)).cast("decimal(25,2)") for c in ("sent", "got"))
    return bank.accounts.select("id", "amount").join(sums, "id", "left").join(statuses.select("id", "statut_after"), "id").select(
        F.col("id").alias("account_id"),
        F.col("amount").alias("solde_ouverture"),
        sent.alias("total_sortant"),
        got.alias("total_entrant"),
        F.coalesce("refused", F.lit(0)).cast("bigint").alias("nb_refuses"),
        (F.col("amount") - sent + got).cast("decimal(20,2)").alias("solde_cloture"),
        F.col("statut_after").alias("statut_cloture"),
    )


def close_day(bank: Bank, output: str, requests: DataFrame | None = None, changes: DataFrame | None = None) -> str:
    """Close a day on top of the last close in ``output``, or of ``bank`` if there is none; returns the new version.

    Only requests that no earlier close has decided are decided. An account
    counts with the status that it had when a transfer was requested. The
    version holds all tables of the bank, receipts, refused requests with their
    reason, integrity violations and the analytical reports. It is published
    at the very end: a close that was stopped has posted nothing, and is simply
    run again. Earlier versions stay readable.
    """
    spark = bank.spark
    first = bank.accounts.select("id", F.struct("statut").alias("opening"))
    requests = bank.transfer_requests if requests is None else requests
    changes = bank.account_status_changes if changes is None else changes
    decided = requests.select("request_id").limit(0)
    if last := writers.latest_version(spark, output):
        bank, decided = Bank(spark, last), spark.read.parquet(os.path.join(last, "decided_requests.parquet"))
        requests = requests.join(decided, "request_id", "left_anti")
        opened = spark.read.parquet(os.path.join(last, f"{OPENING}.parquet"))
        first = opened.unionByName(first.join(opened, "id", "left_anti"))
    # A request from before an account's first change meets the status that it opened with.
    first = pin(first)
    accounts = bank.accounts.join(first, "id").withColumn("statut", F.col("opening.statut")).select(bank.accounts.columns)
    settled = transfers.settle_transfers(bank.replace(accounts=accounts), requests, changes)
    numbered = stored(transfers.accepted_transfers(settled, bank, requests), "numbered_transfers")
    statuses = pin(transfers.set_account_status(bank, changes))

    version = writers.new_version(output)
    posted = transfers.posted_tables(bank, settled, numbered, statuses)
    ledger = loads.write_by_account(posted.pop("transactions"), version)
    for name in BANK_TABLES:
        if name != "transactions":
            writers.write_table(posted.pop(name) if name in posted else bank.table(name), version, name)
    posted["refused_requests"] = settled.filter(~F.col("accepted")).drop("accepted", "solde_source_apres")
    posted[OPENING] = first
    posted["decided_requests"] = decided.unionByName(settled.select("request_id"))
    posted[CLOSING] = closing_balances(bank, settled, statuses)
    books = Bank(spark, version)
    posted["violations"] = integrity.all_violations(books)
    for name, rows in posted.items():
        writers.write_table(rows, version, name)
    write_reports(books.with_distinct(ledger), os.path.join(version, "reports"))
    writers.publish(spark, version)
    return version
