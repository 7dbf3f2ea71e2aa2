"""Shared selections over the bank tables.

Raw tables may hold exact repeats (equal ids carry equal rows), codes in odd
spellings and rows that break the schema. These helpers state once how each
job reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import is_code, nfc, norm
from ledgerwise.operators.lineage import stored
from ledgerwise.sources.loader import Bank


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; used where equal keys are promised to be exact copies.

    Deduplicating on the key alone hashes one column instead of the whole row,
    and the partial aggregate drops most copies before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def ledger(bank, *columns: str) -> DataFrame:
    """The ledger with exact repeats counted once, restricted to ``id`` and ``columns``.

    Equal ids carry equal rows, so a plain ``distinct`` over the id and the
    columns a job needs is a deduplication by id. It runs as a hash aggregate
    over the needed columns only, and because every column is a grouping key
    the job's filters are pushed below it, down to the Parquet scan.
    """
    df = bank.transactions
    if columns:
        df = df.select("id", *[c for c in dict.fromkeys(columns) if c != "id"])
    return df if bank.distinct_ledger else df.distinct()


def with_distinct_ledger(bank: Bank, *columns: str) -> Bank:
    """``bank`` with a stored ledger of ``id``, ``account_id`` and ``columns`` without repeats, for what reads it often.

    An account's rows stand together (a busy one's in several files), so sums
    per account are nearly complete before they are shuffled. Copies of a row
    meet in one range, so the ledger is shuffled only once.
    """
    if bank.distinct_ledger:
        return bank
    rows = bank.transactions.select(*dict.fromkeys(["id", "account_id", *columns])).repartitionByRange("account_id", "id")
    return bank.with_distinct(stored(rows.distinct(), "distinct_ledger"))


def completed() -> Column:
    return is_code("status", "completed")


def direction(value: str) -> Column:
    return F.upper(F.trim(F.col("direction"))) == value


def valid_amount() -> Column:
    return F.col("amount") > 0


def owned_accounts(bank) -> DataFrame:
    """Accounts whose customer exists, with the owner's stored name."""
    customers = bank.customers.select(F.col("id").alias("customer_id"), F.col("name").alias("client"))
    return bank.accounts.join(customers, "customer_id", "inner")


def account_types(accounts: DataFrame) -> DataFrame:
    """Accounts with their type in NFC form (composed and decomposed accents agree)."""
    return accounts.withColumn("type_nfc", nfc("type"))


def statut_norm() -> Column:
    return norm("statut")
