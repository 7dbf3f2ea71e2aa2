"""Monthly deposit sums that are kept from run to run, so that a report reads only new ledger files.

Each update adds a small version folder to a store: the ledger files that it
read, the ids of the deposits in them, and their sums per account and month.
The deposit reports take the merged sums in place of the ledger.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.lineage import pin
from ledgerwise.plans.reports import account_month_deposits, cash_deposits
from ledgerwise.sources import writers
from ledgerwise.sources.loader import Bank, read_table

FILES, IDS, SUMS = "ledger_files", "deposit_ids", "deposit_sums"


def update_deposit_sums(bank: Bank, store: str) -> list[str]:
    """Add the deposits in ledger files that ``store`` hasn't seen; returns those files.

    For a ledger that grows by files and whose rows stay as they are. A row
    that an earlier file held already isn't counted again. A stopped update
    leaves the store as it was. One update may run at a time.
    """
    spark = bank.spark
    seen = writers.read_versions(spark, store, FILES)
    known = {row.path for row in seen.collect()} if seen is not None else set()
    new = [path for path in map(unquote, bank.transactions.inputFiles()) if path not in known]
    if not new:
        return []
    deposits = cash_deposits(bank.replace(transactions=read_table(spark, bank.path, "transactions", new)))
    if seen is not None:
        deposits = pin(deposits)
        # Ids mostly grow with time: the least new one spares reading most of the stored ones.
        least = deposits.agg(F.min("id")).first()[0]
        counted = writers.read_versions(spark, store, IDS).filter(F.col("id") >= F.lit(least))
        deposits = deposits.join(counted, "id", "left_anti")
    deposits = pin(deposits)
    version = writers.new_version(store)
    writers.write_table(deposits.select("id").sort("id"), version, IDS)
    writers.write_table(account_month_deposits(deposits), version, SUMS)
    writers.write_table(spark.createDataFrame([(path,) for path in new], "path string"), version, FILES)
    writers.publish(spark, version)
    return new


def stored_deposit_sums(spark: SparkSession, store: str) -> DataFrame:
    """Count ``n`` and sum ``s`` of all stored deposits per account and month."""
    parts = writers.read_versions(spark, store, SUMS)
    if parts is None:
        raise FileNotFoundError(f"no deposit sums under {store}")
    return parts.groupBy("account_id", "annee", "mois").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
