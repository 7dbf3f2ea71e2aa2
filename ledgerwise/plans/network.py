"""Connected networks of accounts linked by completed transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.ledger import completed, direction, ledger
from ledgerwise.operators.components import connected_components
from ledgerwise.operators.lineage import pin


def transfer_edges(bank) -> DataFrame:
    """Undirected account pairs joined by a completed transfer debit and a completed credit leg."""
    rows = ledger(bank, "type_id", "direction", "status", "account_id", "parent_transfer_id")
    debits = rows.filter((F.col("type_id") == 1) & direction("D") & completed()).select(
        F.col("id").alias("debit_id"), F.col("account_id").alias("a")
    )
    credits = rows.filter(direction("C") & completed() & F.col("parent_transfer_id").isNotNull()).select(
        F.col("parent_transfer_id").alias("debit_id"), F.col("account_id").alias("b")
    )
    pairs = (
        debits.join(credits, "debit_id", "inner")
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select("a", "b")
    )
    return pairs.select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()


def transfer_network_components(bank) -> DataFrame:
    """Accounts in at least one transfer edge, with their component's smallest id and size."""
    members = pin(connected_components(transfer_edges(bank)))
    sizes = pin(members.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return members.join(sizes, "component").select(
        F.col("vertex").alias("account_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
