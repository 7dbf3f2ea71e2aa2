"""The audit trail checked against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.ledger import completed, direction, ledger

# The message that a settlement writes; what follows it is not looked at.
MESSAGE = r"(?s)^VIREMENT (-?\d+(?:\.\d+)?) (.*?) \| source:#(\d+) → dest:#(\d+) \| tx_debit:#(\d+) tx_credit:#(\d+)"


def audit_trail_reconciliation(bank) -> DataFrame:
    """(debit_id, nb_audits, result) for each posted transfer and each ledger id that an audit row names.

    ``result`` is ``match`` if exactly one audit row exists and tells both legs
    as they are booked; else it names the first fault found.
    """
    rows = ledger(bank, "amount", "devise", "account_id", "parent_transfer_id", "type_id", "direction", "status")
    credited = rows.filter(F.col("parent_transfer_id").isNotNull()).select(F.col("parent_transfer_id").alias("id")).distinct()
    posted = rows.filter((F.col("type_id") == 1) & direction("D") & completed()).select("id").join(credited, "id", "left_semi")
    audits = (
        bank.audit_logs.filter(F.col("transaction_id").isNotNull())
        .groupBy(F.col("transaction_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("nb_audits"), F.max("operation").alias("operation"))
    )
    part = {name: F.regexp_extract("operation", MESSAGE, k) for k, name in enumerate(("amount", "devise", "s", "d", "x", "y"), 1)}
    told = posted.join(audits, "id", "full").select(
        F.col("id").alias("debit_id"),
        F.coalesce("nb_audits", F.lit(0)).cast("bigint").alias("nb_audits"),
        F.coalesce(F.col("operation").rlike(MESSAGE), F.lit(False)).alias("readable"),
        part["amount"].try_cast("decimal(38,10)").alias("told_amount"),
        part["devise"].alias("told_devise"),
        *(part[c].try_cast("bigint").alias(c) for c in "sdxy"),
    )
    debit, credit = (
        rows.select(
            F.col("id").alias(f"{leg}_id"), F.col("amount").alias(f"{leg}_amount"), F.col("devise").alias(f"{leg}_devise"),
            F.col("account_id").alias(f"{leg}_account"), F.col("parent_transfer_id").alias(f"{leg}_parent"),
        )
        for leg in ("out", "in")
    )
    both = told.join(debit, F.col("debit_id") == F.col("out_id"), "left").join(credit, F.col("y") == F.col("in_id"), "left")
    agrees = (F.col("x") == F.col("debit_id")) & (F.col("in_parent") == F.col("x"))
    for leg, account in (("out", "s"), ("in", "d")):
        agrees &= (F.col(f"{leg}_amount") == F.col("told_amount")) & (F.col(f"{leg}_devise") == F.col("told_devise"))
        agrees &= F.col(f"{leg}_account") == F.col(account)
    result = (
        F.when(F.col("out_id").isNull(), "no_transfer")
        .when(F.col("nb_audits") == 0, "no_audit")
        .when(F.col("nb_audits") > 1, "repeated")
        .when(~F.col("readable"), "unreadable")
        .when(agrees, "match")
        .otherwise("mismatch")
    )
    return both.select("debit_id", "nb_audits", result.alias("result"))
