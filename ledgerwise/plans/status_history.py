"""Periods of each account's status, with the activity booked in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.ledger import completed, direction, ledger
from ledgerwise.functions.text import norm
from ledgerwise.operators.asof import as_of
from ledgerwise.operators.lineage import pin
from ledgerwise.plans.transfers import status_states


def status_periods(bank, changes: DataFrame | None = None) -> DataFrame:
    """(account_id, periode, statut, valide_du, valide_au): unbroken stretches of time with one status.

    The first stretch has the stored status and no beginning, the last one no end.
    """
    stored = bank.accounts.select(
        F.col("id").alias("key"), F.lit(None).cast("timestamp_ntz").alias("moment"), norm("statut").alias("value")
    )
    in_time = Window.partitionBy("key").orderBy(F.asc_nulls_first("moment"))
    steps = stored.unionByName(status_states(bank, changes)).withColumn("before", F.lag("value").over(in_time))
    starts = steps.filter(F.col("moment").isNull() | ~F.col("value").eqNullSafe(F.col("before")))
    return starts.select(
        F.col("key").alias("account_id"),
        F.row_number().over(in_time).alias("periode"),
        F.col("value").alias("statut"),
        F.col("moment").alias("valide_du"),
        F.lead("moment").over(in_time).alias("valide_au"),
    )


def account_status_history(bank, changes: DataFrame | None = None) -> DataFrame:
    """Each account's status periods with the completed rows booked in each."""
    periods = pin(status_periods(bank, changes))
    rows = ledger(bank, "status", "direction", "amount", "date", "account_id").filter(
        completed() & (F.col("amount") > 0) & F.col("date").isNotNull() & F.col("account_id").isNotNull()
    )
    starts = periods.filter(F.col("valide_du").isNotNull()).select(
        F.col("account_id").alias("key"), F.col("valide_du").alias("moment"), F.col("periode").alias("value")
    )
    placed = as_of(rows, starts, "account_id", "date", "periode").fillna(1, ["periode"])
    booked = placed.groupBy("account_id", "periode").agg(
        F.count(F.lit(1)).alias("nb_tx"),
        F.sum(F.when(direction("D"), F.col("amount"))).alias("total_debits"),
        F.sum(F.when(direction("C"), F.col("amount"))).alias("total_credits"),
    )
    return periods.join(booked, ["account_id", "periode"], "left").select(
        *periods.columns,
        F.coalesce("nb_tx", F.lit(0)).cast("bigint").alias("nb_tx"),
        *(F.coalesce(c, F.lit(0)).cast("decimal(25,2)").alias(c) for c in ("total_debits", "total_credits")),
    )
