"""Following instant payments out of blocked accounts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.text import is_code
from ledgerwise.operators.lineage import pin

BLOCK_TRANSFERS = 500_000
REACHED = "account_id bigint, since timestamp_ntz"


def _follow(_key, moves: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    """Accounts that suspect transfers of one block reach, with the earliest time, given those reached before."""
    since = dict(zip(marks["account_id"], marks["since"].to_numpy("datetime64[us]").astype("int64"), strict=True))
    found: dict[int, int] = {}
    moves = moves.sort_values("executed_at", kind="stable")
    times = moves["executed_at"].to_numpy("datetime64[us]").astype("int64")
    for source, dest, blocked, at in zip(moves["source_id"], moves["dest_id"], moves["blocked"], times, strict=True):
        if blocked or since.get(source, at) < at:
            found[dest] = min(at, found.get(dest, at))
            since[dest] = min(at, since.get(dest, at))
    reached = np.fromiter(found.values(), "int64", len(found)).astype("datetime64[us]")
    return pd.DataFrame({"account_id": np.fromiter(found, "int64", len(found)), "since": reached})


def trace_blocked_funds(accounts: DataFrame, transfers: DataFrame, block: int = BLOCK_TRANSFERS) -> DataFrame:
    """Accounts that money from blocked accounts may have reached, over any number of steps.

    A transfer is suspect if its source is blocked or received a suspect
    transfer strictly earlier. Returned per account that isn't blocked itself:
    how many suspect transfers it received, their sum, and the first one's
    time, id and source.

    Transfers are cut into blocks by time. A task follows the money through a
    whole block, however many accounts it passes there; further rounds carry
    on only in blocks where an account pays out that was reached (or reached
    earlier) since. So rounds grow with the blocks that a trail spans, not
    with its steps.
    """
    origins = pin(accounts.filter(is_code("statut", "blocked")).select(F.col("id").alias("origin")).distinct())
    moves = transfers.filter((F.col("amount") > 0) & (F.col("source_id") != F.col("dest_id"))).select(
        "transfer_id", "source_id", "dest_id", "amount", "executed_at"
    )
    moves = pin(moves.distinct().join(origins, F.col("source_id") == F.col("origin"), "left"))
    moves = moves.withColumn("blocked", F.col("origin").isNotNull()).drop("origin")
    blocks = moves.count() // block + 1
    moves = pin(moves.repartitionByRange(blocks, "executed_at", "transfer_id").withColumn("block", F.spark_partition_id()))
    payers = pin(moves.filter("not blocked").groupBy("block", "source_id").agg(F.max("executed_at").alias("last")))

    reached = moves.sparkSession.createDataFrame([], REACHED)
    active, paying = moves, payers
    while True:
        marks = paying.join(reached, (F.col("source_id") == F.col("account_id")) & (F.col("since") < F.col("last")))
        found = (
            active.groupBy("block")
            .cogroup(marks.select("block", "account_id", "since").groupBy("block"))
            .applyInPandas(_follow, REACHED)
        )
        known = reached.select("account_id", F.col("since").alias("known"))
        earlier = pin(
            found.groupBy("account_id").agg(F.min("since").alias("since")).join(known, "account_id", "left")
            .filter("known is null or since < known").drop("known")
        )
        if earlier.isEmpty():
            break
        reached = pin(reached.unionByName(earlier).groupBy("account_id").agg(F.min("since").alias("since")))
        again = payers.join(earlier, (F.col("source_id") == F.col("account_id")) & (F.col("since") < F.col("last")))
        blocks = pin(again.select("block").distinct())
        active, paying = moves.join(blocks, "block", "left_semi"), payers.join(blocks, "block", "left_semi")

    suspect = moves.join(reached, F.col("source_id") == F.col("account_id"), "left").filter("blocked or since < executed_at")
    received = suspect.groupBy(F.col("dest_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("nb_transfers"),
        F.sum("amount").cast(T.DecimalType(25, 2)).alias("total_amount"),
        F.min(F.struct("executed_at", "transfer_id", "source_id")).alias("first"),
    )
    return received.join(origins, F.col("account_id") == F.col("origin"), "left_anti").select(
        "account_id",
        "nb_transfers",
        "total_amount",
        F.col("first.executed_at").alias("first_at"),
        F.col("first.transfer_id").alias("first_transfer_id"),
        F.col("first.source_id").alias("from_id"),
    )
