"""Deciding card payments and cash withdrawals one by one, within each card's monthly limits."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.ledger import direction, ledger
from ledgerwise.functions.text import is_code
from ledgerwise.operators.lineage import pin

#: What a limit counts for: one card's attempts of one type in one month.
BUDGET = ["card_id", "type_id", "month"]


def _attempts(bank) -> DataFrame:
    """Attempts in cents, with their card's limit and the reason that rules them out whatever was spent."""
    rows = ledger(bank, "type_id", "direction", "amount", "date", "card_id").filter(
        F.col("type_id").isin(2, 3) & direction("D") & (F.col("amount") > 0) & F.col("date").isNotNull() & F.col("card_id").isNotNull()
    )
    limit = F.when(F.col("type_id") == 2, F.col("payment_limit")).otherwise(F.col("withdrawal_limit"))
    barred = (
        F.when(F.col("card").isNull(), "card_not_found")
        .when(~F.coalesce(is_code("status", "active"), F.lit(False)), "card_not_active")
        .when(F.col("date").cast("date") > F.col("expiry_date"), "card_expired")
    )
    cards = bank.cards.select(F.col("id").alias("card"), "status", "expiry_date", "payment_limit", "withdrawal_limit")
    return rows.join(cards, F.col("card_id") == F.col("card"), "left").select(
        "id",
        "card_id",
        "type_id",
        (F.year("date") * 12 + F.month("date")).alias("month"),
        "date",
        (F.col("amount") * 100).cast("bigint").alias("cents"),
        F.coalesce((limit * 100).cast("bigint"), F.lit(0)).alias("most"),
        barred.alias("barred"),
    )


def _may_pass(rows: DataFrame, *within: str) -> DataFrame:
    """Leave out attempts that can't be accepted, whatever else was.

    Once an amount is refused, it is refused for the rest of the month. So of
    equal amounts only the first ones can pass, as many as fit into the limit.
    """
    place = F.row_number().over(Window.partitionBy(*within, *BUDGET, "cents").orderBy("date", "id"))
    return rows.withColumn("place", place).filter(F.col("place") * F.col("cents") <= F.col("most")).drop("place")


def _spent_by_piece(rows: pd.DataFrame) -> pd.DataFrame:
    """What one budget's accepted attempts add up to in each piece of the table."""
    total, spent = 0, {}
    rows = rows.sort_values(["date", "id"])
    for piece, cents, most in zip(rows["piece"], rows["cents"], rows["most"], strict=True):
        if total + cents <= most:
            total += cents
            spent[piece] = spent.get(piece, 0) + cents
    first = rows.iloc[0]
    return pd.DataFrame([(*(first[c] for c in BUDGET), piece, cents) for piece, cents in spent.items()], columns=[*BUDGET, "piece", "cents"])


def _carried(laid: DataFrame) -> dict[int, int]:
    """For each piece that starts within a budget: what was spent of it before.

    The driver sees two rows for each piece at most.
    """
    budget = F.struct(*BUDGET)
    ends = laid.groupBy("piece").agg(F.min(budget).alias("first"), F.max(budget).alias("last")).orderBy("piece").collect()
    going_on = {b.piece: tuple(b.first) for a, b in zip(ends, ends[1:], strict=False) if a.last == b.first}
    if not going_on:
        return {}
    split = laid.sparkSession.createDataFrame(sorted(set(going_on.values())), "card_id bigint, type_id bigint, month int")
    rows = laid.filter("barred is null").join(F.broadcast(split), BUDGET, "left_semi")
    rows = _may_pass(_may_pass(rows, "piece"))
    schema = "card_id bigint, type_id bigint, month int, piece int, cents bigint"
    spent = rows.select(*BUDGET, "date", "id", "piece", "cents", "most").groupBy(*BUDGET).applyInPandas(_spent_by_piece, schema).collect()
    parts: dict[tuple, list] = {}
    for row in spent:
        parts.setdefault((row.card_id, row.type_id, row.month), []).append((row.piece, row.cents))
    return {piece: sum(c for p, c in parts.get(key, ()) if p < piece) for piece, key in going_on.items()}


def authorise_card_payments(bank) -> DataFrame:
    """Accept or refuse each card payment and withdrawal, in order of date, then id.

    Returns what the card had spent of the month's limit before, the decision,
    and the reason of a refusal: ``card_not_found``, ``card_not_active``,
    ``card_expired`` or ``over_limit``. A refused attempt uses up nothing.

    Attempts are sorted over all tasks, and each task decides its piece in
    order. A busy card's month may span many pieces: what was spent before each is
    worked out first, from the few attempts that can pass at all.
    """
    order = [*BUDGET, "date", "id"]
    parts = int(bank.spark.conf.get("spark.sql.shuffle.partitions"))
    laid = _attempts(bank).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    laid = pin(laid.withColumn("piece", F.spark_partition_id()))
    carried = _carried(laid)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        budget, total = None, 0
        for rows in batches:
            before, reasons = [], []
            columns = (rows[c] for c in (*BUDGET, "piece", "cents", "most", "barred"))
            for card, kind, month, piece, cents, most, barred in zip(*columns, strict=True):
                if budget != (card, kind, month):
                    total = carried.get(piece, 0) if budget is None else 0
                    budget = card, kind, month
                before.append(total)
                reasons.append(barred or ("over_limit" if total + cents > most else None))
                total += 0 if reasons[-1] else cents
            yield pd.DataFrame({"id": rows["id"], "card_id": rows["card_id"], "spent": before, "reason": pd.Series(reasons, rows.index, object)})

    decided = laid.mapInPandas(decide, "id bigint, card_id bigint, spent bigint, reason string")
    return decided.select(
        "id",
        "card_id",
        (F.col("spent").cast(T.DecimalType(22, 0)) / 100).cast(T.DecimalType(25, 2)).alias("total_avant"),
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )
