"""Which accounts will be idle in a month, learned from the months before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.ledger import completed, ledger

LOOK_BACK = 12  # months that describe an account
LESSONS = 12  # earlier months whose outcome is learned from


def dormancy_forecast(bank, month: dt.date) -> DataFrame:
    """(account_id, nb_tx, p_inactif): completed rows in ``month`` and the predicted probability of none.

    An account's past is a number whose bit k is set if it was active k months
    before. Each earlier month teaches how often accounts with a like past were
    idle in it: as many active months of the last twelve and of the last three,
    and as long since the last one. Counts are whole numbers, so the forecast
    depends on nothing but the ledger before ``month``.
    """
    ago = F.lit(12 * month.year + month.month) - (12 * F.year("date") + F.month("date"))
    rows = ledger(bank, "status", "amount", "date", "account_id").filter(
        completed() & (F.col("amount") > 0) & F.col("date").isNotNull() & F.col("account_id").isNotNull()
    )
    past = F.when(ago.between(1, LOOK_BACK + LESSONS), F.call_function("shiftleft", F.lit(1).cast("bigint"), ago))
    seen = rows.groupBy("account_id").agg(F.bit_or(past).alias("past"), F.count_if(ago == 0).alias("nb_tx"))
    accounts = bank.accounts.select(F.col("id").alias("account_id")).join(seen, "account_id", "left")
    accounts = accounts.fillna(0, ["past", "nb_tx"])

    def like(months_before: Column) -> list[Column]:
        """What is known of an account ``months_before`` months before ``month``."""
        known = F.call_function("shiftright", F.col("past"), months_before + 1).bitwiseAND((1 << LOOK_BACK) - 1)
        recent = known.bitwiseAND(-known)  # the lowest set bit: the last active month
        return [F.bit_count(known).alias("active"), F.bit_count(known.bitwiseAND(7)).alias("lately"), recent.alias("recent")]

    lesson = F.explode(F.sequence(F.lit(1), F.lit(LESSONS))).alias("lesson")
    idle = F.call_function("shiftright", F.col("past"), F.col("lesson")).bitwiseAND(1) == 0
    taught = accounts.select("past", lesson).select(*like(F.col("lesson")), idle.alias("idle"))
    taught = taught.groupBy("active", "lately", "recent").agg(F.count(F.lit(1)).alias("n"), F.count_if("idle").alias("idle"))
    now = accounts.select("account_id", "nb_tx", *like(F.lit(0)))
    # One more idle and one more active account keep rare pasts from certainty.
    p = F.coalesce((F.col("idle") + 1) / (F.col("n") + 2), F.lit(0.5))
    # There are fewer kinds of past than 13 x 4 x 13, whatever the number of accounts.
    return now.join(F.broadcast(taught), ["active", "lately", "recent"], "left").select("account_id", "nb_tx", p.alias("p_inactif"))
