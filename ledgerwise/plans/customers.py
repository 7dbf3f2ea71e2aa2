"""New customers and replaced cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import is_code
from ledgerwise.operators.lineage import pin
from ledgerwise.operators.ranking import row_numbers
from ledgerwise.plans.appends import append_rows, greatest_id, with_defaults
from ledgerwise.plans.integrity import UNIQUE_COLLATION
from ledgerwise.sources import writers
from ledgerwise.sources.schema import MAX_LENGTHS, SCHEMAS


def onboard_customers(bank, applications: DataFrame, now: dt.datetime, output: str | None = None) -> DataFrame:
    """Turn applications into customers with an account each; refuse the others, with a reason.

    ``applications`` has (application_id, name, num_acc, email, phone), with
    unused emails and phones. Of applications for one account number the one
    with the smallest id is accepted, unless an account has it already. Each
    accepted one adds a customer, an account, an audit row and their link, all
    published together. Refused ones are written beside them.
    """
    too_long = (F.char_length("name") > MAX_LENGTHS["customers"]["name"]) | (
        F.char_length("num_acc") > MAX_LENGTHS["accounts"]["num_acc"]
    )
    number = F.collate("num_acc", UNIQUE_COLLATION)
    asked = applications.select("*", number.alias("_number"), F.coalesce(too_long, F.lit(False)).alias("_long"))
    taken = bank.accounts.select(number.alias("_number")).distinct().withColumn("_taken", F.lit(True))
    firsts = asked.filter(~F.col("_long")).groupBy("_number").agg(F.min("application_id").alias("_first"))
    reason = F.when(F.col("_long"), "too_long").when(
        F.col("_taken") | (F.col("application_id") > F.col("_first")), "num_acc_taken"
    )
    judged = asked.join(taken, "_number", "left").join(firsts, "_number", "left")
    judged = pin(judged.select(*applications.columns, reason.alias("reason")))

    ids = {"customer_id": "customers", "account_id": "accounts", "audit_log_id": "audit_logs"}
    numbered = row_numbers(judged.filter(F.col("reason").isNull()), [F.col("application_id").asc()], out="k")
    numbered = pin(numbered.select("*", *((F.lit(greatest_id(bank, t)) + F.col("k")).alias(c) for c, t in ids.items())))
    accounts = numbered.select(F.col("account_id").alias("id"), "num_acc", F.lit("Courant").alias("type"), "customer_id")
    new = {
        "customers": numbered.select(F.col("customer_id").alias("id"), "name", "email", "phone"),
        "accounts": accounts,
        "audit_logs": numbered.select(
            F.col("audit_log_id").alias("id"), F.lit("INSERT").alias("operation"), F.lit("accounts").alias("table_name")
        ),
        "logs": numbered.select("customer_id", "audit_log_id"),
    }
    refused = judged.filter(F.col("reason").isNotNull())
    root = output or writers.work_folder(bank.spark, "onboard_customers")
    append_rows(bank, new, root, now, {"refused_applications": refused})

    opened = with_defaults(accounts, "accounts", now).select(F.col("id").alias("account_id"), "amount", "devise", "statut")
    opened = numbered.select("application_id", *ids).join(opened, "account_id")
    return judged.select("application_id", "reason").join(opened, "application_id", "left").select(
        "application_id", "reason", *ids, "amount", "devise", "statut"
    )


def _free_prefix(cards: DataFrame) -> int:
    """The smallest six-digit prefix under which card numbers made of it and the card's id are all unused.

    A prefix is free if all its cards have such numbers themselves.
    """
    prefix = F.substring("card_number", 1, 6)
    others = cards.filter(F.col("card_number") != F.concat(prefix, F.lpad(F.col("id").cast("string"), 10, "0")))
    used = others.select(prefix.try_cast("bigint").alias("id")).distinct()
    return cards.sparkSession.range(100_000, 1_000_000).join(used, "id", "left_anti").agg(F.min("id")).first()[0]


def renew_cards(bank, as_of: dt.date, months: int = 36, output: str | None = None) -> DataFrame:
    """Retire active cards that expired before ``as_of`` and replace those on active accounts.

    A card with a limit of 0 or less is not replaced. Replacements are valid
    for ``months`` months. All cards, old and new, are written as a new version.
    """
    day, cards = F.lit(as_of), bank.cards
    due = is_code("status", "active") & (F.col("expiry_date") < day)
    active = bank.accounts.filter(is_code("statut", "active")).select(F.col("id").alias("account_id"))
    replaced = cards.filter(due & (F.col("payment_limit") > 0) & (F.col("withdrawal_limit") > 0)).join(active, "account_id", "left_semi")
    numbered = row_numbers(replaced, [F.col("id").asc()], out="k")
    numbered = pin(numbered.withColumn("new_card_id", (F.lit(greatest_id(bank, "cards")) + F.col("k")).cast("bigint")))
    issued = numbered.select(
        F.col("new_card_id").alias("id"),
        F.concat(F.lit(str(_free_prefix(cards))), F.lpad(F.col("new_card_id").cast("string"), 10, "0")).alias("card_number"),
        "payment_limit",
        "withdrawal_limit",
        F.last_day(F.add_months(day, months)).alias("expiry_date"),
        "account_id",
        "card_type_id",
        "card_network_id",
    )
    retired = cards.withColumn("status", F.when(due, "expired").otherwise(F.col("status")))
    after = retired.unionByName(with_defaults(issued, "cards", F.localtimestamp()).select(SCHEMAS["cards"].names))
    writers.write_new_version(after, output or writers.work_folder(bank.spark, "renew_cards"), "cards")
    return cards.filter(due).select(F.col("id").alias("card_id"), "account_id", "expiry_date").join(
        numbered.select(F.col("id").alias("card_id"), "new_card_id"), "card_id", "left"
    )
