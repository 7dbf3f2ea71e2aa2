"""Account, customer, card and audit summaries.

Each job aggregates the ledger (or the card and bridge tables) to the grain
of its dimension before joining the dimension, so ledger-sized data is
shuffled once, after a map-side partial aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.ledger import account_types, completed, direction, distinct_by, ledger
from ledgerwise.functions.numeric import exact_mean
from ledgerwise.functions.text import is_code, norm

D25 = T.DecimalType(25, 2)


def _sum_if(cond: Column, col: str = "amount") -> Column:
    return F.sum(F.when(cond, F.col(col)).otherwise(0))


def ledger_balance_reconciliation(bank) -> DataFrame:
    """Stored balance of every account against the net of its completed ledger rows."""
    rows = ledger(bank, "status", "direction", "amount", "account_id").filter(
        completed() & (direction("C") | direction("D")) & (F.col("amount") > 0)
    )
    net = rows.groupBy("account_id").agg(
        (_sum_if(direction("C")) - _sum_if(direction("D"))).alias("net_completed")
    )
    accounts = bank.accounts.select(F.col("id").alias("account_id"), F.col("amount").alias("solde_stocke"))
    joined = accounts.join(net, "account_id", "left").withColumn(
        "net_completed", F.coalesce(F.col("net_completed"), F.lit(0)).cast(T.DecimalType(26, 2))
    )
    return joined.select(
        "account_id",
        "solde_stocke",
        "net_completed",
        (F.col("solde_stocke") - F.col("net_completed")).cast(T.DecimalType(27, 2)).alias("ecart"),
    )


def transfer_leg_matching(bank) -> DataFrame:
    """Per transfer debit: its credit legs, and whether any leg disagrees with it."""
    rows = ledger(bank, "type_id", "direction", "account_id", "amount", "devise", "status", "parent_transfer_id")
    debits = rows.filter((F.col("type_id") == 1) & direction("D")).select(
        F.col("id").alias("debit_id"), "account_id", "amount", "devise", F.col("status").alias("debit_status")
    )
    legs = rows.filter(direction("C") & F.col("parent_transfer_id").isNotNull()).select(
        F.col("parent_transfer_id").alias("debit_id"),
        F.col("id").alias("leg_id"),
        F.col("amount").alias("leg_amount"),
        F.col("devise").alias("leg_devise"),
        F.col("account_id").alias("leg_account"),
        F.col("status").alias("leg_status"),
    )
    has_leg = F.col("leg_id").isNotNull()
    amount_diff = F.col("amount").isNull() | F.col("leg_amount").isNull() | (F.col("amount") != F.col("leg_amount"))
    dev, leg_dev = F.upper(F.trim("devise")), F.upper(F.trim("leg_devise"))
    devise_diff = dev.isNull() | leg_dev.isNull() | (dev != leg_dev)
    joined = debits.join(legs, "debit_id", "left")
    return joined.groupBy("debit_id", "account_id", "amount", "debit_status").agg(
        F.count("leg_id").alias("nb_legs"),
        F.count(F.when(has_leg & is_code("leg_status", "completed"), F.lit(1))).alias("nb_completed_legs"),
        F.coalesce(F.max(has_leg & amount_diff), F.lit(False)).alias("amount_mismatch"),
        F.coalesce(F.max(has_leg & devise_diff), F.lit(False)).alias("devise_mismatch"),
        F.coalesce(F.max(has_leg & F.coalesce(F.col("leg_account") == F.col("account_id"), F.lit(False))), F.lit(False)).alias(
            "same_account"
        ),
    )


def account_daily_activity(bank) -> DataFrame:
    """Per account and calendar day: rows, burst-counting rows, completed debits and credits."""
    rows = ledger(bank, "account_id", "date", "status", "direction", "amount").filter(
        F.col("account_id").isNotNull() & F.col("date").isNotNull()
    )
    return daily_totals(rows)


def daily_totals(rows: DataFrame) -> DataFrame:
    """Day totals of already-distinct ledger rows (shared with the streaming job)."""
    counted = completed() & (F.col("amount") > 0)
    return rows.groupBy("account_id", F.to_date("date").alias("jour")).agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.count(F.when(norm("status").isin("completed", "pending"), F.lit(1))).alias("nb_completed_pending"),
        _sum_if(counted & direction("D")).cast(D25).alias("total_debits"),
        _sum_if(counted & direction("C")).cast(D25).alias("total_credits"),
    )


def customer_summary(bank) -> DataFrame:
    """One line per customer: accounts, balances, cards, saved payees, completed activity."""
    accounts = bank.accounts.select(F.col("id").alias("account_id"), "customer_id", "amount")
    cards = bank.cards.groupBy("account_id").agg(F.count(F.lit(1)).alias("nb_cards"))
    activity = (
        ledger(bank, "status", "amount", "account_id", "date")
        .filter(completed() & (F.col("amount") > 0))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("nb_tx"), F.max("date").alias("last_date"))
    )
    per_customer = (
        accounts.join(cards, "account_id", "left")
        .join(activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("nb_accounts"),
            F.sum("amount").alias("total_balance"),
            F.coalesce(F.sum("nb_cards"), F.lit(0)).alias("nb_cards"),
            F.coalesce(F.sum("nb_tx"), F.lit(0)).alias("nb_completed_tx"),
            F.max("last_date").alias("last_tx_date"),
        )
    )
    saved = (
        distinct_by(bank.registered_as, "customer_id", "beneficiary_id")
        .join(bank.beneficiaries.select(F.col("id").alias("beneficiary_id")), "beneficiary_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("nb_beneficiaries"))
    )
    customers = bank.customers.select(F.col("id").alias("customer_id"), "name")
    out = customers.join(per_customer, "customer_id", "left").join(saved, "customer_id", "left")
    return out.select(
        "customer_id",
        "name",
        F.coalesce(F.col("nb_accounts"), F.lit(0)).cast("bigint").alias("nb_accounts"),
        F.coalesce(F.col("total_balance"), F.lit(0)).cast(T.DecimalType(30, 2)).alias("total_balance"),
        F.coalesce(F.col("nb_cards"), F.lit(0)).cast("bigint").alias("nb_cards"),
        F.coalesce(F.col("nb_beneficiaries"), F.lit(0)).cast("bigint").alias("nb_beneficiaries"),
        F.coalesce(F.col("nb_completed_tx"), F.lit(0)).cast("bigint").alias("nb_completed_tx"),
        "last_tx_date",
    )


def beneficiary_usage(bank) -> DataFrame:
    """How many existing customers saved each payee (repeated pairs once)."""
    pairs = (
        distinct_by(bank.registered_as, "customer_id", "beneficiary_id")
        .join(bank.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
        .groupBy("beneficiary_id")
        .agg(F.count(F.lit(1)).alias("nb_customers"))
    )
    return (
        bank.beneficiaries.select(F.col("id").alias("beneficiary_id"), "name", "iban")
        .join(pairs, "beneficiary_id", "left")
        .select(
            "beneficiary_id",
            "name",
            "iban",
            F.coalesce(F.col("nb_customers"), F.lit(0)).cast("bigint").alias("nb_customers"),
        )
    )


def card_portfolio_summary(bank) -> DataFrame:
    """Card counts and exact mean limits by normalised status, card type and network."""
    return (
        bank.cards.groupBy(norm("status").alias("status"), "card_type_id", "card_network_id")
        .agg(
            F.count(F.lit(1)).alias("nb_cards"),
            F.round(exact_mean(F.sum("payment_limit"), F.count("payment_limit")), 2)
            .cast(T.DecimalType(14, 2))
            .alias("avg_payment_limit"),
            F.round(exact_mean(F.sum("withdrawal_limit"), F.count("withdrawal_limit")), 2)
            .cast(T.DecimalType(14, 2))
            .alias("avg_withdrawal_limit"),
        )
        .select("status", "card_type_id", "card_network_id", F.col("nb_cards").cast("bigint"),
                "avg_payment_limit", "avg_withdrawal_limit")
    )


def expiring_cards(bank, as_of: _dt.date | str | Column | None = None, days: int = 60) -> DataFrame:
    """Active cards expiring from ``as_of`` to ``as_of + days`` (inclusive), with the owner.

    Without ``as_of`` the reference day is the date of the latest ledger row,
    so the report is reproducible on a fixed snapshot.
    """
    if as_of is None:
        # One scalar (the snapshot's latest booking day) reaches the driver.
        as_of = bank.transactions.agg(F.to_date(F.max("date")).alias("d")).first()["d"]
    ref = as_of if isinstance(as_of, Column) else F.to_date(F.lit(str(as_of)))
    cards = bank.cards.filter(is_code("status", "active")).withColumn("_as_of", ref)
    window_ok = (F.col("expiry_date") >= F.col("_as_of")) & (
        F.col("expiry_date") <= F.date_add(F.col("_as_of"), days)
    )
    owners = bank.accounts.select(F.col("id").alias("account_id"), "customer_id")
    return (
        cards.filter(window_ok)
        .join(owners, "account_id", "left")
        .select(
            F.col("id").alias("card_id"),
            "account_id",
            "customer_id",
            "expiry_date",
            F.datediff("expiry_date", "_as_of").cast("int").alias("days_left"),
        )
    )


def card_limit_breaches(bank) -> DataFrame:
    """Completed card payments or ATM withdrawals larger than the card's own limit."""
    rows = ledger(bank, "status", "direction", "amount", "card_id", "type_id").filter(
        completed() & direction("D") & (F.col("amount") > 0) & F.col("card_id").isNotNull()
    )
    cards = bank.cards.select(F.col("id").alias("card_id"), "payment_limit", "withdrawal_limit")
    joined = rows.join(cards, "card_id", "inner")
    kind = (
        F.when((F.col("type_id") == 2) & (F.col("amount") > F.col("payment_limit")), F.lit("payment"))
        .when((F.col("type_id") == 3) & (F.col("amount") > F.col("withdrawal_limit")), F.lit("withdrawal"))
    )
    limit = F.when(F.col("type_id") == 2, F.col("payment_limit")).otherwise(F.col("withdrawal_limit"))
    return (
        joined.withColumn("limit_kind", kind)
        .filter(F.col("limit_kind").isNotNull())
        .select("id", "card_id", "amount", "limit_kind", limit.cast(T.DecimalType(10, 2)).alias("card_limit"))
    )


def customer_audit_trail(bank) -> DataFrame:
    """Each customer's audit events through the customer-to-audit links."""
    links = distinct_by(bank.logs, "customer_id", "audit_log_id").join(
        bank.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    )
    audits = bank.audit_logs.select(
        F.col("id").alias("audit_log_id"), "time", "operation", "table_name", "transaction_id"
    )
    return links.join(audits, "audit_log_id", "inner").select(
        "customer_id", "audit_log_id", "time", "operation", "table_name", "transaction_id"
    )


def monthly_net_flows(bank) -> DataFrame:
    """Completed credits, debits and net flow per calendar month and account type."""
    rows = ledger(bank, "status", "direction", "amount", "date", "account_id").filter(
        completed() & (direction("C") | direction("D")) & (F.col("amount") > 0) & F.col("date").isNotNull()
    )
    per_account = rows.groupBy("account_id", F.year("date").alias("annee"), F.month("date").alias("mois")).agg(
        _sum_if(direction("C")).alias("c"), _sum_if(direction("D")).alias("d")
    )
    types = account_types(bank.accounts).select(F.col("id").alias("account_id"), F.col("type_nfc").alias("type_compte"))
    g = per_account.join(types, "account_id", "inner").groupBy("annee", "mois", "type_compte").agg(
        F.sum("c").cast(D25).alias("total_credits"), F.sum("d").cast(D25).alias("total_debits")
    )
    return g.select(
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        "type_compte",
        "total_credits",
        "total_debits",
        (F.col("total_credits") - F.col("total_debits")).cast(T.DecimalType(26, 2)).alias("net_flow"),
    )


def card_spend_by_network(bank) -> DataFrame:
    """Completed card payments per calendar month and card network.

    Payments are reduced to (card, month) first, so the distinct card count is
    a row count and the join with the cards table happens at card grain.
    """
    rows = ledger(bank, "status", "direction", "amount", "date", "card_id", "type_id").filter(
        completed() & direction("D") & (F.col("type_id") == 2) & (F.col("amount") > 0)
        & F.col("date").isNotNull() & F.col("card_id").isNotNull()
    )
    per_card = rows.groupBy("card_id", F.year("date").alias("annee"), F.month("date").alias("mois")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    cards = bank.cards.select(F.col("id").alias("card_id"), "card_network_id")
    g = per_card.join(cards, "card_id", "inner").groupBy("annee", "mois", "card_network_id").agg(
        F.sum("n").alias("nb_payments"),
        F.sum("s").cast(D25).alias("total_amount"),
        F.count(F.lit(1)).alias("nb_cards"),
    )
    return g.select(
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        "card_network_id",
        F.col("nb_payments").cast("bigint"),
        "total_amount",
        F.col("nb_cards").cast("bigint"),
        F.round(exact_mean("total_amount", "nb_payments"), 2).cast(T.DecimalType(19, 2)).alias("avg_payment"),
    )


def fee_income_by_account_type(bank) -> DataFrame:
    """Completed bank fees (type 7 debits) per calendar month and account type."""
    rows = ledger(bank, "status", "direction", "amount", "date", "account_id", "type_id").filter(
        completed() & direction("D") & (F.col("type_id") == 7) & (F.col("amount") > 0) & F.col("date").isNotNull()
    )
    per_account = rows.groupBy("account_id", F.year("date").alias("annee"), F.month("date").alias("mois")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    types = account_types(bank.accounts).select(F.col("id").alias("account_id"), F.col("type_nfc").alias("type_compte"))
    g = per_account.join(types, "account_id", "inner").groupBy("annee", "mois", "type_compte").agg(
        F.sum("n").alias("nb_fees"), F.sum("s").cast(D25).alias("total_fees"), F.count(F.lit(1)).alias("nb_accounts")
    )
    return g.select(
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        "type_compte",
        F.col("nb_fees").cast("bigint"),
        "total_fees",
        F.col("nb_accounts").cast("bigint"),
    )


def account_daily_balances(bank) -> DataFrame:
    """Balance of each account before and after each day with completed rows.

    The stored amount is the balance after all of the account's rows, so each
    day's balance is that amount without what later days moved.
    """
    rows = ledger(bank, "account_id", "amount", "date", "direction", "status").filter(
        completed() & (F.col("amount") > 0) & F.col("date").isNotNull()
    )
    moved = {name: F.coalesce(F.sum(F.when(direction(code), F.col("amount"))), F.lit(0)).cast("decimal(25,2)")
             for name, code in (("total_credits", "C"), ("total_debits", "D"))}
    days = (
        rows.filter(direction("C") | direction("D"))
        .groupBy("account_id", F.to_date("date").alias("jour"))
        .agg(*(total.alias(name) for name, total in moved.items()))
    )
    later = Window.partitionBy("account_id").orderBy(F.desc("jour")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("total_credits") - F.col("total_debits")
    accounts = bank.accounts.select(F.col("id").alias("account_id"), F.col("amount").alias("stored"))
    end = F.col("stored") - F.coalesce(F.sum(net).over(later), F.lit(0))
    return (
        days.join(accounts, "account_id")
        .withColumn("solde_fin", end.cast("decimal(27,2)"))
        .select(
            "account_id", "jour", (F.col("solde_fin") - net).cast("decimal(27,2)").alias("solde_debut"),
            "total_credits", "total_debits", "solde_fin",
        )
    )


def transfer_pair_velocity(transfers: DataFrame) -> DataFrame:
    """For each transfer, the number and sum of its pair's transfers in the 24 hours up to it.

    A busy pair is cut into days: each transfer is also shown to the day after
    its own, so a window never needs more than two days of one pair.
    """
    day = 86_400_000_000
    columns = ["transfer_id", "source_id", "dest_id", "executed_at", "amount"]
    rows = transfers.select(columns).distinct().filter("amount > 0 AND source_id != dest_id")
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "executed_at")
    shown = rows.withColumn("moment", moment).withColumn("own_day", F.floor(F.col("moment") / day))
    shown = shown.withColumn("day", F.explode(F.array("own_day", F.col("own_day") + 1)))
    window = Window.partitionBy("source_id", "dest_id", "day").orderBy("moment").rangeBetween(1 - day, 0)
    return (
        shown.withColumn("nb_24h", F.count(F.lit(1)).over(window))
        .withColumn("total_24h", F.sum("amount").over(window).cast("decimal(25,2)"))
        .filter("day = own_day")
        .select("transfer_id", "source_id", "dest_id", "executed_at", "nb_24h", "total_24h")
    )
