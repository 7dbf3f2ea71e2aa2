"""Analytical reports over one snapshot of the bank.

Every report aggregates the ledger to account grain first (a partial
aggregate, so the clearing account that carries a tenth of all rows is
combined map-side) and only then joins the accounts and customers
dimensions. Global ranks come from ``operators.ranking`` rather than an
unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.ledger import (
    account_types,
    completed,
    direction,
    ledger,
    owned_accounts,
    valid_amount,
)
from ledgerwise.functions.numeric import mean_half_up, exact_mean
from ledgerwise.functions.text import norm
from ledgerwise.operators.lineage import pin
from ledgerwise.operators.ranking import RankSpec, counts_of, ntile, rank_columns

D25 = T.DecimalType(25, 2)
MOST_RANKED_ALONE = 10_000


def _completed_ledger(bank, *columns: str) -> DataFrame:
    return ledger(bank, "status", "amount", *columns).filter(completed() & valid_amount())


def top_customers(bank, n: int = 10) -> DataFrame:
    """Customers ranked by completed volume, deposits and count; volume rank <= n kept.

    Volume adds amounts regardless of direction; deposits are credits of type
    4; debits are any debit. Each rank is 1 + the number of customers with a
    strictly greater value, so ties can return more than ``n`` rows.
    """
    rows = _completed_ledger(bank, "account_id", "direction", "type_id", "date").filter(F.col("date").isNotNull())
    per_account = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("nb"),
        F.sum("amount").alias("volume"),
        F.sum(F.when(direction("C") & (F.col("type_id") == 4), F.col("amount")).otherwise(0)).alias(
            "deposits"
        ),
        F.sum(F.when(direction("D"), F.col("amount")).otherwise(0)).alias("debits"),
    )
    accounts = owned_accounts(bank).select(
        F.col("id").alias("account_id"), F.col("customer_id"), F.col("client")
    )
    per_customer = (
        per_account.join(accounts, "account_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.first("client").alias("client"),
            F.sum("nb").alias("nb_transactions"),
            F.sum("volume").cast(D25).alias("volume_total_eur"),
            F.sum("deposits").cast(D25).alias("total_depots_eur"),
            F.sum("debits").cast(D25).alias("total_debits_eur"),
        )
        .withColumnRenamed("customer_id", "client_id")
    )
    per_customer = pin(per_customer)
    least = per_customer.select("volume_total_eur").orderBy(F.desc("volume_total_eur")).limit(n).collect()
    best = per_customer.filter(F.col("volume_total_eur") >= (least[-1][0] if least else 0))
    ranks = {"volume_total_eur": "rang", "total_depots_eur": "rang_depots", "nb_transactions": "rang_activite"}
    rows = best.select("client_id", *ranks).limit(MOST_RANKED_ALONE + 1).collect()
    if len(rows) > MOST_RANKED_ALONE:  # very many customers share a volume
        ranked = rank_columns(per_customer, "client_id", [RankSpec(value, rank=rank) for value, rank in ranks.items()])
        ranked = ranked.filter(F.col("rang") <= n)
    else:
        values = list({(value, row[value]) for row in rows for value in ranks})
        greater = dict(zip(values, counts_of(per_customer, [F.col(name) > v for name, v in values]), strict=True))
        places = [(row.client_id, *(greater[value, row[value]] + 1 for value in ranks)) for row in rows]
        schema = "client_id bigint, rang bigint, rang_depots bigint, rang_activite bigint"
        ranked = best.join(F.broadcast(bank.spark.createDataFrame(places, schema)), "client_id")
    return ranked.select(
        F.col("rang").cast("int"),
        F.col("client_id").cast("bigint"),
        "client",
        F.col("nb_transactions").cast("bigint"),
        "volume_total_eur",
        "total_depots_eur",
        "total_debits_eur",
        F.col("rang_depots").cast("int"),
        F.col("rang_activite").cast("int"),
    )


def cash_deposits(bank) -> DataFrame:
    """Completed cash deposits with their id, account, year, month and amount."""
    rows = _completed_ledger(bank, "account_id", "type_id", "direction", "date")
    return rows.filter((F.col("type_id") == 4) & direction("C") & F.col("date").isNotNull()).select(
        "id", "account_id", F.year("date").alias("annee"), F.month("date").alias("mois"), "amount"
    )


def account_month_deposits(deposits: DataFrame) -> DataFrame:
    """Count ``n`` and sum ``s`` of deposits per account and month."""
    return deposits.groupBy("account_id", "annee", "mois").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )


def deposit_groups(bank, sums: DataFrame | None = None) -> DataFrame:
    """Completed cash deposits per (year, month, NFC account type).

    Returns count, exact sum, unrounded mean and distinct account count. The
    ledger is reduced to (account, month) first, so the distinct account count
    is a plain row count and no ``count(distinct)`` shuffle is needed. With
    stored ``sums`` (see ``plans.deposit_sums``) the ledger isn't read.
    """
    per_account_month = account_month_deposits(cash_deposits(bank)) if sums is None else sums
    types = account_types(bank.accounts).select(
        F.col("id").alias("account_id"), F.col("type_nfc").alias("type_compte")
    )
    return (
        per_account_month.join(types, "account_id", "inner")
        .groupBy("annee", "mois", "type_compte")
        .agg(
            F.sum("n").alias("nb_depots"),
            F.sum("s").cast(D25).alias("montant_total_eur"),
            F.count(F.lit(1)).alias("nb_comptes_actifs"),
        )
        .withColumn("moyenne_exacte", exact_mean("montant_total_eur", "nb_depots"))
    )


def monthly_deposit_totals(bank, sums: DataFrame | None = None) -> DataFrame:
    """Sum of completed cash deposits by year, month and account type."""
    return deposit_groups(bank, sums).select(
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        F.col("type_compte").alias("type"),
        F.col("montant_total_eur").alias("total"),
    )


def monthly_deposits(bank, sums: DataFrame | None = None) -> DataFrame:
    """Monthly deposits per account type with running total, change and best-month rank.

    The windows run per account type over the monthly aggregate (one row per
    month and type), which is bounded by the calendar, not by the ledger.
    """
    g = deposit_groups(bank, sums)
    by_type = Window.partitionBy("type_compte").orderBy("annee", "mois")
    running = by_type.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = Window.partitionBy("type_compte").orderBy(F.col("montant_total_eur").desc())
    return g.select(
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        "type_compte",
        F.col("nb_depots").cast("bigint"),
        "montant_total_eur",
        mean_half_up("montant_total_eur", "nb_depots", 2, 19).alias("montant_moyen_eur"),
        F.col("nb_comptes_actifs").cast("bigint"),
        F.sum("montant_total_eur").over(running).cast(T.DecimalType(35, 2)).alias("cumul_depots_eur"),
        (F.col("montant_total_eur") - F.lag("montant_total_eur").over(by_type))
        .cast(T.DecimalType(26, 2))
        .alias("variation_vs_mois_prec"),
        F.rank().over(best).cast("int").alias("rang_meilleur_mois"),
    )


def deposit_rollup(bank, sums: DataFrame | None = None) -> DataFrame:
    """Year -> month -> type subtotals of the monthly deposit groups.

    The rollup runs over the detail groups, not the raw rows: the mean is the
    plain mean of the groups' unrounded means and the active-account count is
    the sum of the groups' distinct counts.
    """
    g = deposit_groups(bank, sums)
    rolled = g.rollup("annee", "mois", "type_compte").agg(
        F.sum("nb_depots").alias("nb_depots"),
        F.sum("montant_total_eur").alias("montant_total_eur"),
        exact_mean(F.sum("moyenne_exacte"), F.count(F.lit(1))).alias("moyenne"),
        F.sum("nb_comptes_actifs").alias("nb_comptes_actifs"),
        F.grouping("annee").alias("ga"),
        F.grouping("mois").alias("gm"),
        F.grouping("type_compte").alias("gt"),
    )
    return rolled.orderBy("ga", "annee", "gm", "mois", "gt", "type_compte").select(
        F.when(F.col("ga") == 1, F.lit("TOTAL GÉNÉRAL")).otherwise(F.col("annee").cast("string")).alias("annee"),
        F.when(F.col("gm") == 1, F.lit("Sous-total")).otherwise(F.col("mois").cast("string")).alias("mois"),
        F.when(F.col("gt") == 1, F.lit("Tous types")).otherwise(F.col("type_compte")).alias("type_compte"),
        F.col("nb_depots").cast("bigint"),
        F.col("montant_total_eur").cast(T.DecimalType(35, 2)),
        F.round("moyenne", 2).cast(T.DecimalType(19, 2)).alias("montant_moyen_eur"),
        F.col("nb_comptes_actifs").cast("bigint"),
        F.col("ga").cast("int").alias("est_total_annee"),
        F.col("gm").cast("int").alias("est_total_mois"),
        F.col("gt").cast("int").alias("est_total_type"),
    )


def account_activity(bank, accounts: DataFrame) -> DataFrame:
    """Per account: count, sum and half-up mean of its completed ledger rows (0 if none)."""
    per_account = _completed_ledger(bank, "account_id").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.sum("amount").alias("volume_tx")
    )
    joined = accounts.join(per_account, accounts["id"] == per_account["account_id"], "left").drop(
        "account_id"
    )
    return joined.withColumns(
        {
            "nb_transactions": F.coalesce(F.col("nb_transactions"), F.lit(0)).cast("bigint"),
            "montant_moyen_tx": F.coalesce(
                mean_half_up("volume_tx", "nb_transactions", 2, 19), F.lit(0).cast(T.DecimalType(19, 2))
            ),
            "volume_tx": F.coalesce(F.col("volume_tx"), F.lit(0)).cast(D25),
        }
    )


def account_activity_ranking(bank, limit: int = 30) -> DataFrame:
    """Activity ranks, activity and balance quartiles and percentile; the most active kept.

    Idle accounts take part in every ranking and are dropped afterwards.
    Quartiles break ties by the lower account id; dense ranks and the
    percentile keep ties together. Whoever is more active than one of the
    accounts kept is kept as well, so only balances are compared with all others.
    """
    population = account_types(owned_accounts(bank))
    by_activity = [F.desc("nb_transactions"), F.asc("id")]
    best = pin(account_activity(bank, population).filter("nb_transactions > 0").orderBy(*by_activity).limit(limit))
    kept = best.select("id", "amount").collect()
    richer = [(F.col("amount") > r.amount) | ((F.col("amount") == r.amount) & (F.col("id") < r.id)) for r in kept]
    *richer, size = counts_of(population, [*richer, F.lit(True)])
    places = bank.spark.createDataFrame(
        [(r.id, n + 1, size) for r, n in zip(kept, richer)], "id bigint, rn_solde bigint, n_pop bigint"
    )
    # These windows are over the few rows kept.
    most = Window.orderBy(F.desc("nb_transactions"))
    ranked = best.join(F.broadcast(places), "id").select(
        "*",
        F.dense_rank().over(most).alias("rang_activite"),
        F.dense_rank().over(Window.partitionBy("type_nfc").orderBy(F.desc("nb_transactions"))).alias("rang_dans_type"),
        F.rank().over(most).alias("rk"),
        F.row_number().over(Window.orderBy(*by_activity)).alias("rn"),
    )
    pct = F.when(
        F.col("n_pop") > 1,
        F.round(
            ((F.col("rk") - 1).cast(T.DecimalType(20, 0)) * 100) / (F.col("n_pop") - 1).cast(T.DecimalType(20, 0)),
            1,
        ),
    ).otherwise(F.lit(0))
    return ranked.orderBy("rang_activite", "id").select(
        F.col("id").alias("compte_id"),
        "rang_activite",
        "rang_dans_type",
        "client",
        "num_acc",
        F.col("type").alias("type_compte"),
        "statut",
        "nb_transactions",
        F.round("amount", 2).cast(T.DecimalType(20, 2)).alias("solde_actuel"),
        "volume_tx",
        "montant_moyen_tx",
        F.concat(F.lit("Q"), ntile("rn", "n_pop", 4).cast("string")).alias("quartile_activite"),
        F.concat(F.lit("Q"), ntile("rn_solde", "n_pop", 4).cast("string")).alias("quartile_solde"),
        F.concat(pct.cast(T.DecimalType(4, 1)).cast("string"), F.lit("%")).alias("percentile_activite"),
    )


SUBTOTAL = "★ SOUS-TOTAL"


def account_type_status_cube(bank) -> DataFrame:
    """Type x status counts and balances with both margins and a grand total.

    Ledger counts are reduced to one value per account first, so balances are
    never multiplied by the join. The grand total comes from a global
    aggregate, which yields a row even when there are no accounts.
    """
    per_account = _completed_ledger(bank, "account_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("nb"))
    accounts = account_types(bank.accounts)
    acct = accounts.join(per_account, accounts["id"] == per_account["account_id"], "left").select(
        F.col("type_nfc").alias("t"),
        norm("statut").alias("s"),
        F.coalesce(F.col("nb"), F.lit(0)).alias("nb"),
        "amount",
    )
    measures = [
        F.count(F.lit(1)).alias("nb_comptes"),
        F.coalesce(F.sum("nb"), F.lit(0)).alias("total_transactions"),
        F.round(exact_mean(F.sum("amount"), F.count("amount")), 2).alias("solde_moyen"),
        F.sum("amount").alias("solde_total"),
    ]
    cube = (
        acct.cube("t", "s")
        .agg(*measures, F.grouping("t").alias("gt"), F.grouping("s").alias("gs"))
        .filter(~((F.col("gt") == 1) & (F.col("gs") == 1)))
    )
    margins = cube.select(
        F.when(F.col("gt") == 1, F.lit(SUBTOTAL)).otherwise(F.col("t")).alias("type_compte"),
        F.when(F.col("gs") == 1, F.lit(SUBTOTAL)).otherwise(F.col("s")).alias("statut"),
        "nb_comptes",
        "total_transactions",
        "solde_moyen",
        "solde_total",
        F.col("gs").alias("est_sous_total_type"),
        F.col("gt").alias("est_sous_total_statut"),
        F.col("gt").alias("_o1"),
        F.col("gs").alias("_o2"),
        F.col("t").alias("_k1"),
        F.col("s").alias("_k2"),
    )
    grand = acct.agg(*measures).select(
        F.lit("★ GRAND TOTAL").alias("type_compte"),
        F.lit("★ TOUS").alias("statut"),
        "nb_comptes",
        "total_transactions",
        "solde_moyen",
        "solde_total",
        F.lit(1).alias("est_sous_total_type"),
        F.lit(1).alias("est_sous_total_statut"),
        F.lit(2).alias("_o1"),
        F.lit(2).alias("_o2"),
        F.lit(None).cast("string").alias("_k1"),
        F.lit(None).cast("string").alias("_k2"),
    )
    return (
        margins.unionByName(grand)
        .orderBy("_o1", "_k1", "_o2", "_k2")
        .select(
            "type_compte",
            "statut",
            F.col("nb_comptes").cast("bigint"),
            F.col("total_transactions").cast("bigint"),
            F.col("solde_moyen").cast(T.DecimalType(24, 2)),
            F.col("solde_total").cast(T.DecimalType(30, 2)),
            F.col("est_sous_total_type").cast("int"),
            F.col("est_sous_total_statut").cast("int"),
        )
    )


def account_balances(bank, ids: Iterable[int] | None = None) -> DataFrame:
    """Stored balances of chosen accounts (all when ``ids`` is None), largest first."""
    accounts = bank.accounts
    if ids is not None:
        accounts = accounts.filter(F.col("id").isin([int(i) for i in ids]))
    return accounts.orderBy(F.col("amount").desc_nulls_last(), F.col("id").asc()).select(
        "id", "num_acc", "type", "statut", F.round("amount", 2).cast(T.DecimalType(20, 2)).alias("solde")
    )


def latest_transactions(bank, n: int = 2) -> DataFrame:
    """The n newest ledger rows by id.

    Only rows near the greatest id are read: the range of ids below it grows
    until it holds ``n`` different ones or reaches the smallest.
    """
    least, greatest = bank.transactions.agg(F.min("id"), F.max("id")).first()
    width, near = 16 * n, bank.transactions
    while greatest is not None and greatest - width > least:
        near = bank.transactions.filter(F.col("id") > greatest - width)
        if near.select("id").distinct().limit(n).count() == n:
            break
        width, near = 16 * width, bank.transactions
    return near.distinct().orderBy(F.col("id").desc()).limit(n)


def latest_audit_entries(bank, n: int = 1) -> DataFrame:
    """The n newest audit rows by id."""
    return bank.audit_logs.dropDuplicates(["id"]).orderBy(F.col("id").desc()).limit(n)
