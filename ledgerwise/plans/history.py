"""Account behaviour against its own history.

The ledger is first reduced to one row per (account, calendar month) with a
partial aggregate. The trailing windows then run per account over that
monthly table, whose size per account is bounded by the number of months, so
even the busiest account costs one small window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.ledger import completed, ledger, owned_accounts
from ledgerwise.functions.numeric import exact_mean
from ledgerwise.functions.text import money_text

D25 = T.DecimalType(25, 2)


def _trailing_mean(col: str, lookback: int, window: Window, precision: int) -> Column:
    frame = window.rowsBetween(-lookback, -1)
    return F.round(exact_mean(F.sum(col).over(frame), F.count(col).over(frame)), 2).cast(
        T.DecimalType(precision, 2)
    )


def account_monthly_history(bank, lookback: int = 3) -> DataFrame:
    """Count, volume and ATM total per account-month with trailing active-month means."""
    return _monthly_history(bank, lookback).drop("_gap")


def _monthly_history(bank, lookback: int = 3) -> DataFrame:
    """Count, volume and ATM total per account-month with trailing active-month means.

    The means cover up to ``lookback`` previous months *that have activity*;
    months without completed rows have no row and are skipped. Means are exact
    and rounded half-up to two places; null for an account's first month.
    """
    rows = ledger(bank, "status", "amount", "date", "account_id", "type_id").filter(
        completed() & (F.col("amount") > 0) & F.col("date").isNotNull()
    )
    monthly = rows.groupBy("account_id", F.year("date").alias("annee"), F.month("date").alias("mois")).agg(
        F.count(F.lit(1)).alias("nb_tx"),
        F.sum("amount").alias("volume_mensuel"),
        F.sum(F.when(F.col("type_id") == 3, F.col("amount")).otherwise(0)).alias("retraits_dab"),
    )
    accounts = owned_accounts(bank).select(F.col("id").alias("account_id"), "num_acc", "client")
    hist = monthly.join(accounts, "account_id", "inner")
    w = Window.partitionBy("account_id").orderBy("annee", "mois")
    return hist.select(
        F.col("account_id").alias("compte_id"),
        "num_acc",
        "client",
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        F.col("nb_tx").cast("bigint"),
        F.col("volume_mensuel").cast(D25),
        F.col("retraits_dab").cast(D25),
        _trailing_mean("nb_tx", lookback, w, 19).alias("moy_nb_tx_3m"),
        _trailing_mean("volume_mensuel", lookback, w, 29).alias("moy_volume_3m"),
        _trailing_mean("retraits_dab", lookback, w, 29).alias("moy_retraits_3m"),
        F.lag("nb_tx").over(w).cast("bigint").alias("nb_tx_mois_prec"),
        (F.col("annee") * 12 + F.col("mois")
         - F.lag(F.col("annee") * 12 + F.col("mois")).over(w)).alias("_gap"),
    )


def _with_history(hist: DataFrame) -> DataFrame:
    """Months that have at least one earlier active month."""
    return hist.filter(F.col("moy_volume_3m").isNotNull())


def _exceeds(value: str, baseline: str, factor: int) -> Column:
    return (F.col(baseline) > 0) & (
        F.col(value).cast(T.DecimalType(30, 2)) > F.lit(factor).cast(T.DecimalType(10, 0)) * F.col(baseline)
    )


def volume_spikes(bank, factor: int = 2) -> DataFrame:
    """Months whose volume exceeds ``factor`` x the trailing active-month mean."""
    h = _with_history(_monthly_history(bank))
    return h.filter(_exceeds("volume_mensuel", "moy_volume_3m", factor)).select(
        "compte_id", "annee", "mois", "volume_mensuel", "moy_volume_3m"
    )


def atm_spikes(bank, factor: int = 3) -> DataFrame:
    """Months whose ATM withdrawals exceed ``factor`` x their trailing mean (a zero baseline never fires)."""
    h = _with_history(_monthly_history(bank))
    return h.filter(_exceeds("retraits_dab", "moy_retraits_3m", factor)).select(
        "compte_id", "annee", "mois", "retraits_dab", "moy_retraits_3m"
    )


def frequency_spikes(bank, factor: int = 3) -> DataFrame:
    """Months whose completed count exceeds ``factor`` x the trailing mean count."""
    h = _with_history(_monthly_history(bank))
    return h.filter(_exceeds("nb_tx", "moy_nb_tx_3m", factor)).select(
        "compte_id", "annee", "mois", "nb_tx", "moy_nb_tx_3m"
    )


def dormant_reactivations(bank, threshold: int = 5) -> DataFrame:
    """Busy months that follow at least one calendar month without completed activity.

    The gap is measured on calendar month indexes, so December to February
    counts and December to January does not.
    """
    h = _monthly_history(bank)
    return h.filter((F.col("_gap") >= 2) & (F.col("nb_tx") > threshold)).select(
        "compte_id", "annee", "mois", "nb_tx", (F.col("_gap") - 1).cast("int").alias("months_idle")
    )


def behaviour_anomalies(bank) -> DataFrame:
    """Account-months raising volume, ATM, dormancy or frequency signals.

    The dormancy signal tests the previous active month's count against 0,
    which cannot fire because idle months have no row; it is kept for
    compatibility of the signal text, and ``dormant_reactivations``
    implements the calendar-gap test.
    """
    h = _with_history(_monthly_history(bank))
    signals = F.concat_ws(
        " | ",
        F.when(
            _exceeds("volume_mensuel", "moy_volume_3m", 2),
            F.concat(F.lit("Volume 2x moy. 3 mois ("), money_text("moy_volume_3m"), F.lit("€)")),
        ),
        F.when(
            _exceeds("retraits_dab", "moy_retraits_3m", 3),
            F.concat(F.lit("Retraits DAB 3x moy. ("), money_text("moy_retraits_3m"), F.lit("€)")),
        ),
        F.when(
            (F.col("nb_tx_mois_prec") == 0) & (F.col("nb_tx") > 5),
            F.concat(F.lit("Inactif M-1, "), F.col("nb_tx").cast("string"), F.lit(" tx ce mois")),
        ),
        F.when(
            _exceeds("nb_tx", "moy_nb_tx_3m", 3),
            F.concat(F.lit("Freq. 3x moy. ("), money_text("moy_nb_tx_3m"), F.lit(" tx/mois)")),
        ),
    )
    ratio = F.when(
        F.col("moy_volume_3m") > 0,
        money_text(F.try_divide(F.col("volume_mensuel"), F.col("moy_volume_3m"))),
    ).otherwise(F.lit("—"))
    out = h.select(
        "compte_id",
        F.concat(F.col("annee").cast("string"), F.lit("-"), F.lpad(F.col("mois").cast("string"), 2, "0")).alias(
            "periode"
        ),
        "client",
        "num_acc",
        "nb_tx",
        "volume_mensuel",
        "retraits_dab",
        F.col("moy_volume_3m").alias("moy_volume_3mois"),
        ratio.alias("ratio_vs_historique"),
        signals.alias("signaux_anomalie"),
        "annee",
        "mois",
        F.try_divide(F.col("volume_mensuel"), F.col("moy_volume_3m")).alias("_ratio"),
    ).filter(F.col("signaux_anomalie") != "")
    return out.orderBy(
        F.col("annee").desc(), F.col("mois").desc(), F.col("_ratio").desc_nulls_last(), F.col("compte_id")
    ).drop("annee", "mois", "_ratio")
