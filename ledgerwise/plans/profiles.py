"""Distributions, column profiles and approximate statistics of the bank tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.ledger import completed, ledger
from ledgerwise.operators.lineage import pin

DEFAULT_PROFILE_COLUMNS = ("status", "account_id", "amount", "direction", "type_id")


def _share_of_total(grouped: DataFrame) -> DataFrame:
    # The window runs over the grouped result (one row per distinct value).
    total = F.sum("nb").over(Window.partitionBy())
    return grouped.withColumn(
        "pct",
        F.round(
            F.col("nb").cast(T.DecimalType(20, 0)) * 100 / total.cast(T.DecimalType(20, 0)), 1
        ).cast(T.DecimalType(5, 1)),
    )


def status_distribution(bank) -> DataFrame:
    """Distinct ledger rows and their percentage per status as stored."""
    g = ledger(bank, "status").groupBy("status").agg(F.count(F.lit(1)).alias("nb"))
    return _share_of_total(g).select("status", F.col("nb").cast("bigint"), "pct")


def type_distribution(bank) -> DataFrame:
    """Distinct ledger rows per type id as stored."""
    return ledger(bank, "type_id").groupBy("type_id").agg(F.count(F.lit(1)).cast("bigint").alias("nb"))


def direction_distribution(bank) -> DataFrame:
    """Distinct ledger rows per direction as stored."""
    return ledger(bank, "direction").groupBy("direction").agg(F.count(F.lit(1)).cast("bigint").alias("nb"))


def account_status_distribution(bank) -> DataFrame:
    """Accounts per status as stored."""
    return bank.accounts.groupBy("statut").agg(F.count(F.lit(1)).cast("bigint").alias("nb"))


def _profile_rows(values: list[tuple[int, str, F.Column, F.Column]], measure: str, mtype: str) -> F.Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(seq).cast("int").alias("seq"),
                    F.lit(name).alias("column_name"),
                    card.cast(mtype).alias(measure),
                    F.when(has_null, F.lit("YES")).otherwise(F.lit("")).alias("nullable"),
                )
                for seq, name, card, has_null in values
            ]
        )
    )


def column_profile(bank, table: str = "transactions", columns: Sequence[str] = DEFAULT_PROFILE_COLUMNS) -> DataFrame:
    """Exact cardinality of each leading prefix of ``columns`` and whether each column holds nulls.

    The full tuples are deduplicated first. Each shorter prefix is then grouped
    from the next longer one, which carries the counts found so far; a null
    counts as a value.
    """
    cols = list(columns)
    level = bank.table(table).select(*cols).distinct()
    for k in range(len(cols), 0, -1):
        longer = range(k + 1, len(cols) + 1)
        level = level.groupBy(*cols[: k - 1]).agg(
            F.count(F.lit(1)).alias(f"_c{k}"),
            F.max(F.col(cols[k - 1]).isNull()).alias(f"_n{k}"),
            *(F.sum(f"_c{j}").alias(f"_c{j}") for j in longer),
            *(F.max(f"_n{j}").alias(f"_n{j}") for j in longer),
        )
    one = level.fillna(0)
    rows = [(k, c, F.col(f"_c{k}"), F.coalesce(F.col(f"_n{k}"), F.lit(False))) for k, c in enumerate(cols, 1)]
    return one.select(_profile_rows(rows, "cardinality", "bigint"))


def column_profile_approx(
    bank,
    table: str = "transactions",
    columns: Sequence[str] = DEFAULT_PROFILE_COLUMNS,
    rsd: float = 0.01,
) -> DataFrame:
    """HyperLogLog estimates of the prefix cardinalities: one pass, no shuffle of the rows."""
    cols = list(columns)
    aggs = []
    for k in range(1, len(cols) + 1):
        aggs.append(F.approx_count_distinct(F.struct(*cols[:k]), rsd).alias(f"_c{k}"))
        aggs.append(F.max(F.col(cols[k - 1]).isNull()).alias(f"_n{k}"))
    one = bank.table(table).select(*cols).agg(*aggs)
    rows = [(k, c, F.col(f"_c{k}"), F.coalesce(F.col(f"_n{k}"), F.lit(False))) for k, c in enumerate(cols, 1)]
    return one.select(_profile_rows(rows, "cardinality_estimate", "double"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles(bank, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed amounts per type (rank error 1/accuracy)."""
    rows = ledger(bank, "status", "amount", "type_id").filter(
        completed() & (F.col("amount") > 0) & F.col("type_id").isNotNull()
    )
    per_type = rows.groupBy("type_id").agg(
        F.percentile_approx(F.col("amount").cast("double"), list(QUANTILES), accuracy).alias("_v")
    )
    return per_type.select(
        "type_id",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("amount"))
        ),
    ).select("type_id", F.col("q").cast("double"), F.col("amount").cast("double"))


def approx_monthly_active_accounts(bank, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct accounts with completed activity per calendar month.

    Repeated rows cannot change a distinct count, so no deduplication is
    needed. Months whose estimate is small are recounted exactly over their
    own rows only, so small counts are exact.
    """
    rows = bank.transactions.filter(
        completed() & (F.col("amount") > 0) & F.col("date").isNotNull() & F.col("account_id").isNotNull()
    ).select(F.year("date").alias("annee"), F.month("date").alias("mois"), "account_id")
    estimate = rows.groupBy("annee", "mois").agg(F.approx_count_distinct("account_id", rsd).alias("est"))
    # One row per calendar month: bounded by the ledger's time span.
    small = estimate.filter(F.col("est") < exact_below).select("annee", "mois")
    exact = (
        rows.join(F.broadcast(small), ["annee", "mois"], "left_semi")
        .groupBy("annee", "mois")
        .agg(F.count_distinct("account_id").alias("exact"))
    )
    return estimate.join(exact, ["annee", "mois"], "left").select(
        F.col("annee").cast("int"),
        F.col("mois").cast("int"),
        F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("active_accounts"),
    )


def heavy_hitter_accounts(bank, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``share`` of all distinct ledger rows.

    Counts are exact (a partial aggregate per account); the per-account table
    is checkpointed so the total and the filter read it once.
    """
    counts = pin(
        ledger(bank, "account_id").filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n").alias("t")).first()["t"] or 0
    return counts.filter(F.col("n") >= F.lit(share * total)).select(
        "account_id",
        F.col("n").cast("double").alias("est_rows"),
        (F.col("n") / F.lit(float(total))).cast("double").alias("share"),
    )
