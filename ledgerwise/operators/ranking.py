"""Global ranks and row numbers without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
The operators here keep the work distributed:

* ``row_numbers`` range-partitions the rows on a total order, numbers them
  inside each partition, and adds per-partition offsets. The offsets table has
  one row per shuffle partition, so broadcasting it is bounded by the
  partition count, not by the data.
* ``rank_columns`` ranks several metrics of one frame in a single pass: the
  metrics are unpivoted into (key, metric, value) rows and numbered together
  on (metric, value, key). A value's standard rank is the smallest row number
  holding it (a partial aggregate, so a value shared by a third of the rows
  costs no more than any other); its dense rank is its position among the
  distinct values of the metric.
* ``counts_of`` ranks a few rows among all others by counting those before them.
* ``ntile`` turns row numbers into SQL ``NTILE`` buckets (sizes differ by at
  most one, larger buckets first).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerwise.operators.lineage import pin

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "row_number",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number following ``order``, which must be a total order.

    ``total`` optionally names a column that receives the overall row count.
    The numbered rows are checkpointed to the session's checkpoint folder, so
    every later use (and any retried task) reads the same numbering.
    """
    parts = _partition_count(df)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_rk_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_rk_mid", _LOCAL_BITS).alias("_rk_pid"),
        F.col("_rk_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_rk_local"),
    )
    # The range boundaries come from a sample, and every consumer of the
    # numbering must see the same partitions: pin them with a reliable
    # checkpoint (also cutting the lineage a retried task would replay).
    tagged = pin(tagged)
    counts = tagged.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per shuffle partition: a bounded table, so this window and the
    # broadcast below stay small whatever the data size.
    w = Window.orderBy("_rk_pid")
    offsets = counts.select(
        "_rk_pid",
        F.coalesce(F.sum("_rk_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_rk_off"
        ),
        F.sum("_rk_n")
        .over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_rk_total"),
    )
    joined = tagged.join(F.broadcast(offsets), "_rk_pid", "inner")
    extra = [(F.col("_rk_off") + F.col("_rk_local") + 1).cast("bigint").alias(out)]
    if total:
        extra.append(F.col("_rk_total").cast("bigint").alias(total))
    return joined.select(*[F.col(c) for c in df.columns], *extra)


@dataclass(frozen=True)
class RankSpec:
    """Which ranks of one metric to compute.

    ``value`` is ordered descending unless ``descending`` is False; nulls come
    last. ``rank`` is 1 + the number of rows with a strictly better value,
    ``dense`` the position among distinct values, ``row_number`` the position
    with ties broken by the key (ascending), ``total`` the row count.
    """

    value: str
    rank: str | None = None
    dense: str | None = None
    row_number: str | None = None
    total: str | None = None
    descending: bool = True


def _common_type(df: DataFrame, specs: Sequence[RankSpec]) -> T.DataType:
    types = [df.schema[s.value].dataType for s in specs]
    if all(isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)) for t in types):
        return T.LongType()
    if all(isinstance(t, (T.DecimalType, T.LongType, T.IntegerType)) for t in types):
        scale = max((t.scale for t in types if isinstance(t, T.DecimalType)), default=0)
        return T.DecimalType(38, scale)
    return T.DoubleType()


def rank_columns(df: DataFrame, key: str, specs: Sequence[RankSpec]) -> DataFrame:
    """Add the ranks described by ``specs`` to ``df``; ``key`` must be unique.

    ``df`` is checkpointed first: the range partitioner samples its input and
    the result is joined back to it; neither should recompute the aggregation
    that produced it.
    """
    df = pin(df)
    vtype = _common_type(df, specs)
    entries = []
    for i, s in enumerate(specs):
        v = F.col(s.value).cast(vtype)
        entries.append(F.struct(F.lit(i).alias("_m"), (-v if s.descending else v).alias("_sv")))
    long = df.select(F.col(key).alias("_key"), F.inline(F.array(*entries)))
    numbered = row_numbers(
        long, [F.col("_m").asc(), F.col("_sv").asc_nulls_last(), F.col("_key").asc()], out="_rn"
    )
    firsts = numbered.groupBy("_m", "_sv").agg(F.min("_rn").alias("_first"))
    if any(s.dense for s in specs):
        firsts = row_numbers(firsts, [F.col("_m").asc(), F.col("_sv").asc_nulls_last()], out="_drn")
    else:
        firsts = firsts.withColumn("_drn", F.lit(0).cast("bigint"))
    # A value may hold a third of the rows: only a join with a plain table can be split.
    firsts = pin(firsts)
    starts = numbered.groupBy("_m").agg(F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n"))
    dstarts = firsts.groupBy("_m").agg(F.min("_drn").alias("_dstart"))
    per_metric = starts.join(dstarts, "_m")
    ranked = (
        numbered.join(firsts, [numbered["_m"] == firsts["_m"], numbered["_sv"].eqNullSafe(firsts["_sv"])])
        .drop(firsts["_m"])
        .drop(firsts["_sv"])
        .join(F.broadcast(per_metric), "_m")
        .select(
            "_key",
            "_m",
            (F.col("_first") - F.col("_start") + 1).alias("_rank"),
            (F.col("_drn") - F.col("_dstart") + 1).alias("_dense"),
            (F.col("_rn") - F.col("_start") + 1).alias("_rown"),
            F.col("_n"),
        )
    )
    aggs = []
    for i, s in enumerate(specs):
        for name, col, typ in (
            (s.rank, "_rank", "int"),
            (s.dense, "_dense", "int"),
            (s.row_number, "_rown", "bigint"),
            (s.total, "_n", "bigint"),
        ):
            if name:
                aggs.append(F.max(F.when(F.col("_m") == i, F.col(col))).cast(typ).alias(name))
    wide = ranked.groupBy("_key").agg(*aggs)
    return df.join(wide, df[key] == wide["_key"], "inner").drop("_key")


def counts_of(df: DataFrame, conditions: Sequence[Column], at_once: int = 200) -> list[int]:
    """How many rows of ``df`` meet each condition, many of them counted in one pass.

    With conditions like "greater than this value", that ranks a few rows among
    all others without sorting those.
    """
    out: list[int] = []
    for at in range(0, len(conditions), at_once):
        out += df.agg(*(F.count_if(c).alias(f"_{i}") for i, c in enumerate(conditions[at : at + at_once]))).first()
    return out


def ntile(row_number: str | Column, total: str | Column, buckets: int) -> Column:
    """SQL NTILE bucket of a 1-based row number among ``total`` rows."""
    rn = F.col(row_number) if isinstance(row_number, str) else row_number
    n = F.col(total) if isinstance(total, str) else total
    base = F.floor(n / buckets).cast("bigint")
    rem = (n % buckets).cast("bigint")
    big = rem * (base + 1)
    return (
        F.when(rn <= big, F.floor((rn - 1) / (base + 1)) + 1)
        .otherwise(rem + F.floor((rn - big - 1) / base) + 1)
        .cast("int")
    )
