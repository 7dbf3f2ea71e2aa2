"""Column profiles of a growing table from stored sketches, without reading its earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.plans.profiles import DEFAULT_PROFILE_COLUMNS
from ledgerwise.sources import writers

SKETCHES = "sketches"
LOG2_BUCKETS = 14  # a standard error of about 0.8 %


def add_to_profile(rows: DataFrame, store: str, columns: Sequence[str] = DEFAULT_PROFILE_COLUMNS) -> None:
    """Sketch the leading prefixes of ``columns`` over new rows and keep the sketches in ``store``.

    One row of sketches is stored for each call. Rows given twice change
    nothing, as the sketches count different values. A null counts as a value.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    sketches = [
        F.struct(
            F.lit(k).alias("seq"),
            F.lit(c).alias("column_name"),
            F.hll_sketch_agg(F.xxhash64(*parts[: 2 * k]), LOG2_BUCKETS).alias("sketch"),
            F.coalesce(F.max(F.col(c).isNull()), F.lit(False)).alias("has_null"),
        )
        for k, c in enumerate(columns, 1)
    ]
    writers.write_new_version(rows.agg(F.array(*sketches).alias("s")).select(F.inline("s")), store, SKETCHES)


def stored_profile(spark: SparkSession, store: str) -> DataFrame:
    """Estimated cardinality of each column prefix over all rows added so far, and whether each column holds nulls."""
    sketches = writers.read_versions(spark, store, SKETCHES)
    if sketches is None:
        raise FileNotFoundError(f"no profile under {store}")
    return sketches.groupBy("seq", "column_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("cardinality_estimate"),
        F.when(F.max("has_null"), "YES").otherwise("").alias("nullable"),
    )
