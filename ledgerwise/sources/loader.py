"""Reading the bank tables under their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.sources.schema import ALL_TABLES, SCHEMAS


#: Folders of a ledger that is laid out by status and month.
CLUSTERED_BY = ("status_part", "month_part")


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with an incompatible type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    if isinstance(declared, T.LongType) and isinstance(
        stored, (T.IntegerType, T.ShortType, T.ByteType)
    ):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def table_path(path: str, table: str) -> str:
    """Location of one table under a snapshot folder."""
    return os.path.join(path, f"{table}.parquet")


def read_table(spark: SparkSession, path: str, table: str, files: Sequence[str] = ()) -> DataFrame:
    """Read one table, or only the given files of it, under its declared schema.

    The file's own schema (taken from the Parquet footers, no data is read) is
    checked first: a missing column or an incompatible type fails the read
    instead of silently producing nulls.
    """
    location = table_path(path, table)
    declared = SCHEMAS[table]
    stored = {f.name: f.dataType for f in spark.read.parquet(location).schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{table}: column {field.name} is missing in {location}")
        if not _compatible(field.dataType, stored[field.name]):
            raise SchemaMismatch(
                f"{table}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if set(CLUSTERED_BY) <= set(stored):
        # The status comes from the folder, so that filters on it choose folders.
        folders = [T.StructField(c, T.StringType()) for c in CLUSTERED_BY]
        reader = spark.read.schema(T.StructType([*declared, *folders])).option("basePath", location)
        rows = reader.parquet(*(files or [location]))
        status = F.substring(CLUSTERED_BY[0], 2, 1 << 30).alias("status")
        return rows.select(*(status if c == "status" else c for c in declared.names))
    return spark.read.schema(declared).parquet(*(files or [location]))


class Bank:
    """The bank's tables as DataFrames, read lazily on first use.

    A ``Bank`` is either backed by a snapshot folder holding one Parquet file
    per table, or built from DataFrames that callers already have (for example
    a new snapshot produced by a settlement, or small tables in tests).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.distinct_ledger = False  # whether the ledger is known to hold no repeats

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} is not part of this bank")
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def replace(self, **frames: DataFrame) -> "Bank":
        """A new bank sharing every table except the ones given."""
        merged = dict(self._frames)
        merged.update(frames)
        out = Bank(self.spark, self.path, merged)
        out.distinct_ledger = self.distinct_ledger and "transactions" not in frames
        return out

    def with_distinct(self, ledger: DataFrame) -> "Bank":
        """The same bank with a ledger that is known to hold no repeats."""
        out = self.replace(transactions=ledger)
        out.distinct_ledger = True
        return out

    @staticmethod
    def from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Bank":
        return Bank(spark, None, frames)


def load_bank(spark: SparkSession, path: str) -> Bank:
    """Open a snapshot folder of bank tables.

    Also makes sure the session has a checkpoint folder, which the jobs use to
    cut lineage, and a bound for what one task reads.
    """
    from ledgerwise.session import bound_tasks, ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    bound_tasks(spark)
    return Bank(spark, path)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def table_row_counts(bank: Bank, tables=ALL_TABLES) -> DataFrame:
    """Rows read per table, exact repeats included: one row per table."""
    parts = [
        bank.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.col("rows").cast("bigint").alias("rows")
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
