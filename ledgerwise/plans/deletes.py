"""Deleting rows under the schema's restrict, cascade and set-null policies.

The ids to delete are given as a DataFrame (or a list), so a purge of
millions of rows stays a set of semi-joins rather than a literal list.
No cascade is deeper than one hop: nothing references the two bridge tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import id_text
from ledgerwise.operators.lineage import pin
from ledgerwise.sources import writers
from ledgerwise.sources.loader import Bank
from ledgerwise.sources.schema import FOREIGN_KEYS, PRIMARY_KEYS


def _ids(bank: Bank, ids: DataFrame | Iterable[int]) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias("_del")).filter(F.col("_del").isNotNull()).distinct()
    return bank.spark.createDataFrame([(int(i),) for i in ids], "_del bigint").distinct()


def _references(table: str, policy: str) -> list[tuple[str, str]]:
    return [(child, col) for child, col, parent, pol in FOREIGN_KEYS if parent == table and pol == policy]


def _union(parts: list[DataFrame], schema: str, spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_restrict(bank: Bank, table: str, ids) -> DataFrame:
    """Child rows whose restrict reference forbids deleting the chosen parents."""
    targets = pin(_ids(bank, ids))  # a plain table, so that the join can split a parent with very many rows
    # Repeats go before the join: grouping its result would keep it from being split.
    parts = []
    for child, col in _references(table, "restrict"):
        rows = bank.table(child).select(F.col(col).alias("parent_id"), F.col("id").cast("string").alias("child_key")).distinct()
        parts.append(
            rows.join(targets, rows["parent_id"] == targets["_del"], "inner").select(
                "parent_id", F.lit(child).alias("child_table"), "child_key", F.lit(col).alias("column")
            )
        )
    schema = "parent_id bigint, child_table string, child_key string, column string"
    return _union(parts, schema, bank.spark)


def delete_cascade(bank: Bank, table: str, ids) -> DataFrame:
    """Bridge rows that disappear with the chosen customers, beneficiaries or audit rows."""
    targets = _ids(bank, ids)
    parts = []
    for child, col in _references(table, "cascade"):
        key_a, key_b = PRIMARY_KEYS[child]
        rows = bank.table(child)
        parts.append(
            rows.join(targets, rows[col] == targets["_del"], "left_semi").select(
                F.lit(child).alias("table_name"),
                F.col(key_a).alias("customer_id"),
                F.col(key_b).alias("linked_id"),
            )
        )
    schema = "table_name string, customer_id bigint, linked_id bigint"
    return _union(parts, schema, bank.spark).distinct()


def delete_set_null(bank: Bank, table: str, ids) -> DataFrame:
    """References cleared when the chosen ledger rows or cards are deleted."""
    targets = _ids(bank, ids)
    parts = []
    for child, col in _references(table, "set_null"):
        rows = bank.table(child)
        parts.append(
            rows.join(targets, rows[col] == targets["_del"], "left_semi").select(
                F.lit(child).alias("table_name"), F.col("id").alias("key"), F.lit(col).alias("column")
            )
        )
    schema = "table_name string, key bigint, column string"
    return _union(parts, schema, bank.spark).distinct()


def _apply(bank: Bank, table: str, targets: DataFrame) -> dict[str, DataFrame]:
    """New versions of every table the delete changes."""
    changed = {table: bank.table(table).join(targets, F.col("id") == targets["_del"], "left_anti")}
    for child, col in _references(table, "cascade"):
        rows = bank.table(child)
        changed[child] = rows.join(targets, rows[col] == targets["_del"], "left_anti")
    for child, col in _references(table, "set_null"):
        rows = changed.get(child, bank.table(child))
        hit = targets.select(F.col("_del").alias("_hit"), F.lit(True).alias("_is_hit"))
        joined = rows.join(hit, rows[col] == hit["_hit"], "left")
        changed[child] = joined.withColumn(
            col, F.when(F.col("_is_hit"), F.lit(None).cast("bigint")).otherwise(F.col(col))
        ).select(*rows.columns)
    return changed


def delete_rows(bank: Bank, table: str, ids, output: str | None = None) -> DataFrame:
    """Delete ``ids`` of ``table`` under all three policies, reporting every effect.

    Ids that ``table`` doesn't have are dropped first. Then restrict is tested:
    any restricting reference refuses the whole delete and the report lists the
    referenced ids as ``refused``. Otherwise the deleted, cascaded and set-null
    rows are reported and a new snapshot of every changed table is written to a
    new version folder.
    """
    spark = bank.spark
    targets = pin(_ids(bank, ids).join(bank.table(table), F.col("_del") == F.col("id"), "left_semi"))
    blockers = delete_restrict(bank, table, targets)
    if blockers.limit(1).count() > 0:
        return blockers.select(
            F.lit(table).alias("table_name"), F.col("parent_id").cast("string").alias("key"), F.lit("refused").alias("action")
        ).distinct()
    deleted = (
        bank.table(table)
        .join(targets, F.col("id") == targets["_del"], "left_semi")
        .select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("key"), F.lit("deleted").alias("action"))
    )
    cascaded = delete_cascade(bank, table, targets).select(
        "table_name", id_text("customer_id", "linked_id").alias("key"), F.lit("cascaded").alias("action")
    )
    cleared = delete_set_null(bank, table, targets).select(
        "table_name",
        F.col("key").cast("string").alias("key"),
        F.concat(F.lit("set_null:"), F.col("column")).alias("action"),
    )
    report = deleted.unionByName(cascaded).unionByName(cleared).distinct()
    root = output or writers.work_folder(spark, "delete_rows")
    version = writers.new_version(root)
    for name, df in _apply(bank, table, targets).items():
        writers.write_table(df, version, name)
    writers.write_table(report, version, "_delete_report")
    writers.publish(spark, version)
    return spark.read.parquet(f"{version}/_delete_report.parquet")

