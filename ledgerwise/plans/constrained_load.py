"""Loading rows under every constraint of the schema, as a database would take them.

Tables load parents first, and a table's rows count in ascending key. Nothing
is sent row by row: references are looked up by value, chains of rows that
refer to each other are followed in doubling steps, and only rows that share a
unique value with another are weighed against each other.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.lineage import pin, stored
from ledgerwise.plans.integrity import UNIQUE_COLLATION, broken_rules, key_of, row_rules
from ledgerwise.sources import writers
from ledgerwise.sources.loader import Bank, empty_table
from ledgerwise.sources.schema import BANK_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS

LOADED, REFUSED = "loaded", "refused"


def loaded_bank(spark: SparkSession, target: str) -> Bank:
    """The bank that all loads into ``target`` have built up; empty tables before the first."""
    versions = writers.complete_versions(spark, target)

    def table(name: str) -> DataFrame:
        paths = [os.path.join(version, LOADED, f"{name}.parquet") for version in versions]
        return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else empty_table(spark, name)

    return Bank.from_frames(spark, {name: table(name) for name in BANK_TABLES})


def _mark_orphans(rows: DataFrame, table: str, loaded: Bank) -> DataFrame:
    """Set ``_orphan`` on rows with a reference to a row of another table that isn't loaded."""
    references = [(column, parent) for child, column, parent, _ in FOREIGN_KEYS if child == table != parent]
    for column, parent in references:
        used = rows.select(F.col(column).alias("_ref")).filter("_ref is not null").distinct()
        # As a stored table it is known to be small, so the rows aren't shuffled to meet it.
        missing = stored(used.join(loaded.table(parent).select(F.col("id").alias("_ref")), "_ref", "left_anti"), "missing_references")
        missing = missing.withColumn("_missing", F.lit(True))
        rows = rows.join(missing, rows[column] == missing["_ref"], "left")
        rows = rows.withColumn("_orphan", F.col("_orphan") | F.coalesce("_missing", F.lit(False))).drop("_ref", "_missing")
    return pin(rows) if references else rows


def _cut_off(rows: DataFrame, column: str, before: DataFrame) -> DataFrame:
    """Ids of rows whose chain of references within their own table meets a row that isn't loaded before them.

    ``before`` holds the rows of earlier loads. Each round doubles the number
    of links that a row looks back, so a chain of n rows takes log2(n) rounds.
    """
    up = F.when(F.col(column) != F.col("id"), F.col(column))
    nodes = rows.select("id", up.alias("up"), (F.col("_invalid") | F.col("_taken") | F.col("_orphan")).alias("bad"))
    links = nodes.filter("up is not null")
    parents = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("bad").alias("parent_bad"))
    old = before.select(F.col("id").alias("up"), F.lit(True).alias("old"))
    held = F.coalesce("old", F.lit(False))
    # A parent that isn't loaded yet has to come earlier in this batch.
    bad = F.col("bad") | ~held & (F.coalesce("parent_bad", F.lit(True)) | (F.col("up") >= F.col("id")))
    state = links.join(parents, "up", "left").join(old, "up", "left").select(
        "id", F.when(~bad & ~held & F.col("next").isNotNull(), F.col("up")).alias("up"), bad.alias("bad")
    )
    state = pin(state)
    while not state.filter("up is not null").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("bad").alias("above_bad"))
        state = pin(
            state.join(above, "up", "left").select(
                "id", F.col("next").alias("up"), (F.col("bad") | F.coalesce("above_bad", F.lit(False))).alias("bad")
            )
        )
    return state.filter("bad").select("id")


def _beaten(rows: DataFrame, table: str, before: DataFrame) -> DataFrame:
    """Ids of rows with a unique value that a row loaded before them has.

    Only values that several rows have are looked at. In each round the rows
    that come first for all of their values are loaded, and rows that share a
    value with them are out. Rows that collide in turn by one column and by
    another need further rounds.
    """

    def claims(of: DataFrame, batch: int, orphan) -> DataFrame:
        place = F.struct(F.lit(batch).alias("batch"), "id").alias("place")
        parts = [
            of.filter(F.col(column).isNotNull()).select(
                place, orphan.alias("orphan"), F.lit(column).alias("column"), F.collate(column, UNIQUE_COLLATION).alias("value")
            )
            for column in UNIQUE_COLUMNS[table]
        ]
        return reduce(DataFrame.unionByName, parts)

    value = ["column", "value"]
    every = claims(before, 0, F.lit(False)).unionByName(claims(rows.filter("not _invalid and not _taken"), 1, F.col("_orphan")))
    shared = every.groupBy(*value).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*value)
    contested = pin(every.join(shared, value, "left_semi"))
    undecided = contested.filter("not orphan")
    owners = []
    while not undecided.isEmpty():
        first = undecided.groupBy(*value).agg(F.min("place").alias("first"))
        wins = undecided.join(first, value).groupBy("place").agg(F.bool_and(F.col("place") == F.col("first")).alias("wins"))
        owned = pin(undecided.join(wins.filter("wins"), "place", "left_semi").select(*value, F.col("place").alias("owner")))
        owners.append(owned)
        decided = undecided.join(owned, value, "left_semi").select("place").distinct()
        undecided = pin(undecided.join(decided, "place", "left_anti"))
    if not owners:
        return rows.select("id").limit(0)
    held = reduce(DataFrame.unionByName, owners)
    return contested.join(held, value).filter("owner < place").select("place.id").distinct()


def _judge(table: str, batch: DataFrame, loaded: Bank) -> DataFrame:
    """The batch's different rows that aren't loaded yet, with the ``reason`` to refuse them (null: none)."""
    before = loaded.table(table)
    rows = batch.select(SCHEMAS[table].names).subtract(before)
    rows = rows.withColumns({"_invalid": F.size(broken_rules(row_rules(table))) > 0, "_orphan": F.lit(False)})
    keys = list(PRIMARY_KEYS[table])
    rows = rows.join(before.select(*keys, F.lit(True).alias("_taken")), keys, "left")
    rows = _mark_orphans(pin(rows.withColumn("_taken", F.coalesce("_taken", F.lit(False)))), table, loaded)
    for flag, ids in {
        "_beaten": _beaten(rows, table, before) if table in UNIQUE_COLUMNS else None,
        "_cut": next((_cut_off(rows, c, before) for child, c, parent, _ in FOREIGN_KEYS if child == parent == table), None),
    }.items():
        found = F.lit(False)
        if ids is not None:
            rows = rows.join(pin(ids).withColumn(flag, F.lit(True)), "id", "left")
            found = F.coalesce(flag, F.lit(False))
        rows = rows.withColumn(flag, found)
    reason = (
        F.when(F.col("_invalid"), "invalid")
        .when(F.col("_taken") | F.col("_beaten"), "not_unique")
        .when(F.col("_orphan") | F.col("_cut"), "no_parent")
    )
    return pin(rows.select(*SCHEMAS[table].names, reason.alias("reason")))


def constrained_load(bank: Bank, target: str) -> DataFrame:
    """Load a batch of all ten tables on top of what ``target`` holds; returns the refused rows' keys and reasons.

    A row is refused as ``invalid`` (a null, value or length that the schema
    forbids), ``not_unique`` (its key or a unique value is taken) or
    ``no_parent`` (it refers to a row that isn't loaded), the first that holds.
    A refused row blocks no other, and rows that refer to it are refused too.
    Repeats of loaded rows are passed over. Rows of one batch with the same
    key must be copies.

    The accepted rows are written under ``loaded`` and the refused ones, whole
    and with their reason, under ``refused`` in a new version, published at the
    end; ``loaded_bank`` reads all versions as one bank. Earlier rows are
    neither checked nor written again.
    """
    spark = bank.spark
    loaded = loaded_bank(spark, target)
    version = writers.new_version(target)
    refused = []
    for table in BANK_TABLES:
        judged = _judge(table, bank.table(table), loaded)
        path = writers.write_table(judged.filter("reason is null").drop("reason"), os.path.join(version, LOADED), table)
        taken = loaded.table(table).unionByName(spark.read.schema(SCHEMAS[table]).parquet(path))
        loaded = loaded.replace(**{table: taken})
        path = writers.write_table(judged.filter("reason is not null"), os.path.join(version, REFUSED), table)
        refused.append(spark.read.schema(judged.schema).parquet(path).select(F.lit(table).alias("table_name"), key_of(table), "reason"))
    writers.publish(spark, version)
    return reduce(DataFrame.unionByName, refused)
