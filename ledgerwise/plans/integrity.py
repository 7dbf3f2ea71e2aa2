"""Integrity rules of the bank schema, checked over whole tables.

Parquet tables cannot enforce keys or checks on write, so the schema's rules
run as data-quality jobs. Each check returns violating rows as
``(table_name, key, rule)``; row-level rules (not-null, domain, type) are
also exposed per row, for the validated load and the streaming ingest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import id_text
from ledgerwise.operators.lineage import stored
from ledgerwise.sources import writers
from ledgerwise.sources.schema import (
    BANK_TABLES,
    ENUMS,
    FOREIGN_KEYS,
    ID_MAX,
    MAX_LENGTHS,
    NULLABLE,
    PRIMARY_KEYS,
    RANGES,
    SCHEMAS,
    UNIQUE_COLUMNS,
    id_columns,
)

# Comparison used by the unique rule: case, accents and trailing spaces ignored.
UNIQUE_COLLATION = "UNICODE_CI_AI_RTRIM"


def key_of(table: str) -> Column:
    """The row's primary key as decimal text (composite keys joined by a comma)."""
    return id_text(*PRIMARY_KEYS[table]).alias("key")


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    optional = NULLABLE.get(table, frozenset())
    return [
        (f"not_null:{f.name}", F.col(f.name).isNull())
        for f in SCHEMAS[table].fields
        if f.name not in optional
    ]


def domain_rules(table: str) -> list[tuple[str, Column]]:
    rules = []
    for (t, col), (op, bound) in RANGES.items():
        if t == table:
            bad = F.col(col) < bound if op == ">=" else F.col(col) <= bound
            rules.append((f"domain:{col}", F.coalesce(bad, F.lit(False))))
    for (t, col), allowed in ENUMS.items():
        if t == table:
            canon = F.lower(F.rtrim(F.col(col)))
            bad = ~canon.isin([a.lower() for a in allowed])
            rules.append((f"domain:{col}", F.coalesce(bad, F.lit(False))))
    return rules


def type_rules(table: str) -> list[tuple[str, Column]]:
    rules = []
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append((f"type:{col}", F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))))
    for col in id_columns(table):
        out_of_range = (F.col(col) < 0) | (F.col(col) > ID_MAX)
        rules.append((f"type:{col}", F.coalesce(out_of_range, F.lit(False))))
    return rules


def row_rules(table: str) -> list[tuple[str, Column]]:
    """Every row-level rule of a table: not-null, domain and type."""
    return not_null_rules(table) + domain_rules(table) + type_rules(table)


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (empty when it is valid)."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def _violations(bank, tables: Iterable[str], rules_of) -> DataFrame:
    parts = []
    for table in tables:
        rules = rules_of(table)
        if not rules:
            continue
        df = bank.table(table)
        parts.append(
            df.select(F.lit(table).alias("table_name"), key_of(table), F.explode(broken_rules(rules)).alias("rule"))
        )
    return _union(parts).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(bank, tables: Iterable[str] = BANK_TABLES) -> DataFrame:
    """Rows with a null in a column the schema requires."""
    return _violations(bank, tables, not_null_rules)


def check_domains(bank, tables: Iterable[str] = BANK_TABLES) -> DataFrame:
    """Values outside allowed ranges and enumerations (text ignoring case and trailing spaces)."""
    return _violations(bank, tables, domain_rules)


def check_types(bank, tables: Iterable[str] = BANK_TABLES) -> DataFrame:
    """Text longer than its declared length; ids outside the unsigned 32-bit range."""
    return _violations(bank, tables, type_rules)


def check_primary_keys(bank, tables: Iterable[str] = BANK_TABLES) -> DataFrame:
    """Primary key values held by two or more rows (exact repeats included)."""
    parts = []
    for table in tables:
        keys = list(PRIMARY_KEYS[table])
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        df = bank.table(table).filter(complete)
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_rows")).filter(F.col("nb_rows") > 1)
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"),
                key_of(table),
                F.lit("primary_key").alias("rule"),
                F.col("nb_rows").cast("bigint"),
            )
        )
    return _union(parts)


def check_unique(bank, tables: Iterable[str] = tuple(UNIQUE_COLUMNS)) -> DataFrame:
    """Rows whose unique value equals another row's, ignoring case, accents and trailing spaces.

    Values are compared under a case- and accent-insensitive collation. The
    colliding values are found with an aggregate (one row per value with its
    count of distinct ids) and joined back, so no group is ever collected.
    """
    parts = []
    for table in tables:
        for col in UNIQUE_COLUMNS.get(table, ()):
            pairs = (
                bank.table(table)
                .filter(F.col(col).isNotNull() & F.col("id").isNotNull())
                .select("id", F.collate(F.col(col), UNIQUE_COLLATION).alias("_v"))
                .distinct()
            )
            shared = pairs.groupBy("_v").agg(F.count_distinct("id").alias("_ids")).filter(F.col("_ids") > 1)
            parts.append(
                pairs.join(shared.select("_v"), "_v", "left_semi").select(
                    F.lit(table).alias("table_name"),
                    F.col("id").cast("string").alias("key"),
                    F.lit(f"unique:{col}").alias("rule"),
                )
            )
    return _union(parts).distinct()


def check_foreign_keys(bank, tables: Iterable[str] = BANK_TABLES) -> DataFrame:
    """References to rows that do not exist; a null reference passes.

    Each column's different values are checked first, and the missing ones are
    stored. Only their rows are fetched then, so a value that very many rows
    share costs no more than any other: without a missing one the rows stay
    where they are, and a plain table lets a busy value's rows be split.
    """
    wanted = set(tables)
    references = [(child, col, parent) for child, col, parent, _policy in FOREIGN_KEYS if child in wanted]
    lost = []
    for child, col, parent in references:
        used = bank.table(child).select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
        missing = used.join(bank.table(parent).select(F.col("id").alias("_ref")), "_ref", "left_anti")
        lost.append(missing.select(F.lit(f"{child}.{col}").alias("_of"), "_ref"))
    missing = stored(_union(lost), "missing_references")
    parts = []
    for child, col, _parent in references:
        rows, of = bank.table(child), missing.filter(F.col("_of") == f"{child}.{col}").select("_ref")
        orphans = rows.join(of, rows[col] == of["_ref"], "left_semi")
        parts.append(
            orphans.select(F.lit(child).alias("table_name"), key_of(child), F.lit(f"fk:{col}").alias("rule"))
        )
    return _union(parts).distinct()


def all_violations(bank) -> DataFrame:
    """The detailed rows of all six checks as one (table_name, key, rule) table."""
    return _union(
        [
            check_not_null(bank),
            check_primary_keys(bank).drop("nb_rows"),
            check_unique(bank),
            check_domains(bank),
            check_types(bank),
            check_foreign_keys(bank),
        ]
    )


def integrity_report(bank, output: str | None = None) -> DataFrame:
    """Violations per (table, rule) over all six checks.

    The detailed violation rows are written once as a table (under ``output``
    or a fresh folder in the session's work area) and the summary is computed
    from that table.
    """
    root = output or writers.work_folder(bank.spark, "integrity_report")
    path = writers.write_new_version(all_violations(bank), root, "violations")
    detail = bank.spark.read.parquet(path)
    return detail.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("nb_violations"))
