"""New rows for the bank's tables: schema defaults for omitted columns, and appends of several tables at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.sources import writers
from ledgerwise.sources.schema import DEFAULTS, RUN_TIME, SCHEMAS


def moment(at: dt.datetime | Column) -> Column:
    """A moment as a timestamp without time zone."""
    return at if isinstance(at, Column) else F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def with_defaults(rows: DataFrame, table: str, now: dt.datetime | Column) -> DataFrame:
    """``rows`` with every column of ``table``, omitted ones filled with the schema's defaults.

    Given columns are kept, nulls too. Columns that the table lacks come
    first. An omitted ``id`` stays omitted, as ids are numbered separately.
    """
    given, defaults = set(rows.columns), DEFAULTS.get(table, {})
    fields = SCHEMAS[table].fields

    def value(field) -> Column:
        default = defaults.get(field.name)
        found = F.col(field.name) if field.name in given else moment(now) if default is RUN_TIME else F.lit(default)
        return found.cast(field.dataType).alias(field.name)

    others = [c for c in rows.columns if c not in {f.name for f in fields}]
    return rows.select(*others, *(value(f) for f in fields if f.name != "id" or "id" in given))


def greatest_id(bank, table: str) -> int:
    """The greatest id of ``table``, 0 if it is empty; new rows count on from it."""
    return bank.table(table).agg(F.max("id")).first()[0] or 0


def append_rows(
    bank, new: Mapping[str, DataFrame], output: str, now: dt.datetime | Column, others: Mapping[str, DataFrame] | None = None
) -> str:
    """Write the tables named in ``new`` with their new rows appended; returns the version's folder.

    Rows may omit columns that have a default. The version is published once
    all tables are written, so readers see all new rows or none. ``others``
    are written beside them as they are.
    """
    version = writers.new_version(output)
    for table, rows in new.items():
        columns = SCHEMAS[table].names
        writers.write_table(bank.table(table).select(columns).unionByName(with_defaults(rows, table, now).select(columns)), version, table)
    for name, rows in (others or {}).items():
        writers.write_table(rows, version, name)
    writers.publish(bank.spark, version)
    return version
