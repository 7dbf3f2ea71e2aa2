"""Cutting lineage with reliable checkpoints and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import work_folder


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder and return it with fresh column ids.

    The checkpoint is reliable (written to the shared folder), so a lost
    executor never forces a replay of the lineage behind it. Re-aliasing the
    columns gives the result new attribute ids, so it can be joined with the
    frames it was derived from.
    """
    saved = df.checkpoint(eager=True)
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder, and read back.

    For tables of ledger size that are read more than once: they take a
    fraction of a checkpoint's room, and each reader opens only its columns.
    """
    folder = work_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
