"""Tables that a job writes once and reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwise.session import work_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the cluster's checkpoint folder, and read back.

    What follows then reads the same rows however often it runs, and a lost
    executor costs a read of the file, not the work before it. The folder
    belongs to this run alone; clear the checkpoint folder as for checkpoints.
    """
    folder = work_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
