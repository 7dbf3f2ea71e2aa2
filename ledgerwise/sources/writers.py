"""Writing bank tables as immutable versions.

Parquet has no transactions, so a job never overwrites or deletes a table it
was given. Each run writes a new version folder under an output root; a
version is published by a ``_COMPLETE`` marker written after all its tables.
Readers take the newest complete version, so a stopped run leaves no partial
or doubled table behind and simply rerunning completes the work.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"
VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def work_folder(spark: SparkSession, job: str) -> str:
    """A folder for a job's outputs under the session's shared checkpoint folder."""
    from ledgerwise.session import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "ledgerwise-out", job)


def new_version(root: str) -> str:
    """Path of a new, unused version folder under ``root`` (sortable by time)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(root, VERSIONS, f"{stamp}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, version: str, note: str = "") -> None:
    """Mark a version complete; only complete versions are ever read. The marker can hold a short note."""
    fs, p = _fs(spark, os.path.join(version, COMPLETE))
    out = fs.create(p, False)
    out.write(bytearray(note, "utf-8"))
    out.close()


def published_note(spark: SparkSession, version: str) -> str:
    """The note in a version's marker."""
    fs, p = _fs(spark, os.path.join(version, COMPLETE))
    size = fs.getFileStatus(p).getLen()
    stream = fs.open(p)
    try:
        return bytes(stream.readNBytes(size)).decode()
    finally:
        stream.close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly under ``path``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete versions under ``root``, oldest first."""
    versions = os.path.join(root, VERSIONS)
    found = (os.path.join(versions, name) for name in sorted(folder_names(spark, versions)))
    return [version for version in found if exists(spark, os.path.join(version, COMPLETE))]


def read_versions(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table's rows in all complete versions under ``root``, None if there is no version."""
    paths = [os.path.join(version, f"{table}.parquet") for version in complete_versions(spark, root)]
    return spark.read.parquet(*paths) if paths else None


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root``, or None."""
    fs, p = _fs(spark, os.path.join(root, VERSIONS))
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True)
    for name in names:
        candidate = os.path.join(root, VERSIONS, name)
        if exists(spark, os.path.join(candidate, COMPLETE)):
            return candidate
    return None


def write_table(df: DataFrame, version: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write one table into a version folder (never into an existing location)."""
    path = os.path.join(version, f"{table}.parquet")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_new_version(df: DataFrame, root: str, table: str) -> str:
    """Write a single table as a new published version; returns the table path."""
    version = new_version(root)
    path = write_table(df, version, table)
    publish(df.sparkSession, version)
    return path
