"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. It is read from the session; only a local
session built here (for tests and command-line runs) sets its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# What a task reads at most, unless the session says otherwise: larger tables make more tasks, not larger ones.
# The number of a scan's tasks is held down for tables of many terabytes.
TASK_SIZE = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.maxPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings and a scratch checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", memory)
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def bound_tasks(spark: SparkSession) -> None:
    """Set the session's ``TASK_SIZE``, where the caller has set nothing.

    A task that aggregates or sorts holds all of its rows, so its memory is bounded by what it reads.
    """
    for name, value in TASK_SIZE.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set once if it has none.

    A folder that the caller has already set is kept. Otherwise it is the one
    the cluster names in ``spark.checkpoint.dir``; only local sessions without
    that setting get a scratch folder on this machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder for the cluster"
            )
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="ledgerwise-ckpt-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base, "ledgerwise", job, uuid.uuid4().hex)
