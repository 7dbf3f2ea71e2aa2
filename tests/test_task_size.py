"""Larger tables make more tasks, not larger ones."""

from ledgerwise import load_bank
from ledgerwise.session import TASK_SIZE


def test_a_bank_bounds_what_a_task_reads(spark, tmp_path):
    session = spark.newSession()
    load_bank(session, str(tmp_path))
    assert {name: session.conf.get(name) for name in TASK_SIZE} == TASK_SIZE


def test_the_callers_task_size_is_kept(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3m")
    load_bank(session, str(tmp_path))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "3m"
