"""Streaming jobs equal their batch counterparts; components and learned jobs against brute force."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from datapaths import data_dir
from ledgerwise import load_bank
from ledgerwise.plans import network


def staged(spark, table, parts=4):
    run = tempfile.mkdtemp(prefix="ledgerwise-stream-")
    src = os.path.join(run, "in")
    df = load_bank(spark, data_dir("odd")).table(table)
    df.repartition(parts, F.xxhash64(*df.columns)).write.parquet(src)
    return src, os.path.join(run, "out")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_components_match_union_find(spark):
    bank = load_bank(spark, data_dir("sf0.01"))
    edges = network.transfer_edges(bank).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(edges.src, edges.dst):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = pd.DataFrame({"account_id": list(parent)})
    want["component_id"] = want.account_id.map(find)
    want["component_size"] = want.groupby("component_id").account_id.transform("count")
    got = network.transfer_network_components(bank).toPandas()
    merged = got.merge(want, on="account_id", suffixes=("", "_w"))
    assert len(got) == len(want) == len(merged)
    assert (merged.component_id == merged.component_id_w).all()
    assert (merged.component_size == merged.component_size_w).all()
