"""A filter of fixed size for 64-bit hashes, to send to every task.

It drops most hashes that a table doesn't have, and none that it has. The
fuller it gets, the less it drops; whatever passes still has to be joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """One bit for each value of the first ``BITS`` bits of a hash, set if the one column of ``hashes`` has it."""
    first = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS)
    words = hashes.select(F.shiftright(first, 6).alias("word"), F.expr("1L").alias("one"), (first % 64).cast("int").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toPandas()
    table = np.zeros(1 << (BITS - 6), np.int64)  # as many rows at most
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be among those that the filter was made of."""
    first = (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
    return (known[first >> 3] >> (first & 7).astype(np.uint8) & 1).astype(bool)
