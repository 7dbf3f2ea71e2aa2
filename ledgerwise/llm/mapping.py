"""Adding columns that are computed from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.text_arrays import rows_of

TEXT = "_whole_text"


def with_text_columns(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    new: str,
    compute: Callable[[Iterable[str | None]], list],
) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the columns ``new`` (a DDL string) computed from its texts.

    ``compute`` gets the texts of one batch and returns one array or list per
    new column. A kept column that has the name of a new one is left out.
    """
    added = T.StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name in keep and f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = compute(rows_of(batch.column(len(kept))))
            columns = batch.columns[: len(kept)] + [
                v if isinstance(v, pa.Array) else pa.array(v) for v in results
            ]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *added.names])

    chosen = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(f"`{text}`").alias(TEXT))
    return chosen.mapInArrow(run, T.StructType([*kept, *added]))
