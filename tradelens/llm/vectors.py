"""Tables of equally long number vectors: choosing them, and exact or floating totals over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and none of its entries is null, NaN or infinite."""
    entries = F.transform(vector, lambda v: v.cast("double"))
    return F.coalesce(F.forall(entries, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))), F.lit(False))


def complete_vectors(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is finite throughout and as long as most such vectors (ties: the longer)."""
    finite = table.filter(all_finite(table[vector]))
    length = F.size(finite[vector])
    common = finite.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return finite.filter(length == common["length"]) if common else finite


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors without nulls, one row each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def total(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part(vectors)`` over all blocks of the table's vectors; None for an empty table.

    ``part`` maps a block, one vector per row, to an array whose size doesn't
    depend on the block's. Each task adds up its own blocks, and Spark adds up
    the tasks entry by entry. Whole numbers stay exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0)))
                sums = own if sums is None else sums + own
        if sums is not None:
            whole = sums.dtype.kind == "i"
            columns = [[list(sums.shape)], [sums.ravel().tolist() if whole else []], [[] if whole else sums.ravel().tolist()]]
            kinds = [pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shape", "whole", "real"])

    parts = rows.select(vector).mapInArrow(run, "shape array<int>, whole array<long>, real array<double>")
    entries = parts.select("shape", F.posexplode(F.arrays_zip("whole", "real")).alias("at", "entry"))
    found = entries.groupBy("shape", "at").agg(F.sum("entry.whole").alias("whole"), F.sum("entry.real").alias("real")).collect()
    if not found:
        return None
    values = [r.whole if r.real is None else r.real for r in sorted(found, key=lambda r: r.at)]
    return np.array(values).reshape(found[0]["shape"])
