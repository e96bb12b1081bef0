"""Sums over all pairs of columns, from one small matrix product per batch.

A table with k columns has k * (k - 1) / 2 pairs. Instead of a row per row and
pair, each task multiplies its batches as matrices and hands on one row per
pair, so that only tasks x pairs rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_counts(table: DataFrame, bins: Sequence[str], weight: str, q: int) -> DataFrame:
    """Rows and summed ``weight`` per pair of columns and pair of their bins.

    ``bins`` are columns with a bin from 0 to q - 1, or NULL. Returns ``i``,
    ``bin1``, ``j``, ``bin2`` (i and j are places in ``bins``, in either order),
    ``n`` and ``total`` for the cells with rows.
    """
    k = len(bins)
    names = ["i", "bin1", "j", "bin2", "n", "total"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((2, k * q, k * q))
        for batch in batches:
            values = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns])
            member = (values[:, :k, None] == np.arange(q)).reshape(-1, k * q).astype(float)
            n += member.T @ member
            total += member.T @ (member * values[:, k:])
        a, b = np.nonzero(n)
        found = [a // q, a % q, b // q, b % q, n[a, b].astype(np.int64), total[a, b]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)

    cells = table.select(*bins, weight).mapInArrow(count, "i long, bin1 long, j long, bin2 long, n long, total double")
    return cells.groupBy(*names[:4]).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def pair_moments(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Moments of every pair of double columns over the rows where neither is NULL.

    Returns ``a`` < ``b`` (places in ``columns``), ``n``, the population
    variances ``var_a`` and ``var_b`` (exactly 0 for a constant) and ``cov``.
    Sums are taken around the columns' means, which keeps them precise.
    """
    k = len(columns)
    means = table.agg(*[F.avg(c) for c in columns]).first()
    centre = np.array([0.0 if m is None else m for m in means])
    a, b = np.triu_indices(k, 1)
    sums = ["n", "x", "y", "xx", "yy", "xy"]
    ends = ["x_low", "y_low", "x_high", "y_high"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, x, xx, xy = np.zeros((4, k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            values = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns]) - centre
            there = ~np.isnan(values)
            filled, present = np.where(there, values, 0.0), there.astype(float)
            n += present.T @ present
            x += filled.T @ present
            xx += (filled * filled).T @ present
            xy += filled.T @ filled
            for other in range(k):
                shared = values[there[:, other]]
                low[:, other] = np.fmin(low[:, other], np.fmin.reduce(shared, axis=0, initial=np.inf))
                high[:, other] = np.fmax(high[:, other], np.fmax.reduce(shared, axis=0, initial=-np.inf))
        found = [n[a, b], x[a, b], x[b, a], xx[a, b], xx[b, a], xy[a, b], low[a, b], low[b, a], high[a, b], high[b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, *found)], ["a", "b", *sums, *ends])

    parts = table.select(*columns).mapInArrow(add, "a long, b long, " + ", ".join(f"{c} double" for c in [*sums, *ends]))
    whole = parts.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in sums],
        *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in ends],
    )

    def variance(v: str):
        spread = F.greatest(F.col(v * 2) / F.col("n") - F.pow(F.col(v) / F.col("n"), F.lit(2)), F.lit(0.0))
        return F.when(F.col(f"{v}_low") < F.col(f"{v}_high"), spread).otherwise(0.0)

    return whole.filter("n > 0").select(
        "a",
        "b",
        F.col("n").cast("long").alias("n"),
        variance("x").alias("var_a"),
        variance("y").alias("var_b"),
        (F.col("xy") / F.col("n") - F.col("x") / F.col("n") * F.col("y") / F.col("n")).alias("cov"),
    )
