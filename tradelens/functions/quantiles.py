"""Exact order statistics and quantile bins without sorting or holding a group's values.

``percentile``/``median`` keep every value of a group in one task's memory
and differ from the study's interpolation in the last bits. Here a sketch
first brackets each wanted rank. One grouped count then tells how many values
lie between the brackets and which ones lie inside, and only the latter, a
thousandth or so of all, are sorted. The counts are exact, so a bracket that
misses its rank shows, and is widened. The interpolation between neighbouring
ranks is the linear rule of the study's statistics library::

    h = (n - 1) * p;  j = floor(h);  t = h - j
    a = x[j];  b = x[min(j + 1, n - 1)]
    value = a + (b - a) * t   if t < 0.5   else   b - (b - a) * (1 - t)

Quantile bins follow the same edges: ``q + 1`` edges with equal edges
merged, bins ``(lo, hi]`` numbered from 0, the first also holding its lower
edge; fewer than two distinct edges give no bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import fresh_work_path


def qcut_probabilities(q: int) -> list[float]:
    """The q + 1 probabilities of equal-frequency bins, as the study computes them in doubles."""
    return [((i * (1.0 / q)) * 100) / 100 if i < q else 1.0 for i in range(q + 1)]


def lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation with the study's rounding-stable form."""
    return F.when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _same_group(group_cols: Sequence[str]) -> list[Column]:
    return [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]


def _sketched(values: DataFrame, group_cols: Sequence[str], points: int, accuracy: int) -> DataFrame:
    """Per group: the size ``_n`` and ``_grid``, about evenly ranked values from the least to the greatest."""
    inner = F.percentile_approx("_x", [i / points for i in range(1, points)], accuracy)
    return values.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]).agg(
        F.count(F.lit(1)).alias("_n"), F.concat(F.array(F.min("_x")), inner, F.array(F.max("_x"))).alias("_grid")
    )


def _ranks(sketch: DataFrame, probs: Sequence[float], points: int, slack: float) -> DataFrame:
    """Per group: ``_spots``, for each probability (ascending) its ranks ``j`` and ``k``, weight ``t`` and bracket."""

    def spot(i: int, p: float) -> Column:
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        j = F.floor(h).cast("long")
        room = F.col("_n") * F.lit(slack) + 1
        lo = F.greatest(F.floor((j - room) * points / F.col("_n")), F.lit(0)).cast("int")
        hi = F.least(F.ceil((j + 2 + room) * points / F.col("_n")), F.lit(points)).cast("int")
        return F.struct(
            F.lit(i).alias("i"),
            j.alias("j"),
            F.least(j + 1, F.col("_n") - 1).alias("k"),
            (h - j).alias("t"),
            F.element_at("_grid", lo + 1).alias("lo"),
            F.element_at("_grid", hi + 1).alias("hi"),
        )

    ordered = sorted(enumerate(probs), key=lambda ip: ip[1])
    return sketch.withColumn("_spots", F.array(*[spot(i, p) for i, p in ordered])).drop("_grid")


def _bracketed_counts(values: DataFrame, group_cols: Sequence[str], ranks: DataFrame, size: int) -> DataFrame:
    """Counts of the values inside the brackets, and of all values in each gap between them, in order.

    ``ranks`` has ``size`` brackets a group. ``_cell`` numbers the brackets; the gap before a bracket has its number and
    a null ``_x``. ``_before`` and ``_cum`` are the rows before and up to the entry.
    """
    g = list(group_cols)
    lows, highs = [f"_lo{i}" for i in range(size)], [f"_hi{i}" for i in range(size)]
    bounds = [F.col("_spots")[i][end].alias(f"_{end}{i}") for i in range(size) for end in ("lo", "hi")]
    spots = F.broadcast(ranks.select(*[f"_g{i}" for i in range(len(g))], *bounds))
    x = F.col("_x")
    below = sum([(F.col(hi) < x).cast("int") for hi in highs], F.lit(0))
    placed = values.join(spots, _same_group(g)).withColumn("_cell", below)
    inside = F.when(reduce(or_, [(F.col("_cell") == i) & (F.col(lo) <= x) for i, lo in enumerate(lows)]), x)
    counts = placed.groupBy(*g, "_cell", inside.alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    counts = _written(counts, "bracketed-values")

    cells = counts.groupBy(*g, "_cell").agg(F.sum("_c").alias("_c"))
    earlier = Window.partitionBy(*g).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)],
        F.col("_cell").alias("_at"),
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*g, "_cell").orderBy(F.col("_x").asc_nulls_first())
    totals = counts.withColumn("_in", F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return totals.join(F.broadcast(offsets), [*_same_group(g), F.col("_cell") == F.col("_at")]).select(
        *g, "_x", (F.col("_offset") + F.col("_in") - F.col("_c")).alias("_before"), (F.col("_offset") + F.col("_in")).alias("_cum")
    )


def ranked_neighbours(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    points: int = 2_000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group and probability ``_i``: the two values ``_a`` and ``_b`` around its rank, and the weight ``_t``.

    Null values are left out; groups without others are absent. ``_n`` is the
    group's number of values. ``points`` and ``accuracy`` set how close the
    brackets are, not the result. The few ranks of each group pass through the
    driver: a group can be of any size, but there should be at most some
    thousands of them. ``long`` is read twice, so write it first if it is costly.
    """
    g = list(group_cols)
    keys = [f"_g{i}" for i in range(len(g))]
    spark = long.sparkSession
    values = long.filter(F.col(value_col).isNotNull()).select(*g, F.col(value_col).alias("_x"))
    sketch = _sketched(values, g, points, accuracy)
    slack = 2 / accuracy
    while True:
        ranks = _ranks(sketch, probs, points, slack)
        ranks = spark.createDataFrame(ranks.collect(), ranks.schema)
        counts = _bracketed_counts(values, g, ranks, len(probs))
        wanted = ranks.select(*keys, "_n", F.explode("_spots").alias("_s"))

        def holds(rank: str) -> Column:
            return (F.col("_before") <= F.col("_s")[rank]) & (F.col("_s")[rank] < F.col("_cum"))

        met = counts.join(F.broadcast(wanted), [*_same_group(g), holds("j") | holds("k")])
        found = met.groupBy(*g, "_n", F.col("_s.i").alias("_i"), F.col("_s.t").alias("_t")).agg(
            F.max(F.when(holds("j"), F.col("_x"))).alias("_a"), F.max(F.when(holds("k"), F.col("_x"))).alias("_b")
        )
        rows = found.collect()
        if all(r["_a"] is not None and r["_b"] is not None for r in rows):
            return spark.createDataFrame(rows, found.schema)
        slack *= 20  # at one or more, a bracket holds the whole group


def interpolated_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per group, the linearly interpolated quantile at each probability.

    Returns the group columns, ``_n`` and one column per probability (named
    by ``names``, default ``q0``, ``q1``, ...). Groups without values are absent.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    found = ranked_neighbours(long, group_cols, value_col, probs)
    value = lerp(F.col("_a"), F.col("_b"), F.col("_t"))
    return found.groupBy(*group_cols, "_n").agg(
        *[F.max(F.when(F.col("_i") == i, value)).alias(name) for i, name in enumerate(names)]
    )


def medians(long: DataFrame, group_cols: Sequence[str], value_col: str, name: str = "median") -> DataFrame:
    """Per group, the middle value, or the mean of the two middle values."""
    found = ranked_neighbours(long, group_cols, value_col, [0.5])
    middle = F.when(F.col("_t") == 0, F.col("_a")).otherwise((F.col("_a") + F.col("_b")) / 2)
    return found.select(*group_cols, middle.cast("double").alias(name))


def qcut_edges(long: DataFrame, group_cols: Sequence[str], value_col: str, q: int) -> DataFrame:
    """Per group with values: ``edges``, the sorted distinct quantile edges."""
    g = list(group_cols)
    names = [f"e{i}" for i in range(q + 1)]
    quantiles = interpolated_quantiles(long, g, value_col, qcut_probabilities(q), names)
    return quantiles.select(
        *g, F.array_distinct(F.array_sort(F.array(*[F.col(n) for n in names]))).alias("edges")
    )


def bins_of(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per group and bin: ``bin``, ``bin_lo``, ``bin_hi``."""
    g = list(group_cols)
    return edges.filter(F.size("edges") >= 2).select(
        *g,
        F.posexplode(F.slice("edges", 1, F.size("edges") - 1)).alias("bin", "bin_lo"),
        "edges",
    ).select(*g, "bin", "bin_lo", F.element_at("edges", F.col("bin") + 2).alias("bin_hi"))


def assign_bins(long: DataFrame, edges: DataFrame, group_cols: Sequence[str], value_col: str, q: int) -> DataFrame:
    """Add ``bin``, ``bin_lo``, ``bin_hi`` to rows whose group has bins; other rows are dropped.

    ``edges`` has one row per group, with at most ``q + 1`` edges, so it is broadcast.
    """
    g = list(group_cols)
    usable = edges.filter(F.size("edges") >= 2)
    joined = long.filter(F.col(value_col).isNotNull()).join(F.broadcast(usable), g, "inner")
    passed = [F.coalesce((F.col(value_col) > F.get("edges", F.lit(i))).cast("int"), F.lit(0)) for i in range(1, q)]
    binned = joined.withColumn("bin", sum(passed, F.lit(0)))
    return binned.withColumn("bin_lo", F.element_at("edges", F.col("bin") + 1)).withColumn(
        "bin_hi", F.element_at("edges", F.col("bin") + 2)
    ).drop("edges")
