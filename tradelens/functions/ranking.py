"""Running totals and positions in a global sort order, without one hot task.

A window partitioned only by a model, feature or class sends all of that
group's rows through a single task. ``running_totals`` instead lets Spark
range-partition the rows by group and sort key, at every input size:

1. each row is written with the number of its range, so that later steps and
   retried tasks see the same ranges;
2. a window per (group, range) computes totals inside the range;
3. a group that goes on in further ranges gets the totals of its earlier
   ranges added there. Only the first group of a range can have begun before
   it, so these offsets are at most one row per range.

The sort key must be unique within a group (add a tie-breaker such as an
id); it may then be heavily tied in its leading column without skewing a
range. NULL group keys form a group like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import fresh_work_path


def _with_ranges(df: DataFrame, columns: Sequence[str], ranges: int | None) -> DataFrame:
    """The rows, written with the number ``_rt_range`` of their range of ``columns``."""
    sized = [ranges] if ranges else []
    ranged = df.repartitionByRange(*sized, *[F.col(c) for c in columns]).withColumn("_rt_range", F.spark_partition_id())
    path = fresh_work_path(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    position: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums and/or a 1-based position within each group.

    ``order_by`` names columns sorted ascending; together they must be unique
    within a group of ``partition_by``. ``sums`` maps output names to the
    value each row contributes. ``ranges`` is the number of sort ranges; by
    default the session's shuffle settings and the data size decide.
    """
    sums = dict(sums or {})
    groups = list(partition_by)
    values = {f"_rt_v{i}": expr for i, expr in enumerate(sums.values())}
    outputs = dict(zip(sums, values))
    if position:
        values["_rt_one"] = F.lit(1).cast("long")
        outputs[position] = "_rt_one"
    ranged = _with_ranges(df.withColumns(values), [*groups, *order_by], ranges)

    within = Window.partitionBy(*groups, "_rt_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranged.withColumns({f"{v}_in": F.sum(v).over(within) for v in values})

    earlier = Window.partitionBy(*groups).orderBy("_rt_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*groups, "_rt_range")
        .agg(*[F.sum(v).alias(v) for v in values])
        .select(
            F.col("_rt_range").alias("_rt_at"),
            *[F.col(c).alias(f"_rt_g{i}") for i, c in enumerate(groups)],
            F.row_number().over(Window.partitionBy(*groups).orderBy("_rt_range")).alias("_rt_nth"),
            *[F.sum(v).over(earlier).alias(f"{v}_before") for v in values],
        )
        .filter(F.col("_rt_nth") > 1)
    )
    same = [F.col("_rt_range") == F.col("_rt_at")]
    same += [F.col(c).eqNullSafe(F.col(f"_rt_g{i}")) for i, c in enumerate(groups)]
    joined = inside.join(F.broadcast(offsets), same, "left")
    totals = {name: F.col(f"{v}_in") + F.coalesce(F.col(f"{v}_before"), F.lit(0)) for name, v in outputs.items()}
    return joined.select(*[F.col(c) for c in df.columns], *[total.alias(name) for name, total in totals.items()])


def positions(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order_by`` order within each group."""
    return running_totals(df, order_by, partition_by, position=name, ranges=ranges)
