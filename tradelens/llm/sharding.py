"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score from a hash of the record's key and the shard's
number, scaled by the shard's weight, and the highest score wins. A record's
shard depends on nothing but its key and the shards. A new shard takes only
the records that it wins; no record moves between the older ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import whole_rows, written


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard's number. A shard of weight 0 wins nothing."""
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    steps = float(1 << 53)
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / steps
            scores.append(F.struct((-weight / F.log(draw)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    rows_per_block: int = 100_000,
    carry: Sequence[str] | None = None,
    **columns: Column,
) -> DataFrame:
    """Each input row as ``doc`` with its ``shard`` and its ``slot`` in it, gapless from 0.

    ``columns`` are further columns to compute from the input and keep.
    Slots follow blocks of hashed keys, about ``rows_per_block`` rows each, so
    no task numbers a whole shard. Equal keys share a shard, and all null keys
    do; their rows get slots of their own.
    """
    hashable = [F.col(f"`{f.name.replace('`', '``')}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = whole_rows(docs, carry, key=docs[key], shard=shard_of(docs[key], weights), spread=F.xxhash64(*hashable), **columns)
    rows = written(rows, "sharding-rows")
    blocks = max(1, math.ceil(rows.count() / (len(weights) * rows_per_block)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "spread"), F.lit(blocks)))
    sizes = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard", "block").orderBy("key", "spread")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1).join(bases, ["shard", "block"])
    return numbered.select("doc", "shard", (F.col("base") + F.col("place")).alias("slot"), *columns)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the input rows to one folder per shard, split as they lie in the partitions."""
    assigned.select("doc.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path)
