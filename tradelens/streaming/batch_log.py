"""A log of micro-batch outputs, one Parquet partition per batch id.

Streaming aggregations in ``update`` mode emit the full current state of
every key they changed. Writing each micro-batch to its own ``batch_id``
partition (replacing that partition if the batch is replayed after a
failure) and reading back each key's row from its latest batch gives the
current state, exactly once, whatever the restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_batch(log_path: str):
    """A ``foreachBatch`` function writing one micro-batch's rows as its own log partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    return write


def latest_per_key(log: DataFrame, keys: Sequence[str], version_col: str = "batch_id") -> DataFrame:
    """Each key's row from its latest version (a map-side combined ``max_by``)."""
    cols = [c for c in log.columns if c != version_col]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])
