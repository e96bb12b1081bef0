"""Attaching one-row results (totals, sketches) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row, through a broadcast equi-join."""
    return (
        df.withColumn("_one_row", F.lit(0))
        .join(F.broadcast(one_row.withColumn("_one_row", F.lit(0))), "_one_row", "inner")
        .drop("_one_row")
    )
