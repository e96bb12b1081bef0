"""Missing-value rules.

The study treats NaN as missing, like NULL. Spark keeps them apart
(``NaN >= 5`` is true there), so NaN becomes NULL as tables are read.
Profiling and binning also treat infinite feature values as missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)]


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the floating columns (all of them by default)."""
    targets = set(floating_columns(df) if columns is None else columns)
    return df.select(
        *[
            F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def finite_or_null(c: str | Column) -> Column:
    """The value if it is a finite number, else NULL (NaN and +-Infinity count as missing)."""
    col = F.col(c) if isinstance(c, str) else c
    bad = F.isnan(col) | (col == F.lit(float("inf"))) | (col == F.lit(float("-inf")))
    return F.when(~bad, col)


def is_missing(c: str | Column) -> Column:
    """True when a value is NULL or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def zero_filled(c: str | Column) -> Column:
    """NULL and NaN replaced by 0.0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(col, F.lit(None).cast("double")), F.lit(0.0))
