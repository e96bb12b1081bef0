"""Projections, filters and fills that prepare the trade table for modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.columns import FEATURES, TARGET, UNIVARIATE_EXCLUDE
from tradelens.functions.nulls import is_missing, zero_filled


# Reference SQL (DuckDB, tables as views under their names): labelled trades.
DROP_NULL_TARGET_SQL = """
SELECT trade_id, Target_Profit
FROM trade_history
WHERE Target_Profit IS NOT NULL
"""

# Reference SQL: each trade's side of the BB_Width missingness split (NaN counts as missing).
NULL_SPLIT_SQL = """
SELECT trade_id, CASE WHEN BB_Width IS NULL OR isnan(BB_Width) THEN 'missing' ELSE 'present' END AS side
FROM trade_history
"""

# Reference SQL: trade id and the model features, each NULL or NaN replaced by zero.
FILL_ZERO_SQL = (
    "SELECT trade_id, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in FEATURES)
    + " FROM trade_history"
)

# Reference SQL: trade id, the model features (NaN as NULL) and the label.
SELECT_FEATURES_SQL = (
    "SELECT trade_id, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FEATURES)
    + ", Target_Profit FROM trade_history"
)

# Reference SQL: the lowest trade_id per (Ticker, Detect_Date), null keys grouped together.
DEDUP_FIRST_SQL = """
SELECT min(trade_id) AS trade_id, Ticker, Detect_Date
FROM trade_history
GROUP BY Ticker, Detect_Date
"""


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns an operator needs."""


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail, naming them, if any required column is absent."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise MissingColumnsError(f"missing columns: {', '.join(absent)}")


def null_split(df: DataFrame, column: str = "BB_Width", id_col: str = "trade_id") -> DataFrame:
    """Each row's side: 'missing' when the column is NULL or NaN, else 'present'."""
    side = F.when(is_missing(column), F.lit("missing")).otherwise(F.lit("present"))
    return df.select(id_col, side.alias("side"))


def select_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    id_col: str | None = "trade_id",
) -> DataFrame:
    """The id, the features and the label; fails naming any that is absent."""
    require_columns(df, [*features, target])
    lead = [id_col] if id_col else []
    return df.select(*lead, *features, target)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (), skip: Sequence[str] = ("trade_id", "row_order")) -> list[str]:
    """Numeric columns in table order, minus the excluded names and ids."""
    dropped = set(exclude) | set(skip)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in dropped
    ]


def numeric_features(
    df: DataFrame, exclude: Sequence[str] = UNIVARIATE_EXCLUDE, skip: Sequence[str] = ("trade_id", "row_order")
) -> DataFrame:
    """The screened numeric columns as a table: position (from 1) and name."""
    names = numeric_columns(df, exclude, skip)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, column_name string"
    )


def fill_zero(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("trade_id",)) -> DataFrame:
    """The kept columns and the features, NULL and NaN replaced by 0."""
    return df.select(*keep, *[zero_filled(c).alias(c) for c in features])


def drop_null_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Rows with a label."""
    return df.filter(F.col(target).isNotNull())


def first_trade_per_key(
    df: DataFrame, keys: Sequence[str] = ("Ticker", "Detect_Date"), id_col: str = "trade_id"
) -> DataFrame:
    """Per key (NULLs equal), the lowest id: a map-side-combined grouped minimum."""
    return df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col, *keys)
