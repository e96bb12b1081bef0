"""What a table's columns hold: their most frequent values, and how text columns go with the others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.columns import FEATURES, TARGET
from tradelens.functions.nulls import finite_or_null

TEXT_COLUMNS = ("Ticker", "Detect_Date", "Stage")


def _number(df: DataFrame, name: str) -> Column:
    """A numeric column as doubles, with one zero and without NaN and infinite values."""
    return finite_or_null(df[name].cast("double")) + F.lit(0.0)


def frequent_values(df: DataFrame, id_col: str = "trade_id", most: int = 10) -> DataFrame:
    """The ``most`` most frequent values of every column but the id, with their counts and shares.

    Ties go to the smaller number, or to the text that sorts first. Every task
    counts its own values before the shuffle, and keeps only the best of each
    column when it ranks them, so a column's values never meet in one task.
    """
    entries = []
    for field in df.schema.fields:
        if field.name != id_col:
            text = isinstance(field.dataType, T.StringType)
            entries.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    (df[field.name] if text else F.lit(None).cast("string")).alias("text_value"),
                    (F.lit(None).cast("double") if text else _number(df, field.name)).alias("number_value"),
                )
            )
    held = df.select(F.inline(F.array(*entries))).filter("text_value IS NOT NULL OR number_value IS NOT NULL")
    counts = held.groupBy("column_name", "text_value", "number_value").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), "number_value", "text_value")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    totals = held.groupBy("column_name").agg(F.count(F.lit(1)).alias("held"))
    return ranked.join(totals, "column_name").select(
        "column_name", "rank", "text_value", "number_value", "n", (F.col("n") / F.col("held")).alias("share")
    )


def _number_associations(df: DataFrame, text: str, numbers: Sequence[str], centres: dict[str, float]) -> DataFrame:
    """The correlation ratio of each numeric column with one text column.

    The spread within groups comes from each group's own variance, and that
    between groups from their means; both are taken around a common centre.
    """
    values = {c: _number(df, c) - F.lit(centres[c]) for c in numbers}
    parts = [
        F.struct(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("spread"), F.min(v).alias("low"), F.max(v).alias("high")).alias(f"g{i}")
        for i, v in enumerate(values.values())
    ]
    groups = df.filter(df[text].isNotNull()).groupBy(df[text].alias("text")).agg(*parts)
    each = F.array(*[F.struct(F.lit(c).alias("other_column"), F.col(f"g{i}").alias("g")) for i, c in enumerate(numbers)])
    each = groups.select(F.inline(each)).select("other_column", "g.*").filter("n > 0")
    sums = each.groupBy("other_column").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(F.col("n") * F.col("spread")).alias("within"),
        F.sum(F.col("n") * F.col("mean")).alias("total"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("squares"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    between = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("n"), F.lit(0.0))
    ratio = F.sqrt(between / (between + F.col("within")))
    return sums.select("other_column", "n", "n_groups", F.when(F.col("varies") & (F.col("n_groups") > 1), ratio).alias("association"))


def _text_association(df: DataFrame, text: str, other: str) -> DataFrame:
    """The uncertainty coefficient: the share of ``other``'s entropy that ``text`` takes away."""

    def own(n: Column) -> Column:
        return n * F.log(n)

    pairs = df.select(df[text].alias("text"), df[other].alias("other")).dropna().groupBy("text", "other").agg(F.count(F.lit(1)).alias("n"))
    groups = pairs.groupBy("text").agg(F.sum("n").alias("n"), F.sum(own(F.col("n"))).alias("inner"))
    left = groups.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_groups"), F.sum(own(F.col("n")) - F.col("inner")).alias("left"))
    values = pairs.groupBy("other").agg(F.sum("n").alias("n")).agg(F.count(F.lit(1)).alias("n_values"), F.sum(own(F.col("n"))).alias("whole"))
    entropy = own(F.col("n")) - F.col("whole")
    share = F.when((F.col("n_groups") > 1) & (F.col("n_values") > 1), (entropy - F.col("left")) / entropy)
    both = left.crossJoin(values)  # one row each
    return both.select(F.lit(other).alias("other_column"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "n_groups", share.alias("association"))


def text_associations(df: DataFrame, texts: Sequence[str] = TEXT_COLUMNS, numbers: Sequence[str] = (*FEATURES, TARGET)) -> DataFrame:
    """How strongly each text column goes with every other column, from 0 to 1.

    For numbers it is the correlation ratio, for text the uncertainty
    coefficient; both are 1 if the text column settles the other's value, and
    null if either has fewer than two values in the rows that have both.
    """
    means = df.agg(*[F.avg(_number(df, c)).alias(f"m{i}") for i, c in enumerate(numbers)]).first()
    centres = {c: means[i] or 0.0 for i, c in enumerate(numbers)}
    names = df.sparkSession.createDataFrame([(c,) for c in numbers], "other_column string")
    parts = []
    for text in texts:
        found = names.join(_number_associations(df, text, numbers, centres), "other_column", "left")
        found = found.select("other_column", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_groups")], "association")
        found = reduce(DataFrame.unionByName, [_text_association(df, text, o) for o in texts if o != text], found)
        parts.append(found.select(F.lit(text).alias("text_column"), "*"))
    return reduce(DataFrame.unionByName, parts)
