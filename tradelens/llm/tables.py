"""Shared handling of document tables.

Operators keep each input row whole in a struct column named ``doc`` beside
their own columns. An input column may therefore have any name, even that of
an operator's output, and ``doc.*`` gives the input table back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import fresh_work_path

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_rows(docs: DataFrame, carry: Sequence[str] | None = None, **columns: Column) -> DataFrame:
    """The input rows as ``doc``, plus the named columns computed from them.

    ``carry`` names the input columns that ``doc`` holds, all by default; a
    caller that needs no texts back saves their storage.
    """
    held = [docs[c] for c in carry] if carry else ["*"]
    return docs.select(F.struct(*held).alias("doc"), *[c.alias(name) for name, c in columns.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    The optimizer may copy a named column's expression into every use, even
    into the body of a loop over an array. A lambda's argument is not copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of 0 and all earlier values, for each whole number in an array.

    A loop that appends to an array copies it each time. So the values are cut
    into blocks about as long as there are blocks, and only blocks are copied.
    """

    def scan(block: Column) -> Column:
        def step(done: Column, value: Column) -> Column:
            return F.array_append(done, combine(F.element_at(done, -1), value))

        return F.aggregate(block, F.array(F.lit(0)), step)

    def joined(scans: Column) -> Column:
        firsts = scan(F.transform(scans, lambda b: F.element_at(b, -1)))
        parts = F.zip_with(scans, F.slice(firsts, F.lit(1), F.size(scans)), lambda b, first: F.transform(b, lambda v: combine(first, v)))
        return F.flatten(F.transform(parts, lambda b: F.slice(b, F.lit(1), F.size(b) - 1)))

    def of(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda i: F.slice(values, i, width))
        return F.when(F.size(values) > 0, let(F.transform(blocks, scan), joined)).otherwise(F.array().cast("array<int>"))

    return let(values, of)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, and the result outlives any executor.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def span_digest(kinds: list[str], spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then in the order of ``kinds``.

    ``spans`` is an array of structs with ``kind`` (a string), ``start`` and ``end``.
    """
    order = F.array(*[F.lit(k) for k in kinds])
    ranked = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(order, s["kind"]).alias("rank"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return F.array_join(
        F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
