"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is eight positional bytes. Two fingerprints that differ in at
most ``d`` bits differ in at most ``d`` bytes, so they share at least
``8 - d`` bytes in place. An inverted index lists the fingerprints under
their positional bytes; the shared bytes of each pair that meets in a list are
tallied, pairs below the guaranteed count are dropped, and the rest are
verified by their bit distance.

A list for one byte would hold 1/256 of all fingerprints. The index therefore
uses lists for sets of bytes, chosen so that every pair sharing ``8 - d``
bytes still meets in at least one of them. Equal fingerprints are one entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.components import connected_components
from tradelens.llm.tables import whole_rows, written

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half of the shingle hashes have it. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start : start + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of


def byte_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - max_bits`` positions contain one of them."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    size = max(1, min(4, 7 - max_bits))
    open_ = set(combinations(range(8), 8 - max_bits))
    chosen = []
    while open_:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= set(t) for t in open_))
        chosen.append(best)
        open_ = {t for t in open_ if not set(best) <= set(t)}
    return chosen


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _mask(positions: Sequence[int]) -> int:
    return _signed(sum(0xFF << 8 * p for p in positions))


def _bit_gap(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _shared_bytes(a: Column, b: Column) -> Column:
    gap = a.bitwiseXOR(b)
    return sum([F.when(gap.bitwiseAND(F.lit(_mask([p]))) == 0, 1).otherwise(0) for p in range(8)], F.lit(0))


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, longest_list: int = 10_000) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` within ``max_bits`` bits.

    Lists up to ``longest_list`` entries give every linked pair. In a longer
    list, entries that agree once ``max_bits`` of its free bits are blanked are
    linked to the smallest of them. That joins the same fingerprints at a cost
    that grows only with the list's length.
    """
    spark = prints.sparkSession
    sets = byte_sets(max_bits)
    entries = F.array(
        *[F.struct(F.lit(i).alias("lst"), F.col("fp").bitwiseAND(F.lit(_mask(s))).alias("part")) for i, s in enumerate(sets)]
    )
    index = prints.select("fp", F.inline(entries))
    sizes = index.groupBy("lst", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = written(sizes.filter("n > 1"), "simhash-lists")
    short = index.join(sizes.filter(F.col("n") <= longest_list).drop("n"), ["lst", "part"])
    short = written(short, "simhash-postings")
    left, right = short.withColumnRenamed("fp", "a"), short.withColumnRenamed("fp", "b")
    met = left.join(right, ["lst", "part"]).filter("a < b")
    met = met.filter(_shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits)
    links = met.filter(_bit_gap(F.col("a"), F.col("b")) <= max_bits).select("a", "b").distinct()

    long_lists = sizes.filter(F.col("n") > longest_list).drop("n")
    if not long_lists.isEmpty():
        blanks = [
            (i, _signed(~sum(1 << b for b in bits) & (1 << 64) - 1))
            for i, s in enumerate(sets)
            for bits in combinations([b for b in range(64) if b // 8 not in s], max_bits)
        ]
        blanked = index.join(long_lists, ["lst", "part"]).join(spark.createDataFrame(blanks, "lst int, keep long"), "lst")
        blanked = blanked.withColumn("rest", F.col("fp").bitwiseAND(F.col("keep")))
        stars = blanked.groupBy("lst", "keep", "rest").agg(F.min("fp").alias("a"))
        dense = blanked.join(stars, ["lst", "keep", "rest"]).filter("a != fp").select("a", F.col("fp").alias("b"))
        links = links.union(dense.distinct())
    return links


def near_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns each input row as ``doc`` with ``fingerprint`` (signed), ``group``
    (the smallest key in its group) and ``first`` (true for exactly one row of
    each group, one with that key).

    Null texts count as empty: they have fingerprint 0 and link like others.
    Null keys come after all others; repeated rows and keys share a group, and
    one of them is ``first``.
    """
    rows = whole_rows(docs, carry, key=docs[key], fp=_fingerprints(shingle_words)(docs[text]))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "simhash-rows")
    rank = F.struct(F.col("key").isNull().alias("no_key"), "key", "row")
    prints = written(rows.groupBy("fp").agg(F.min(rank).alias("lead")), "simhash-prints")

    roots = connected_components(linked_fingerprints(prints, max_bits)).withColumnRenamed("node", "fp")
    rooted = written(prints.join(roots, "fp"), "simhash-groups")
    leads = rooted.groupBy("root").agg(F.min("lead").alias("best"))
    groups = prints.join(rooted.join(leads, "root").select("fp", "best"), "fp", "left").select(
        "fp", F.coalesce("best", "lead").alias("best")
    )
    return rows.join(written(groups, "simhash-leads"), "fp").select(
        "doc", F.col("fp").alias("fingerprint"), F.col("best.key").alias("group"), (F.col("row") == F.col("best.row")).alias("first")
    )
