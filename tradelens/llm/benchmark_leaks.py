"""Find benchmark items that leaked into documents.

A document leaks an item if some window of its words, as long as the item,
shares at least the given similarity of five-word shingles with it, counted
with repeats. Windows and items get SimHash fingerprints. A multi-index over
five blocks of their bits finds every item fingerprint within the search radius
of a window's, and the exact similarity then decides.

Only windows that can win are fingerprinted. If a window's first shingle is
not in the item, the window one word later is at least as similar; so it is
enough to start windows at shingles of items of their size, and to let them
run over the end of the document. One pass over all documents cuts them out,
behind a filter of fixed size, so no text is shuffled.

Long items are cut into parts of nearly equal size, which only find candidates.
Some part of a leaked item is at least about as similar as ``part_similarity``
says. The whole item is then compared with every window of its length in the
documents found.

Everything runs as DataFrame expressions. A fingerprint's 64 bit counters are
eight packed integers with eight one-byte lanes each, so that one addition
counts eight bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.membership import likely_members, member_filter, unlikely_members
from tradelens.llm.tables import let, written

SHINGLE_WORDS = 5
#: Longest window in shingles, so that no one-byte counter overflows.
LONGEST = 120
#: First bits of the index's blocks, and the end.
BLOCKS = (0, 13, 26, 39, 52, 64)
#: Flipped bits per block. They cover every pair of fingerprints up to 14 bits
#: apart: were all blocks further off, the distance would be at least 15.
FLIPS = 2
RADIUS = (len(BLOCKS) - 1) * (FLIPS + 1) - 1


def shingle_hashes(table: DataFrame, text: str, *carry: Column) -> DataFrame:
    """``carry`` and ``hashes``, the hash of every run of five words in order.

    Words are lower-case runs of letters and digits. Null texts and texts of
    fewer than five words have no shingles.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " "))

    def runs(words: Column) -> Column:
        each = F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]),
        )
        return F.when(F.size(words) >= SHINGLE_WORDS, each).otherwise(F.array().cast("array<bigint>"))

    words = F.transform(F.split(plain, " "), lambda w: F.xxhash64(w))
    return table.select(*carry, let(words, runs).alias("hashes"))


def simhash(hashes: Column) -> Column:
    """Fingerprint of up to ``LONGEST`` shingle hashes: a bit is set if more than half have it."""
    zeros = F.array(*[F.lit(0).cast("long")] * 16)
    lanes = 0x01010101

    def add(total: Column, h: Column) -> Column:
        return F.array(
            *[total[j] + F.shiftrightunsigned(h, j).bitwiseAND(F.lit(lanes)) for j in range(8)],
            *[total[8 + j] + F.shiftrightunsigned(h, 32 + j).bitwiseAND(F.lit(lanes)) for j in range(8)],
        )

    def bits(total: Column, lift: Column) -> Column:
        # A lane's top bit comes on exactly if its count exceeds half of the shingles.
        ones = [F.shiftrightunsigned(total[i] + lift, 7).bitwiseAND(F.lit(lanes)) for i in range(16)]
        return reduce(Column.bitwiseOR, [F.shiftleft(o, i % 8 + 32 * (i // 8)) for i, o in enumerate(ones)])

    def of(values: Column) -> Column:
        lift = (F.lit(127) - F.floor(F.size(values) / 2)) * F.lit(lanes)
        return let(lift, lambda x: F.aggregate(values, zeros, add, lambda total: bits(total, x)))

    return let(hashes, of)


def _blocks(print_: Column) -> Column:
    """The fingerprint's blocks as structs of ``place`` and ``value``."""
    values = [F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(BLOCKS, BLOCKS[1:])]
    return F.array(*[F.struct(F.lit(p).alias("place"), v.alias("value")) for p, v in enumerate(values)])


def _first_meeting(gap: Column) -> Column:
    """The first block in which two fingerprints, whose differing bits are ``gap``, meet in the index."""
    near = [F.bit_count(F.shiftrightunsigned(gap, a).bitwiseAND(F.lit((1 << b - a) - 1))) <= FLIPS for a, b in zip(BLOCKS, BLOCKS[1:])]
    return F.array_position(F.array(*near), True) - 1


def _block_index(items: DataFrame) -> DataFrame:
    """Each item under every value that its fingerprint's blocks take with up to two bits flipped."""

    def flips(width: int) -> Column:
        values = [sum(1 << b for b in bits) for k in range(FLIPS + 1) for bits in combinations(range(width), k)]
        return F.array(*[F.lit(v).cast("long") for v in values])

    widths = F.array(*[flips(b - a) for a, b in zip(BLOCKS, BLOCKS[1:])])
    each = items.select("item", "part", "size", "print", F.inline(_blocks(F.col("print"))))
    each = each.withColumn("flip", F.explode(F.get(widths, F.col("place"))))
    return each.select("item", "part", "size", "print", "place", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))


def item_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each item's shingles and fingerprint; long items are cut into ``parts`` of nearly equal size.

    No part has more than ``LONGEST`` shingles.
    Items with fewer than five words are too common to tell a leak, and are left out.
    """
    hashed = shingle_hashes(items, text, F.col(item).alias("item"))
    hashed = hashed.filter(F.size("hashes") > 0).withColumn("parts", F.ceil(F.size("hashes") / LONGEST).cast("int"))
    parts = hashed.select("item", "hashes", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def cut(part: Column) -> Column:
        return F.floor(part * F.size("hashes") / F.col("parts")).cast("int")

    shingles = F.slice("hashes", cut(F.col("part")) + 1, cut(F.col("part") + 1) - cut(F.col("part")))
    parts = parts.select("item", "part", "parts", shingles.alias("shingles"))
    return parts.withColumn("size", F.size("shingles")).withColumn("print", simhash(F.col("shingles")))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles of two lists, where each counts as often as it occurs."""

    def times(x: Column, values: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    plain = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    common = F.array_intersect(a, b)
    repeated = F.aggregate(common, F.lit(0), lambda n, x: n + F.least(times(x, a), times(x, b)))
    return let(F.when(plain, F.size(common)).otherwise(repeated), lambda n: n / (F.size(a) + F.size(b) - n))


def part_similarity(whole: float) -> float:
    """Least similarity of the best part of an item whose similarity as a whole is ``whole``.

    Item and window differ in a share of 2 (1 - whole) / (1 + whole) of the
    item's shingles, and some part has no more than its share of them.
    """
    return (3 * whole - 1) / (3 - whole)


def _whole_item_leaks(docs: DataFrame, parts: DataFrame, suspects: DataFrame, min_similarity: float) -> DataFrame:
    """The best window as long as the whole item, for each document and item of ``suspects``.

    ``docs`` has ``key``, ``text_hash`` and ``text``. An occurrence of a shingle
    adds to a window if the window holds fewer earlier ones than the item holds
    in all. So it adds to one unbroken range of window starts, and a running sum
    over the ends of these ranges counts every window's shared shingles.
    """
    pair = ["key", "text_hash", "item"]
    shingles = parts.select("item", F.explode("shingles").alias("hash"))
    wanted = shingles.groupBy("item", "hash").agg(F.count(F.lit(1)).alias("times"))
    wanted = wanted.join(shingles.groupBy("item").agg(F.count(F.lit(1)).alias("size")), "item")

    same = F.col("d.text_hash").eqNullSafe(F.col("s.text_hash")) & F.col("d.key").eqNullSafe(F.col("s.key"))
    texts = docs.alias("d").join(suspects.alias("s"), same).select("d.*", "s.item", "s.part").dropDuplicates(pair)
    hashed = shingle_hashes(texts, "text", *map(F.col, [*pair, "part"]))
    places = hashed.select(*pair, "part", F.size("hashes").alias("length"), F.posexplode("hashes").alias("at", "hash"))
    each = places.join(wanted, ["item", "hash"]).groupBy(*pair, "part", "length", "size", "times", "hash")
    each = each.agg(F.sort_array(F.collect_list("at")).alias("all"))

    def ends(at: Column, i: Column) -> Column:
        times = F.col("times").cast("int")
        earlier = F.when(i >= times, F.get("all", i - times)).otherwise(-1)
        first = F.greatest(earlier + 1, at - F.col("size") + 1, F.lit(0)).cast("int")
        steps = [(first, 1, False), (at, 0, True), (at + 1, -1, False)]
        return F.array(*[F.struct(a.alias("start"), F.lit(n).alias("step"), F.lit(s).alias("begins")) for a, n, s in steps])

    steps = each.select(*pair, "part", "length", "size", F.inline(F.flatten(F.transform("all", ends))))
    shared = F.sum("step").over(Window.partitionBy(*pair).orderBy("start"))
    windows = steps.withColumn("shared", shared).filter("begins")
    held = F.least(F.col("size"), F.col("length") - F.col("start"))
    windows = windows.withColumn("similarity", F.col("shared") / (held + F.col("size") - F.col("shared")))
    return windows.filter(F.col("similarity") >= min_similarity).groupBy(*pair, "part").agg(_best_window())


def _best_window() -> Column:
    return F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    min_similarity: float = 0.8,
) -> DataFrame:
    """One row per document and item that leaked, with its best window.

    Returns ``key`` and ``text_hash`` of the document, ``item``, ``part`` (the
    first part of a long item that pointed to the document, else 0), ``start``
    (in words) and ``similarity`` of the whole item. Rows that repeat another's key and
    text add nothing. Null texts leak nothing; a null key is a key like others.
    """
    parts = written(item_windows(items, item, item_text), "leak-items")
    starts = parts.select("size", F.explode("shingles").alias("hash")).distinct()
    starts = written(starts.groupBy("hash").agg(F.collect_set("size").alias("sizes")), "leak-starts")
    known = written(member_filter(starts, "hash"), "leak-filter")
    longest = parts.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]

    ident = [F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")]
    places = shingle_hashes(docs, text, *ident).select("key", "text_hash", "hashes", F.posexplode("hashes").alias("start", "hash"))
    begun = likely_members(places, "hash", known)
    begun = begun.select("key", "text_hash", "start", "hash", F.slice("hashes", F.col("start") + 1, F.lit(longest)).alias("ahead"))
    windows = written(begun, "leak-places").join(starts, "hash").select("key", "text_hash", "start", "ahead", F.explode("sizes").alias("size"))
    windows = windows.select("key", "text_hash", "start", "size", F.slice("ahead", F.lit(1), F.col("size")).alias("window"))
    windows = windows.withColumn("window_print", simhash(F.col("window")))

    near = windows.select("*", F.inline(_blocks(F.col("window_print")))).join(_block_index(parts), ["size", "place", "value"])
    gap = F.col("print").bitwiseXOR(F.col("window_print"))
    near = near.filter((F.bit_count(gap) <= RADIUS) & (_first_meeting(gap) == F.col("place")))
    pairs = near.join(parts.select("item", "part", "parts", "shingles"), ["item", "part"])
    pairs = pairs.withColumn("similarity", weighted_similarity(F.col("window"), F.col("shingles")))
    least = F.when(F.col("parts") == 1, min_similarity).otherwise(part_similarity(min_similarity))
    found = pairs.filter(F.col("similarity") >= least).groupBy("key", "text_hash", "item", "part", "parts").agg(_best_window())
    columns = ["key", "text_hash", "item", "part", "best.*"]
    long = parts.filter("parts > 1")
    if long.isEmpty():
        return found.select(*columns)

    found = written(found, "leak-parts")
    hinted = found.filter("parts > 1").groupBy("key", "text_hash", "item").agg(F.min("part").alias("part"))
    hinted = written(hinted, "leak-hints")
    hinted_docs = likely_members(docs.select(*ident, F.col(text).alias("text")), "text_hash", member_filter(hinted, "text_hash"))
    whole = _whole_item_leaks(hinted_docs, long, hinted, min_similarity)
    return found.filter("parts = 1").select(*columns).unionByName(whole.select(*columns))


def without_leaks(docs: DataFrame, leaks: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no item was found, unchanged."""
    hit = written(leaks.select(F.col("key").alias("_leak_key"), F.col("text_hash").alias("_leak_hash")).distinct(), "leaks")
    known = written(member_filter(hit, "_leak_hash"), "leak-filter")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(docs[text]).alias("_hash"))
    same = (F.col("_hash") == hit["_leak_hash"]) & F.col(f"doc.{key}").eqNullSafe(hit["_leak_key"])
    checked = likely_members(rows, "_hash", known).join(hit, same, "left_anti")
    return unlikely_members(rows, "_hash", known).unionByName(checked).select("doc.*")
