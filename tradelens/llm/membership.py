"""Cut a large table down to the rows whose hash may be in a set, without shuffling it.

The set becomes a blocked Bloom filter: a table of at most ``2**BLOCK_BITS``
rows, however large the set is, with four masks of 64 bits. It is broadcast for
that reason. Every member passes; of other rows, a small share does, which
grows with the set. An exact join follows on the few rows that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 18
_MASKS = [f"_mask{i}" for i in range(4)]


def _bit(value: Column, place: int) -> Column:
    """One of 64 bits, chosen by six bits of the hash that the block's number doesn't use."""
    shift = F.shiftrightunsigned(value, 6 * place).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), shift)


def member_filter(members: DataFrame, hash_: str) -> DataFrame:
    """The filter over the 64-bit hashes in a column."""
    block = F.shiftrightunsigned(F.col(hash_), 64 - BLOCK_BITS).alias("_block")
    return members.groupBy(block).agg(*[F.bit_or(_bit(F.col(hash_), i)).alias(m) for i, m in enumerate(_MASKS)])


def likely_members(rows: DataFrame, hash_: str, filter_: DataFrame) -> DataFrame:
    """The rows whose hash may be a member's. No member is lost."""
    block = F.shiftrightunsigned(rows[hash_], 64 - BLOCK_BITS)
    joined = rows.join(F.broadcast(filter_), block == filter_["_block"])
    hit = [F.col(m).bitwiseAND(_bit(rows[hash_], i)) != 0 for i, m in enumerate(_MASKS)]
    return joined.filter(hit[0] & hit[1] & hit[2] & hit[3]).drop("_block", *_MASKS)


def unlikely_members(rows: DataFrame, hash_: str, filter_: DataFrame) -> DataFrame:
    """All other rows."""
    block = F.shiftrightunsigned(rows[hash_], 64 - BLOCK_BITS)
    joined = rows.join(F.broadcast(filter_), block == filter_["_block"], "left")
    missed = [F.coalesce(F.col(m).bitwiseAND(_bit(rows[hash_], i)) == 0, F.lit(True)) for i, m in enumerate(_MASKS)]
    return joined.filter(missed[0] | missed[1] | missed[2] | missed[3]).drop("_block", *_MASKS)
