"""What differs between two builds of the trade table: trades that appeared, vanished or changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.columns import DROP_COLUMNS, EPISODE_KEYS, STAGES, TARGET
from tradelens.operators.episodes import collapse_episodes, stage_field
from tradelens.plans.trade_build import fixed_schema_trades, trades_of_episodes

TRADE_KEYS = ("Ticker", "Detect_Date")
#: Where a trade came from, not what it is.
ORIGIN = ("row_order", "source_file", "ingest_ts")
#: Event columns that are in neither table or not compared.
UNUSED = tuple(c for c in (*ORIGIN, *DROP_COLUMNS) if c not in EPISODE_KEYS)


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ticker and date whose trade differs between two tables with the same columns.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the
    columns that differ in a changed trade, in table order. NULL keys and values
    equal each other. Each table holds a key once.
    """
    compared = [c for c in new.columns if c not in (*TRADE_KEYS, *ORIGIN)]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.struct(*TRADE_KEYS).alias(f"{name}_key"), F.struct(*compared).alias(name))

    # A struct of keys is never NULL itself, so NULL keys meet in an ordinary equi-join.
    both = side(old, "old").join(side(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in compared]
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", F.array_compact(F.array(*differs)))
    key = F.coalesce("new_key", "old_key")
    return both.select(
        *[key[k].alias(k) for k in TRADE_KEYS],
        change.alias("change"),
        names.alias("changed_columns"),
        F.col("old")[TARGET].alias("old_label"),
        F.col("new")[TARGET].alias("new_label"),
    ).filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def changes_since(events: DataFrame, since: dt.datetime) -> DataFrame:
    """How the events that arrived at ``since`` or later change the trades built from the earlier ones.

    The new table needs no second shuffle of the earlier events: their episodes
    are collapsed as for the old table, and those of the later events are joined
    to them, which is partitioned the same way.
    """
    arrived = F.col("ingest_ts")
    earlier = events.filter(arrived < F.lit(since)).drop(*UNUSED)
    later = events.filter((arrived >= F.lit(since)) | arrived.isNull()).drop(*UNUSED)
    both = collapse_episodes(earlier).alias("old").join(collapse_episodes(later).alias("late"), list(EPISODE_KEYS), "full")
    # A stage's struct begins with its event's id, so the least one is the first row.
    firsts = [F.least(f"old.{c}", f"late.{c}").alias(c) for c in ("row_order", *map(stage_field, STAGES))]
    return table_changes(fixed_schema_trades(earlier), trades_of_episodes(both.select(*EPISODE_KEYS, *firsts)))
