"""The trade table kept current by merging new stage events, some days or one micro-batch at a time.

The store is a folder of versioned tables. A merge adds the new events to the
stored episodes and rewrites the partitions that they touch, both of the
episodes and of the trades. Partitions follow the ticker, so an episode, and
all trades that share a ticker and date, stay in one. Other partitions keep
their files.

A commit is one small file that names each partition's current version and the
last day or micro-batch merged. Readers see a merge as a whole or not at all. After a stop,
the next run goes on from the last commit; what the broken merge has written is
never read.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.columns import EPISODE_KEYS, STAGE_SIGNALS_SCHEMA, STAGES
from tradelens.operators.episodes import collapse_episodes, keyed_events, stage_field
from tradelens.plans.trade_build import trades_of_episodes

log = logging.getLogger(__name__)

COMMIT_SCHEMA = "number long, day date, batch long, part int, version string"
PARTITIONS = 32
#: Tasks, and so files, over which the episodes of one partition are spread.
SLICES = 8


class Commit(NamedTuple):
    """A committed state: the last merged day or micro-batch, and each partition's version."""

    number: int = 0
    day: dt.date | None = None
    batch: int | None = None
    versions: dict[int, str] = {}


def _subset(df: DataFrame, n: int) -> DataFrame:
    return df.withColumn("part", F.pmod(F.hash("Ticker"), F.lit(n)))


def _write(table: DataFrame, path: str) -> None:
    """One folder per partition."""
    table.write.partitionBy("part").parquet(path)


def as_episodes(events: DataFrame) -> DataFrame:
    """Every event as an episode of its own, in the columns of ``collapse_episodes``."""
    row = F.struct("event_id", *[c for c in events.columns if c != "event_id"])
    stages = [F.when(F.col("Stage") == s, row).alias(stage_field(s)) for s in STAGES]
    return keyed_events(events).select(*EPISODE_KEYS, F.col("event_id").alias("row_order"), *stages)


def merge_episodes(old: DataFrame, new: DataFrame, partitions: int) -> DataFrame:
    """One row per episode of two tables, with its ``part``: the lowest position, and each stage's first row.

    Rows are shuffled once, the way they are written. Slices by episode keep a hot ticker out of a single task.
    """
    stages = [stage_field(s) for s in STAGES]
    firsts = [F.min_by(F.col(s), F.col(s)["event_id"]).alias(s) for s in stages]
    both = _subset(old.unionByName(new), partitions).withColumn("_slice", F.pmod(F.hash("Filter_Group_Id"), F.lit(SLICES)))
    placed = both.repartition("part", "_slice").groupBy("part", "_slice", *EPISODE_KEYS)
    return placed.agg(F.min("row_order").alias("row_order"), *firsts).drop("_slice")


class TradeStore:
    """A folder that holds the trade table and the episodes behind it."""

    def __init__(self, spark: SparkSession, folder: str, partitions: int = PARTITIONS):
        self.spark, self.folder, self.partitions = spark, folder.rstrip("/"), partitions
        empty = spark.createDataFrame([], STAGE_SIGNALS_SCHEMA)
        self._episodes = collapse_episodes(empty).schema
        self._trades = trades_of_episodes(collapse_episodes(empty)).schema

    def _files(self, pattern: str) -> list:
        """Hadoop paths in the store that match a pattern."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath() for status in found or []]

    def last_commit(self) -> Commit:
        """The newest commit; number 0 with nothing merged for a new store. Reads no older ones."""
        names = [path.getName() for path in self._files("commits/*")]
        for name in sorted(names, key=lambda n: int(n.split("-")[0]), reverse=True):
            if self._files(f"commits/{name}/part-*"):  # else its merge was stopped
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/commits/{name}").collect()
                versions = {r["part"]: r["version"] for r in rows if r["part"] is not None}
                return Commit(rows[0]["number"], rows[0]["day"], rows[0]["batch"], versions)
        return Commit()

    def _read(self, table: str, schema: T.StructType, versions: dict[int, str]) -> DataFrame:
        paths = [f"{self.folder}/{table}/{version}/part={part}" for part, version in sorted(versions.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def trades(self) -> DataFrame:
        """The trade table as of the last commit, with every column."""
        return self._read("trades", self._trades, self.last_commit().versions).filter("row_order IS NOT NULL")

    def open_days(self, events: DataFrame) -> dict[dt.date, set[int]]:
        """The days after the last committed one on which events arrived, oldest first, and the partitions that each touches.

        A day is listed even if none of its events belongs to an episode.
        """
        last, day = self.last_commit().day, F.to_date("ingest_ts")
        fresh = events.filter(day > F.lit(last) if last else day.isNotNull())
        part = F.when(F.col("Ticker").isNotNull() & F.col("Filter_Group_Id").isNotNull(), F.col("part"))
        pairs = _subset(fresh, self.partitions).select(day.alias("day"), part.alias("part")).distinct()
        days = pairs.groupBy("day").agg(F.collect_list("part").alias("parts")).orderBy("day")
        return {r["day"]: set(r["parts"]) for r in days.collect()}

    def merge(self, events: DataFrame, day: dt.date, touched: set[int] | None = None) -> Commit:
        """Merge the events that arrived after the last committed day, up to and with ``day``.

        ``touched`` are the partitions of these events, if the caller knows them
        from ``open_days``; else they are looked up. Merging the same days again
        changes nothing.
        """
        before = self.last_commit()
        if before.day and day <= before.day:
            return before
        arrived = F.to_date("ingest_ts")
        fresh = events.filter((arrived <= F.lit(day)) & (arrived > F.lit(before.day) if before.day else F.lit(True)))
        return self._merge(fresh, before, day=day, touched=touched)

    def merge_batch(self, events: DataFrame, batch: int) -> Commit:
        """Merge a stream's micro-batch, unless it or a later one is merged already."""
        before = self.last_commit()
        if before.batch is not None and batch <= before.batch:
            return before
        return self._merge(events, before, batch=batch)

    def _merge(
        self, fresh: DataFrame, before: Commit, day: dt.date | None = None, batch: int | None = None, touched: set[int] | None = None
    ) -> Commit:
        version = f"{before.number + 1:06d}-{uuid.uuid4().hex}"
        if touched is None:
            touched = {r["part"] for r in _subset(keyed_events(fresh), self.partitions).select("part").distinct().collect()}
        versions = dict(before.versions)
        if touched:
            old = self._read("episodes", self._episodes, {p: v for p, v in before.versions.items() if p in touched})
            _write(merge_episodes(old, as_episodes(fresh), self.partitions), f"{self.folder}/episodes/{version}")
            versions |= dict.fromkeys(touched, version)
            episodes = self._read("episodes", self._episodes, dict.fromkeys(touched, version))
            # A partition may hold no complete episode yet: an empty row keeps its folder.
            trades = _subset(trades_of_episodes(episodes), self.partitions)
            marks = self.spark.createDataFrame([(p,) for p in touched], "part int")
            marked = trades.unionByName(marks, allowMissingColumns=True)
            _write(marked.hint("rebalance", "part"), f"{self.folder}/trades/{version}")
        number = before.number + 1
        rows = [(number, day, batch, p, v) for p, v in versions.items()] or [(number, day, batch, None, None)]
        commit = self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        commit.write.parquet(f"{self.folder}/commits/{version}")
        upto = f"day {day}" if batch is None else f"batch {batch}"
        log.info("merged events up to %s: %d of %d partitions rewritten", upto, len(touched), self.partitions)
        return Commit(number, day, batch, versions)


def catch_up(store: TradeStore, events: DataFrame, days_per_merge: int = 1_000) -> DataFrame:
    """Merge all days that aren't committed yet, oldest first, and return the trade table.

    A run that is up to date merges one new day. One that is behind takes up to
    ``days_per_merge`` days with events at once, which gives the same table.
    One pass finds the open days and the partitions that all merges touch.
    """
    open_ = store.open_days(events)
    for days in batched(open_, days_per_merge):
        store.merge(events, days[-1], set().union(*(open_[day] for day in days)))
    return store.trades()
