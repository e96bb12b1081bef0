"""Merging stage events in steps gives the table that a build over all of them gives."""

import datetime as dt
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tradelens.columns import STAGE_SIGNALS_SCHEMA
from tradelens.plans import incremental_trades
from tradelens.plans.incremental_trades import TradeStore, catch_up
from tradelens.plans.trade_build import fixed_schema_trades

COLUMNS = ("event_id", "ingest_ts", "Ticker", "Filter_Group_Id", "Stage", "Detect_Date", "Detect_Price", "RSI", "BB_Width")
ROWS = [
    (9, 1, "A", 1, "3rd_VALLEY", "2024-01-05", 10.0, None, None),
    (10, 1, "A", 1, "4th_EXIT", "2024-01-09", 11.0, 30.0, 0.5),
    (11, 1, "B", 1, "3rd_VALLEY", None, 10.0, None, None),
    # The second day completes an episode, adds an earlier valley to the first one, and gives another the same date.
    (3, 2, "A", 1, "3rd_VALLEY", "2024-01-04", 8.0, None, None),
    (12, 2, "B", 1, "4th_EXIT", "2024-02-01", 9.0, None, None),
    (13, 2, "A", 2, "3rd_VALLEY", "2024-01-04", 5.0, None, None),
    (14, 2, "A", 2, "4th_EXIT", "2024-01-06", 4.0, None, None),
    # The third day only fills features; a null key belongs to no episode.
    (15, 4, "B", 1, "1st_RSI", "2024-01-02", 9.5, 25.0, None),
    (16, 4, None, 1, "3rd_VALLEY", "2024-01-02", 9.5, 25.0, None),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for row in ROWS:
        values = dict(zip(COLUMNS, row)) | {"ingest_ts": dt.datetime(2024, 3, row[1], 12), "source_file": "x"}
        rows.append(tuple(values.get(f.name) for f in STAGE_SIGNALS_SCHEMA.fields))
    return spark.createDataFrame(rows, STAGE_SIGNALS_SCHEMA)


def contents(trades):
    return sorted(map(str, (r.asDict() for r in trades.collect())))


def test_every_merge_gives_the_table_of_all_events_so_far(spark, events, tmp_path):
    store = TradeStore(spark, str(tmp_path), partitions=4)
    for day in (1, 2, 3, 4):
        store.merge(events, dt.date(2024, 3, day))
        assert contents(store.trades()) == contents(fixed_schema_trades(events.filter(f"day(ingest_ts) <= {day}")))
    last = store.last_commit()
    assert store.merge(events, dt.date(2024, 3, 4)) == last == store.last_commit()


def test_untouched_partitions_keep_their_version(spark, events, tmp_path):
    store = TradeStore(spark, str(tmp_path), partitions=64)
    store.merge(events, dt.date(2024, 3, 2))
    before = store.last_commit().versions
    after = store.merge(events, dt.date(2024, 3, 4)).versions
    assert len(before) == 2 and sum(before[p] == after[p] for p in before) == 1


def test_a_broken_merge_leaves_the_table_and_the_next_run_completes_it(spark, events, tmp_path, monkeypatch):
    store = TradeStore(spark, str(tmp_path), partitions=4)
    store.merge(events, dt.date(2024, 3, 1))
    before = contents(store.trades())
    with monkeypatch.context() as broken:
        broken.setattr(incremental_trades, "trades_of_episodes", lambda episodes: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(events, dt.date(2024, 3, 4))
    assert contents(store.trades()) == before
    again = TradeStore(spark, str(tmp_path), partitions=4)
    assert contents(catch_up(again, events, days_per_merge=1)) == contents(fixed_schema_trades(events))
    assert again.last_commit().number == 3


def test_a_store_without_events_is_empty(spark, events, tmp_path):
    assert catch_up(TradeStore(spark, str(tmp_path)), events.limit(0)).count() == 0


def test_a_merge_writes_no_table_besides_episodes_trades_and_commits(spark, events, tmp_path):
    TradeStore(spark, str(tmp_path), partitions=4).merge(events, dt.date(2024, 3, 4))
    assert {p.name for p in tmp_path.iterdir()} == {"episodes", "trades", "commits"}


def test_one_pass_finds_the_open_days_and_their_partitions(spark, events, tmp_path, monkeypatch):
    # Made-up events: the last day has none that belongs to an episode, and one has no day.
    keyless = events.filter("event_id = 16")
    later = events.union(keyless.withColumn("ingest_ts", F.lit(dt.datetime(2024, 3, 7)))).union(keyless.withColumn("ingest_ts", F.lit(None)))
    store = TradeStore(spark, str(tmp_path), partitions=64)
    days = store.open_days(later)
    assert [day.day for day in days] == [1, 2, 4, 7]
    assert [len(parts) for parts in days.values()] == [2, 2, 1, 0]
    with monkeypatch.context() as no_search:
        no_search.setattr(incremental_trades, "keyed_events", searched := Mock(wraps=incremental_trades.keyed_events))
        assert contents(catch_up(store, later, days_per_merge=1)) == contents(fixed_schema_trades(events))
        assert searched.call_count == 3  # once for each merge with episodes, to read its events
    assert store.last_commit().day == dt.date(2024, 3, 7)
    assert store.open_days(later) == {}
