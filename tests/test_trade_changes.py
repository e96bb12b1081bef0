"""Differences between two builds of the trade table."""

import datetime as dt

from tradelens.columns import STAGE_SIGNALS_SCHEMA
from tradelens.plans.table_changes import changes_since, table_changes
from tradelens.plans.trade_build import fixed_schema_trades
from tradelens.sources.tables import read_stage_signals

SCHEMA = "row_order bigint, Ticker string, Detect_Date string, RSI double, BB_Width double, Target_Profit int"


def test_every_kind_of_change_has_a_row(spark):
    old = [(1, "A", "d1", 1.0, None, 0), (2, "A", "d2", 1.0, 2.0, 0), (3, None, None, 1.0, 2.0, 1), (4, "B", None, 5.0, 5.0, 1)]
    new = [(9, "A", "d1", 1.0, None, 0), (2, "A", "d2", 3.0, None, 1), (3, None, None, None, 2.0, 1), (5, None, "d1", 5.0, 5.0, 1)]
    rows = table_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [
            ("A", "d2", "changed", ["RSI", "BB_Width", "Target_Profit"], 0, 1),
            (None, None, "changed", ["RSI"], 1, 1),
            ("B", None, "removed", None, 1, None),
            (None, "d1", "added", None, None, 1),
        ],
        key=str,
    )


def test_nothing_changes_without_new_events(spark, sf001):
    events = read_stage_signals(spark, sf001)
    assert changes_since(events, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
    everything = changes_since(events, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert {r.change for r in everything.select("change").distinct().collect()} == {"added"}


def test_later_events_change_trades_as_a_second_build_does_but_earlier_ones_are_shuffled_once(spark):
    columns = ("event_id", "ingest_ts", "Ticker", "Filter_Group_Id", "Stage", "Detect_Date", "Detect_Price", "RSI")
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    # Made-up events: some have no arrival time or ticker, and one comes twice.
    rows = [
        (9, early, "A", 1, "3rd_VALLEY", "d1", 10.0, None),
        (10, early, "A", 1, "4th_EXIT", "d2", 11.0, 30.0),
        (3, late, "A", 1, "3rd_VALLEY", "d1", 8.0, None),
        (11, early, "B", 1, "3rd_VALLEY", None, 10.0, None),
        (12, early, "B", 1, "4th_EXIT", None, 9.0, 5.0),
        (13, None, "B", 1, "1st_RSI", None, 9.5, 25.0),
        (14, early, "C", 1, "3rd_VALLEY", "d1", 10.0, 1.0),
        (15, late, "C", 1, "4th_EXIT", "d1", 10.0, 1.0),
        (15, late, "C", 1, "4th_EXIT", "d1", 10.0, 1.0),
        (16, early, "D", 1, "3rd_VALLEY", "d1", 10.0, 1.0),
        (17, early, "D", 1, "4th_EXIT", "d1", 10.0, 1.0),
        (18, late, None, 1, "4th_EXIT", "d1", 10.0, 1.0),
    ]
    named = [dict(zip(columns, row)) for row in rows]
    events = spark.createDataFrame([tuple(r.get(f.name) for f in STAGE_SIGNALS_SCHEMA.fields) for r in named], STAGE_SIGNALS_SCHEMA)
    changes = changes_since(events, late)
    found = sorted(map(tuple, changes.collect()), key=str)
    assert "ReusedExchange" in changes._jdf.queryExecution().executedPlan().toString()
    assert found == sorted(
        [
            ("A", "d1", "changed", ["Detect_Price", "Buy_Price", "Profit_Pct"], 1, 1),
            ("B", None, "changed", ["RSI"], 0, 0),
            ("C", "d1", "added", None, None, 0),
        ],
        key=str,
    )
    rebuilt = table_changes(fixed_schema_trades(events.filter(events.ingest_ts < late)), fixed_schema_trades(events))
    assert found == sorted(map(tuple, rebuilt.collect()), key=str)
