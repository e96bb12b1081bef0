"""Backtests, calibration, comparisons, drift and forward tests against plain Python on small tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradelens.columns import FEATURES
from tradelens.operators.backtest import backtest_trades, candidates
from tradelens.operators.episodes import build_trades
from tradelens.operators.model_comparison import calibrate_scores, compare_models
from tradelens.operators.training_data import extend_training_set, feature_drift, feature_fill_sources
from tradelens.sources.tables import read_stage_signals, read_trade_history

SCORED = "model_name string, trade_id bigint, split string, label int, score double, pred int"


def event(event_id, ticker, group, stage, date, price):
    return {"event_id": event_id, "Ticker": ticker, "Filter_Group_Id": group, "Stage": stage, "Detect_Date": date, "Detect_Price": price}


def test_backtest_keeps_one_open_position_per_ticker(spark):
    trades = [
        ("A", 1, "2020-01-01", "2020-01-10"),
        ("A", 2, "2020-01-05", "2020-01-06"),  # the first is still open
        ("A", 3, "2020-01-10", "2020-01-12"),  # bought on the day of the sale
        ("A", 4, "2020-01-10", "2020-01-11"),  # the same day, but later in the table
        ("A", 5, "2020-02-30", "2020-03-10"),  # no such day
        ("B", 1, "2020-01-05", "2020-01-06"),
        ("B", 2, "2020-01-07", "2020-01-07"),  # sold on the day it was bought
    ]
    rows = []
    for i, (ticker, group, buy, sell) in enumerate(trades):
        rows += [event(2 * i, ticker, group, "3rd_VALLEY", buy, 10.0), event(2 * i + 1, ticker, group, "4th_EXIT", sell, 11.0)]
    events = spark.createDataFrame(rows, "event_id bigint, Ticker string, Filter_Group_Id bigint, Stage string, Detect_Date string, Detect_Price double")
    taken = {(r.Ticker, r.Filter_Group_Id): r.Profit_Pct for r in backtest_trades(events).collect()}
    assert taken == {("A", 1): 10.0, ("A", 3): 10.0, ("B", 1): 10.0}


def test_backtest_matches_a_plain_replay(spark, odd_dir):
    events = read_stage_signals(spark, odd_dir)
    free, want = defaultdict(str), set()
    for r in sorted(candidates(events).collect(), key=lambda r: (r.Buy_Date, r.row_order)):
        if r.Buy_Date >= free[r.Ticker]:
            free[r.Ticker] = r.Sell_Date
            want.add((r.Ticker, r.Filter_Group_Id))
    assert {(r.Ticker, r.Filter_Group_Id) for r in backtest_trades(events).collect()} == want


def test_calibration_is_the_rising_least_squares_curve(spark):
    train = [(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 1), (0.6, 1), (0.8, 1)]
    rows = [("m", i, "train", label, score, 0) for i, (score, label) in enumerate(train)]
    tests = {0.05: 0.0, 0.1: 0.0, 0.15: 1 / 3, 0.25: 2 / 3, 0.45: 5 / 6, 0.7: 1.0, 0.9: 1.0}
    rows += [("m", 100 + i, "test", 0, score, 0) for i, score in enumerate(tests)] + [("untrained", 1, "test", 1, 0.4, 0)]
    found = calibrate_scores(spark.createDataFrame(rows, SCORED)).collect()
    assert {r.score: r.calibrated for r in found if r.model_name == "m"} == pytest.approx(tests)
    assert [r.calibrated for r in found if r.model_name == "untrained"] == [None]


def test_models_are_compared_on_shared_test_trades_only(spark):
    a = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.7), (4, 0, 0.1), (9, 1, 0.0)]
    b = [(1, 1, 0.2), (2, 0, 0.1), (3, 1, 0.9), (4, 0, 0.2), (8, 1, 0.0)]
    rows = [(m, i, "test", y, s, int(s > 0.5)) for m, scores in (("a", a), ("b", b)) for i, y, s in scores]
    rows += [("c", 50, "test", 1, 0.5, 0), ("c", 1, "train", 1, 0.5, 0)]
    (found,) = compare_models(spark.createDataFrame(rows, SCORED)).collect()
    assert found.asDict() == {
        "model_a": "a", "model_b": "b", "n_shared": 4, "only_a_right": 1, "only_b_right": 1, "auc_a": 0.75, "auc_b": 0.875,
    }


def test_drift_is_the_largest_gap_between_distributions(spark):
    old = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, float("nan")), (4.0, None)], "a double, b double")
    new = spark.createDataFrame([(3.0,), (4.0,), (5.0,), (None,), (float("inf"),)], "a double")
    found = {r.feature: r[1:] for r in feature_drift(old, new, ["a", "b"]).collect()}
    assert found["a"] == pytest.approx((0.0, 0.4, 0.5))
    assert found["b"] == (0.75, 1.0, None)
    assert {r.drift for r in feature_drift(old, old, ["a", "b"]).collect()} == {0.0}


def test_new_trades_never_replace_stored_ones(spark, odd_dir):
    stored = read_trade_history(spark, odd_dir)
    new = build_trades(read_stage_signals(spark, odd_dir), drop_empty=False)
    columns = ["Ticker", "Detect_Date", "Buy_Price", "Target_Profit"]
    rows = extend_training_set(stored, new, columns).collect()
    first = {}
    for source, df, name in (("stored", stored, "trade_id"), ("new", new, "row_order")):
        for r in df.filter("Target_Profit is not null").orderBy(name).select(name, "Ticker", "Detect_Date").collect():
            first.setdefault((r.Ticker, r.Detect_Date), (source, r[0]))
    assert sorted(first.values()) == sorted((r.source, r.source_id) for r in rows)


def test_every_trade_has_one_source_per_feature(spark, odd_dir):
    events = read_stage_signals(spark, odd_dir)
    trades = build_trades(events, drop_empty=False)
    held = trades.agg(F.count(F.lit(1)).alias("n"), *[F.count(f).alias(f) for f in FEATURES]).first()
    found = defaultdict(dict)
    for r in feature_fill_sources(events).collect():
        found[r.feature][r.source] = r.n_trades
    for f in FEATURES:
        assert len(found[f]) == 5 and sum(found[f].values()) == held.n
        assert found[f]["none"] == held.n - held[f]
