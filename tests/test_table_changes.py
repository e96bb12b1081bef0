"""Jobs see their tables as they are: missing columns, changed rows, odd texts."""

import pytest
from pyspark.sql import functions as F

from tradelens.functions.ranking import positions, running_totals
from tradelens.operators.episodes import build_trades
from tradelens.plans import jobs
from tradelens.plans.trade_build import read_trade_csv, write_trade_csv
from tradelens.sources.csv_lines import _clean_line
from tradelens.sources.tables import read_stage_signals, read_trade_history


def test_absent_feature_fails_and_is_named(spark, sf001, tmp_path):
    read_trade_history(spark, sf001).drop("RSI").write.parquet(f"{tmp_path}/trade_history.parquet")
    with pytest.raises(Exception, match="RSI"):
        jobs.select_features_job(spark, str(tmp_path)).collect()
    names = {r.column_name for r in jobs.numeric_features_job(spark, str(tmp_path)).collect()}
    assert "RSI" not in names and "BB_Width" in names


def test_tree_follows_a_changed_table(spark, sf001, tmp_path):
    trades = read_trade_history(spark, sf001)
    path = f"{tmp_path}/trade_history.parquet"
    trades.write.parquet(path)
    before = jobs.decision_tree_job(spark, str(tmp_path)).collect()
    trades.filter(F.col("trade_id") % 2 == 0).write.mode("overwrite").parquet(path)
    assert jobs.decision_tree_job(spark, str(tmp_path)).collect() != before


def test_no_complete_episode_gives_no_trades(spark, sf001):
    assert build_trades(read_stage_signals(spark, sf001).filter("Stage = '1st_RSI'")).count() == 0


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [" K1", "K1 ", "", None, "a\nb", 'c\rd "q" , x', "\r\n", "NULL"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    write_trade_csv(rows, f"{tmp_path}/csv")
    assert [r.s for r in read_trade_csv(spark, f"{tmp_path}/csv", rows.schema).orderBy("i").collect()] == texts


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([(2, "a\r\r"), (3, "b\r"), (4, "c")], "n int, line string")
    assert [r[0] for r in lines.select(_clean_line(F.col("line"), F.col("n"))).collect()] == ["a\r", "b", "c"]


def test_positions_number_null_groups_in_many_ranges(spark):
    rows = spark.range(900).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
    found = positions(rows, ["id"], ["g"], ranges=20).collect()
    for g in (None, 1, 2):
        assert [r.position for r in sorted((r for r in found if r.g == g), key=lambda r: r.id)] == list(range(1, 301))


def test_running_totals_match_plain_sums_in_many_ranges(spark):
    rows = [(i, None if i % 3 == 0 else "hot" if i % 7 else "small", (i * 37) % 11) for i in range(2000)]
    table = spark.createDataFrame(rows, "id int, g string, x int")
    found = running_totals(table, ["x", "id"], ["g"], sums={"total": F.col("x")}, position="at", ranges=16).collect()
    assert len(found) == len(rows)
    for g in (None, "hot", "small"):
        total = 0
        want = sorted((x, i) for i, h, x in rows if h == g)
        got = {r.id: (r["at"], r.total) for r in found if r.g == g}
        for at, (x, i) in enumerate(want, 1):
            total += x
            assert got[i] == (at, total)
