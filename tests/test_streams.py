"""Each stream, consumed to the end, gives the same table as its batch job; a rerun changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from tradelens.columns import PENDING_FILES_SCHEMA, SIGNAL_SCORES_SCHEMA
from tradelens.columns import STAGE_SIGNALS_SCHEMA as EVENTS
from tradelens.plans import jobs, trade_build
from tradelens.plans.incremental_trades import TradeStore
from tradelens.sources import csv_lines
from tradelens.sources.tables import read_pending_files, read_signal_scores, read_stage_signals, read_trade_history
from tradelens.operators import evaluation
from tradelens.streaming import csv_stream, score_stream, trade_stream


def same_rows(a, b):
    cols = a.columns
    assert cols == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def test_stream_trade_build_equals_batch_build(spark, odd_dir, tmp_path):
    out = str(tmp_path / "trades")
    streamed = trade_stream.stream_trade_build(spark, odd_dir, "stage_signals.parquet", out)
    batch = trade_build.fixed_schema_trades(read_stage_signals(spark, odd_dir))
    same_rows(streamed, batch)
    # Running again over the same folder resumes with nothing new to read.
    again = trade_stream.stream_trade_build(spark, odd_dir, "stage_signals.parquet", out)
    same_rows(again, batch)


def test_stream_csv_ingest_equals_batch_parse(spark, odd_dir, tmp_path):
    out = str(tmp_path / "csv")
    streamed = csv_stream.stream_csv_ingest(spark, odd_dir, "pending_files.parquet", out)
    batch = csv_lines.csv_glob_union(read_pending_files(spark, odd_dir))
    same_rows(streamed, batch)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    expected_bad = csv_lines.classify_lines(read_pending_files(spark, odd_dir)).bad
    same_rows(quarantine.select(*expected_bad.columns), expected_bad)


def test_stream_score_evaluation_equals_batch(spark, odd_dir, tmp_path):
    out = str(tmp_path / "scores")
    trades = read_trade_history(spark, odd_dir)
    streamed = score_stream.stream_score_evaluation(spark, odd_dir, "signal_scores.parquet", trades, out)
    batch = evaluation.score_log_metrics(evaluation.scored_trades(read_signal_scores(spark, odd_dir), trades))
    same_rows(streamed.select(*batch.columns), batch)


def test_trade_table_is_current_after_every_stop(spark, odd_dir, tmp_path):
    events = read_stage_signals(spark, odd_dir)
    folder, out = f"{tmp_path}/stage_signals.parquet", str(tmp_path / "trades")
    for part in range(3):
        events.filter(F.col("event_id") % 3 == part).coalesce(1).write.mode("append").parquet(folder)
        streamed = trade_stream.stream_trade_build(spark, folder, "*.parquet", out)
        same_rows(streamed, trade_build.fixed_schema_trades(read_stage_signals(spark, str(tmp_path))))


def test_a_replayed_batch_is_merged_once_and_a_small_one_rewrites_only_its_partition(spark, odd_dir, tmp_path):
    events = read_stage_signals(spark, odd_dir)
    store = TradeStore(spark, str(tmp_path))
    one_ticker = events.filter(F.col("Ticker") == events.agg(F.min("Ticker")).first()[0])
    first = store.merge_batch(events, 0)
    assert store.merge_batch(events, 0) == first == store.last_commit()
    second = store.merge_batch(one_ticker, 1)
    assert sum(second.versions[p] != v for p, v in first.versions.items()) == 1
    same_rows(store.trades(), trade_build.fixed_schema_trades(events))


def test_a_csv_table_of_several_files_is_streamed_whole(spark, tmp_path):
    lines = [(i, "a.csv", i, f"K{i},1,2.5" if i > 1 else "Ticker,Filter_Group_Id,Detect_Price") for i in range(1, 10)]
    pending = spark.createDataFrame(lines, PENDING_FILES_SCHEMA)
    pending.repartition(3).write.parquet(f"{tmp_path}/pending_files.parquet")
    same_rows(jobs.stream_csv_ingest_job(spark, str(tmp_path)), csv_lines.csv_glob_union(pending))


def test_trades_of_an_event_table_of_several_files_are_streamed_whole(spark, tmp_path):
    stages = [("3rd_VALLEY", "2024-01-05", 10.0), ("4th_EXIT", "2024-01-09", 11.0)]
    values = [dict(event_id=2 * k + i, Ticker=f"K{k}", Filter_Group_Id=1, Stage=s, Detect_Date=d, Detect_Price=p)
              for k in range(5) for i, (s, d, p) in enumerate(stages)]
    events = spark.createDataFrame([tuple(v.get(f.name) for f in EVENTS.fields) for v in values], EVENTS)
    events.repartition(3).write.parquet(f"{tmp_path}/stage_signals.parquet")
    streamed = jobs.stream_trade_build_job(spark, str(tmp_path))
    assert streamed.count() == 5
    same_rows(streamed, trade_build.fixed_schema_trades(events))


def test_a_score_log_of_several_files_is_evaluated_whole(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    values = [dict(score_id=i, model_name="m", trade_id=i, split="test", score=i / 10, scored_ts=at) for i in range(9)]
    scores = spark.createDataFrame([tuple(v.get(f.name) for f in SIGNAL_SCORES_SCHEMA.fields) for v in values], SIGNAL_SCORES_SCHEMA)
    scores.repartition(3).write.parquet(f"{tmp_path}/signal_scores.parquet")
    trades = spark.createDataFrame([(i, int(i > 5)) for i in range(9)], "trade_id long, Target_Profit int")
    trades.write.parquet(f"{tmp_path}/trade_history.parquet")
    metrics = jobs.stream_score_evaluation_job(spark, str(tmp_path)).collect()
    assert [(m.n_test, m.positives, m.accuracy, m.roc_auc) for m in metrics] == [(9, 3, 1.0, 1.0)]
