"""Runnable jobs: each reads the study's tables from a folder and returns its result.

Every job is a function of ``(spark, data_dir)``, where ``data_dir`` holds
``stage_signals``, ``trade_history``, ``signal_scores`` and
``pending_files`` as Parquet. Jobs that write tables put them under the
session's shared folder (``spark.checkpoint.dir``), see ``session.work_path``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.columns import FEATURES, TRADE_HISTORY_SCHEMA, TRADE_TABLE_COLUMNS
from tradelens.operators import (
    backtest,
    binning,
    cleaning,
    column_values,
    episodes,
    evaluation,
    model_comparison,
    profiling,
    segments,
    training_data,
    validation,
)
from tradelens.operators.models import decision_tree_leaves, impurity_importance, tree_rules
from tradelens.operators.permutation import permutation_importance
from tradelens.operators.sampling import balanced_weights, model_rows, stratified_split
from tradelens.plans import forward, incremental_trades, ingest, modelling, overview, portfolio, screening, table_changes, trade_build, tuning
from tradelens.sources import csv_lines
from tradelens.session import fresh_work_path, work_path
from tradelens.streaming import csv_stream, score_stream, trade_stream
from tradelens.sources.tables import (
    read_pending_files,
    read_signal_scores,
    read_stage_signals,
    read_trade_history,
    read_trade_history_as_written,
    table_files,
)

log = logging.getLogger(__name__)

#: The build that current trades are compared with.
EARLIER_BUILD = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_path(spark, "jobs", _key(data_dir), name)


# ---- Trade-table build ----------------------------------------------------


def build_trade_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse stage events into the labelled trade table and write it."""
    events = read_stage_signals(spark, data_dir)
    return trade_build.build_trade_table(spark, events, _out(spark, data_dir, "trade_table"))


def stream_trade_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade table from the stage events read as a stream, in a fresh folder."""
    out = fresh_work_path(spark, "jobs", _key(data_dir), "trade_stream")
    return trade_stream.stream_trade_build(spark, *table_files(spark, data_dir, "stage_signals"), out)


def incremental_trade_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade table after merging the stage events by the days on which they arrived, in a fresh store."""
    store = incremental_trades.TradeStore(spark, fresh_work_path(spark, "jobs", _key(data_dir), "trade_store"))
    return incremental_trades.catch_up(store, read_stage_signals(spark, data_dir))


def stage_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events of the four named stages."""
    return episodes.stage_filter(read_stage_signals(spark, data_dir)).select("event_id", "Stage")


def group_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes with their first-seen event and size."""
    return episodes.group_episodes(read_stage_signals(spark, data_dir))


def first_row_per_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's first event of each named stage."""
    return episodes.first_row_per_stage(read_stage_signals(spark, data_dir))


def complete_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes with a valley and an exit."""
    return episodes.complete_episodes(read_stage_signals(spark, data_dir))


def stage_coalesce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete episode's valley row filled from its other stages."""
    filled = episodes.stage_coalesce(read_stage_signals(spark, data_dir))
    keep = ["Ticker", "Filter_Group_Id", "row_order", "Detect_Date", "Detect_Price", "Last_Price", "Filter_Relative_Pos", *FEATURES]
    return filled.select(*keep)


def trade_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy price, sell price and return of each complete episode."""
    return episodes.trade_returns(read_stage_signals(spark, data_dir))


def win_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and win label of each complete episode."""
    return episodes.win_labels(read_stage_signals(spark, data_dir))


def dedup_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first trade per ticker and date."""
    return cleaning.first_trade_per_key(read_trade_history(spark, data_dir))


def drop_empty_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the stage-event columns with no value at all."""
    names = episodes.empty_columns(read_stage_signals(spark, data_dir))
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def drop_listed_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events without the bookkeeping and exit columns."""
    return episodes.drop_listed(read_stage_signals(spark, data_dir))


def stage_to_quintile_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades built from stage events, then win rate per Volume_Ratio quintile."""
    trades = episodes.build_trades(read_stage_signals(spark, data_dir))
    if "Volume_Ratio" not in trades.columns:
        return spark.createDataFrame([], screening.UNIVARIATE_SCHEMA)
    slim = trades.select("Volume_Ratio", "Target_Profit", "Profit_Pct")
    slim = trade_build.write_trade_table(slim, _out(spark, data_dir, "labelled_volume_ratios"))
    return binning.univariate_summary(slim, "Volume_Ratio", 5)


def dataset_csv_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trade table as CSV (header, no index) and read it back with its types."""
    trades = trade_build.fixed_schema_trades(read_stage_signals(spark, data_dir))
    path = _out(spark, data_dir, "trade_table_csv")
    trade_build.write_trade_csv(trades, path)
    return trade_build.read_trade_csv(spark, path, trades.schema)


# ---- Raw CSV exports ------------------------------------------------------


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every good line of every raw CSV file, placed by header name."""
    return csv_lines.csv_scan(read_pending_files(spark, data_dir))


def csv_glob_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw CSV files stacked in path order, numbered with row_order."""
    return csv_lines.csv_glob_union(read_pending_files(spark, data_dir))


def ingest_pending_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV files into typed stage events, quarantine bad lines, write both."""
    return ingest.ingest_pending_csv(read_pending_files(spark, data_dir), _out(spark, data_dir, "csv_ingest"))


def stream_csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines read as a stream into typed stage events, in a fresh folder."""
    out = fresh_work_path(spark, "jobs", _key(data_dir), "csv_stream")
    return csv_stream.stream_csv_ingest(spark, *table_files(spark, data_dir, "pending_files"), out)


# ---- Preparing the trade table --------------------------------------------


def null_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's side of the BB_Width missingness split."""
    return cleaning.null_split(read_trade_history(spark, data_dir))


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade id, the 18 model features and the label."""
    return cleaning.select_features(read_trade_history(spark, data_dir))


def numeric_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns screened one by one."""
    return cleaning.numeric_features(read_trade_history(spark, data_dir))


def fill_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features with missing values as zero."""
    return cleaning.fill_zero(read_trade_history(spark, data_dir))


def drop_null_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that carry a label."""
    return cleaning.drop_null_target(read_trade_history(spark, data_dir)).select("trade_id", "Target_Profit")


# ---- Data quality and profiles --------------------------------------------


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(read_trade_history(spark, data_dir))


def missing_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_counts(read_trade_history(spark, data_dir))


def duplicate_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_count(read_trade_history_as_written(spark, data_dir))


def missingness_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missingness_win_rate(read_trade_history(spark, data_dir))


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_distribution(read_trade_history(spark, data_dir), read_signal_scores(spark, data_dir))


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_trade_history(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(read_trade_history(spark, data_dir))


def column_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_histogram(read_trade_history(spark, data_dir))


def feature_associations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_associations(read_trade_history(spark, data_dir))


def frequent_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of every column of the trade table."""
    return column_values.frequent_values(read_trade_history(spark, data_dir))


def text_associations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each text column of the trade table goes with the others."""
    return column_values.text_associations(read_trade_history(spark, data_dir))


def approx_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_column_profile(read_trade_history(spark, data_dir))


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trade-table checks as (metric, value) rows, stored with a five-row preview."""
    trades = read_trade_history(spark, data_dir)
    report = profiling.data_quality_report(trades)
    out = _out(spark, data_dir, "data_quality")
    report.write.mode("overwrite").parquet(f"{out}/report")
    profiling.preview_rows(trades).write.mode("overwrite").parquet(f"{out}/preview")
    return spark.read.parquet(f"{out}/report")


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(read_trade_history(spark, data_dir))


# ---- Quantile bins --------------------------------------------------------


def quantile_bin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.quantile_bin(read_trade_history(spark, data_dir))


def approx_quantile_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.approx_quantile_bins(read_trade_history(spark, data_dir))


def bin_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.bin_win_rate(read_trade_history(spark, data_dir))


def univariate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.univariate_summary(read_trade_history(spark, data_dir), "Volume_Ratio")


def univariate_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = read_trade_history(spark, data_dir)
    return binning.univariate_all(trades, screening.screening_features(trades))


def univariate_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feature's bin summary to its own CSV file and read them all back."""
    trades = read_trade_history(spark, data_dir)
    features = screening.screening_features(trades)
    out = _out(spark, data_dir, "univariate")
    paths = screening.export_univariate(binning.univariate_all(trades, features), out, features)
    log.info("wrote %d feature files under %s", len(paths), out)
    return screening.read_univariate(spark, out)


def feature_screening_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.feature_screening_report(read_trade_history(spark, data_dir), _out(spark, data_dir, "screening"))


def pair_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.pair_count(read_trade_history(spark, data_dir))


def pair_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.pair_win_rate(read_trade_history(spark, data_dir))


def all_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binning.all_pairs(read_trade_history(spark, data_dir))


def pair_screening_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.pair_screening_report(read_trade_history(spark, data_dir), _out(spark, data_dir, "pairs"))


# ---- Models ---------------------------------------------------------------


def _prepared(spark: SparkSession, data_dir: str) -> modelling.Prepared:
    return modelling.prepare(read_trade_history(spark, data_dir))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(read_trade_history(spark, data_dir))
    return stratified_split(rows).select("trade_id", F.col("label").alias("Target_Profit"), "split")


def balanced_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_weights(_prepared(spark, data_dir).rows)


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    model = modelling.tree_model(prepared)
    return decision_tree_leaves(model, prepared.rows, prepared.features)


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    return modelling.forest_summary(spark, modelling.forest_model(prepared))


def predict_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    model = modelling.forest_model(prepared)
    return modelling.scored_test_rows(model, prepared).select("trade_id", "label", "score")


def impurity_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    return impurity_importance(modelling.forest_model(prepared), spark, prepared.features)


def permutation_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    model = modelling.forest_model(prepared)
    return permutation_importance(model, prepared.rows, prepared.features)


def tree_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    model = modelling.tree_model(prepared)
    return tree_rules(model, prepared.rows, prepared.features)


def tree_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end report of the weighted depth-3 tree."""
    return overview.model_overview(read_trade_history(spark, data_dir), "tree")


def forest_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end report of the 300-tree forest."""
    return overview.model_overview(read_trade_history(spark, data_dir), "forest")


# ---- Score-log evaluation -------------------------------------------------


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scored_trades(read_signal_scores(spark, data_dir), read_trade_history(spark, data_dir))


def predict_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.predict_class(read_signal_scores(spark, data_dir))


def accuracy_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy_gap(_scored(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_scored(spark, data_dir))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_scored(spark, data_dir))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_scored(spark, data_dir))


def average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.average_precision(_scored(spark, data_dir))


def approx_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(_scored(spark, data_dir))


def calibration_rounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration(_scored(spark, data_dir), decimals=2)


def calibration_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration(_scored(spark, data_dir), decimals=None)


def score_log_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's test metrics in one table, stored replacing earlier results."""
    metrics = evaluation.score_log_metrics(_scored(spark, data_dir))
    out = _out(spark, data_dir, "score_metrics")
    metrics.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stream_score_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model test metrics from the score log read as a stream, in a fresh folder."""
    out = fresh_work_path(spark, "jobs", _key(data_dir), "score_stream")
    trades = read_trade_history(spark, data_dir)
    return score_stream.stream_score_evaluation(spark, *table_files(spark, data_dir, "signal_scores"), trades, out)


def top_scored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_scored(_scored(spark, data_dir))


def top_fraction_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_fraction_win_rate(_scored(spark, data_dir))


def top_segment_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_segment_rows(_scored(spark, data_dir), read_trade_history(spark, data_dir))


def top_segment_contrast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_segment_contrast(_scored(spark, data_dir), read_trade_history(spark, data_dir))


def top_segment_describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.top_segment_describe(_scored(spark, data_dir), read_trade_history(spark, data_dir))


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two models on the test trades that both have scored."""
    return model_comparison.compare_models(_scored(spark, data_dir))


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's test scores as win probabilities learnt from its training trades."""
    return model_comparison.calibrate_scores(_scored(spark, data_dir))


# ---- From signals to decisions --------------------------------------------


def backtest_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades of a trader with one open position per ticker at a time."""
    return backtest.backtest_trades(read_stage_signals(spark, data_dir))


def feature_fill_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stage supplied each trade's feature values."""
    return training_data.feature_fill_sources(read_stage_signals(spark, data_dir))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of newly built trades have moved from the stored ones."""
    new = episodes.build_trades(read_stage_signals(spark, data_dir), drop_empty=False)
    return training_data.feature_drift(read_trade_history(spark, data_dir), new)


def extend_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades plus newly built ones, one per ticker and date, written as the new training set."""
    stored = read_trade_history(spark, data_dir)
    new = episodes.build_trades(read_stage_signals(spark, data_dir), drop_empty=False)
    columns = [c for c in TRADE_TABLE_COLUMNS if c in TRADE_HISTORY_SCHEMA.names]
    out = _out(spark, data_dir, "training_set")
    training_data.extend_training_set(stored, new, columns).write.mode("overwrite").parquet(out)
    extended = spark.read.parquet(out)
    log.info("training set: %s", training_data.extension_counts(extended, stored, new).first())
    return extended


def score_open_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probabilities of the signals with a buy but no exit yet, written as a table."""
    out = _out(spark, data_dir, "open_signals")
    scored = forward.score_open_signals(read_trade_history(spark, data_dir), read_stage_signals(spark, data_dir))
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def explain_open_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every feature contributes to the win probability of each open signal."""
    return forward.explain_open_signals(read_trade_history(spark, data_dir), read_stage_signals(spark, data_dir))


def simulate_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which signals a portfolio of ten positions would have bought on the advice of each year's tree."""
    return portfolio.simulate_portfolio(read_stage_signals(spark, data_dir))


def tune_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well trees of each depth and leaf size predict unseen trades."""
    return tuning.tune_tree(read_trade_history(spark, data_dir))


def trade_table_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that appeared, vanished or changed since an earlier build."""
    return table_changes.changes_since(read_stage_signals(spark, data_dir), EARLIER_BUILD)


def walk_forward_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree fitted on past years only and tested on the next, year by year."""
    return forward.walk_forward_evaluation(read_trade_history(spark, data_dir))


# ---- Validation -----------------------------------------------------------


def stage_event_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem rows of the raw stage events, written to a quarantine table."""
    problems = validation.stage_event_problems(read_stage_signals(spark, data_dir))
    out = _out(spark, data_dir, "stage_event_quarantine")
    problems.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def trade_table_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.trade_table_problems(read_trade_history(spark, data_dir))
