"""Bins, pairs, correlations, copies, splits and segments against pandas or results worked out by hand."""

import math

import numpy as np
import pandas as pd
import pytest

from tradelens.operators import evaluation, profiling
from tradelens.plans.screening import export_univariate, read_univariate

FEATURES = ["RSI", "BB_Days", "BB_Width", "Volume_Ratio"]


@pytest.fixture(scope="module")
def trades(spark):
    """Made-up trades with ties, gaps, a constant column and unlabelled rows, over many partitions."""
    rng = np.random.default_rng(3)
    n = 900
    table = pd.DataFrame({"trade_id": np.arange(n), "RSI": rng.normal(1e6, 1, n), "BB_Days": rng.integers(0, 6, n) * 1.0})
    table["BB_Width"] = np.where(rng.random(n) < 0.3, np.nan, table.RSI * 2 + rng.normal(0, 1, n))
    table["Volume_Ratio"] = 0.1
    table["Profit_Pct"] = rng.normal(3, 9, n)
    table["Target_Profit"] = np.where(rng.random(n) < 0.1, np.nan, table.Profit_Pct >= 5)
    rows = [[None if v != v else v for v in row] for row in table.astype(object).values.tolist()]
    rows = [[int(r[0]), *map(float, r[1:4][:2]), r[3], *r[4:6], None if r[6] is None else int(r[6])] for r in rows]
    schema = "trade_id long, RSI double, BB_Days double, BB_Width double, Volume_Ratio double, Profit_Pct double, Target_Profit int"
    return spark.createDataFrame(rows, schema).repartition(7), table.astype(float)


def codes(table, feature, q):
    return pd.qcut(table[feature], q, labels=False, duplicates="drop")


def test_correlations_match_pandas(trades):
    df, table = trades
    columns = [*FEATURES, "Target_Profit"]
    found = profiling.feature_associations(df, FEATURES).collect()
    assert [(r.column_a, r.column_b) for r in found] == [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    for r in found:
        both = table[[r.column_a, r.column_b]].dropna()
        assert r.n == len(both)
        if "Volume_Ratio" in (r.column_a, r.column_b):
            assert r.pearson is None
        else:
            assert r.pearson == pytest.approx(both.corr().iloc[0, 1], abs=1e-9)


def test_correlation_is_null_where_the_shared_rows_are_constant(spark):
    rows = [(0.1, 1.0, 1), (0.1, 2.0, 0), (0.1, 4.0, 1), (7.3, None, 0), (None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    found = {(r.column_a, r.column_b): (r.n, r.pearson) for r in profiling.feature_associations(df, ["a", "b"], "y").collect()}
    assert found["a", "b"] == (3, None)
    assert found["a", "y"][0] == 4 and found["a", "y"][1] is not None
    empty = profiling.feature_associations(df.filter("false"), ["a", "b"], "y").collect()
    assert [(r.n, r.pearson) for r in empty] == [(0, None)] * 3


@pytest.fixture(scope="module")
def scored(spark):
    """Ten made-up test scores of one model, best first by trade id except for a tie, and two training scores."""
    rows = [("m", i, "test", s, y, int(s > 0.5)) for i, s, y in zip(range(10), [0.9, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1], [1, 0, 1, 1, 0, 1, 0, 0, 0, 0])]
    rows += [("m", 20, "train", 0.9, 1, 1), ("m", 21, "train", 0.1, 1, 0)]
    return spark.createDataFrame(rows, "model_name string, trade_id long, split string, score double, label int, pred int")


def test_confusion_accuracy_and_report(scored):
    cells = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    gap = evaluation.accuracy_gap(scored).first()
    assert (gap.train_accuracy, gap.test_accuracy, gap.gap) == pytest.approx((0.5, 0.7, -0.2))
    report = {r.row_label: r for r in evaluation.classification_report(scored).collect()}
    assert (report["1"].precision, report["1"].recall, report["1"].support) == pytest.approx((3 / 5, 3 / 4, 4))
    assert (report["accuracy"].f1, report["macro avg"].recall) == pytest.approx((0.7, (4 / 6 + 3 / 4) / 2))


def test_calibration_groups_equal_scores(scored):
    found = [(r.Predicted_Prob, r.Actual_Win_Rate, r.Sample_Count) for r in evaluation.calibration(scored, None).collect()]
    assert found[0] == (0.9, 0.5, 2) and len(found) == 9


def test_approximate_auc_holds_for_crowded_scores(spark):
    rng = np.random.default_rng(5)
    rows = []
    for model, scale in (("wide", 1.0), ("crowded", 1e-9)):
        labels = rng.integers(0, 2, 6000)
        scores = 0.5 + scale * (rng.random(6000) + 0.3 * labels) / 3
        rows += [(model, i, "test", float(s), int(y)) for i, (s, y) in enumerate(zip(scores, labels))]
    rows += [("tied", i, "test", 0.25 if i % 3 else 0.75, i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "model_name string, trade_id long, split string, score double, label int")
    exact = {r.model_name: r.roc_auc for r in evaluation.roc_auc(df).collect()}
    found = {r.model_name: r.approx_roc_auc for r in evaluation.approx_roc_auc(df).collect()}
    assert found == pytest.approx(exact, abs=0.002)
    assert found["tied"] == pytest.approx(exact["tied"], abs=1e-12)


def test_the_quality_report_counts_infinite_features_as_missing(spark):
    rows = [(1, float("inf"), 1), (2, 0.5, 0), (3, None, 1)]
    report = profiling.data_quality_report(spark.createDataFrame(rows, "trade_id long, BB_Width double, Target_Profit int"))
    found = {r.metric: r.value for r in report.collect()}
    assert (found["missing:BB_Width"], found["bb_width_missing_rows"], found["bb_width_present_rows"]) == (2, 2, 1)
