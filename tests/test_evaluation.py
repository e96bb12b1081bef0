"""Curve metrics checked against pairwise and step-wise definitions on small made-up scores."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tradelens.operators import evaluation


def pairwise_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return credit / (len(pos) * len(neg))


def stepwise_ap(rows):
    ordered = sorted({s for s, _ in rows}, reverse=True)
    total_pos = sum(y for _, y in rows)
    if total_pos == 0:
        return None
    tp = fp = 0
    ap = 0.0
    for s in ordered:
        p = sum(1 for x, y in rows if x == s and y == 1)
        n = sum(1 for x, y in rows if x == s and y == 0)
        tp += p
        fp += n
        ap += p / total_pos * tp / (tp + fp)
    return ap


def scored_frame(spark, per_model):
    data = []
    tid = 0
    for model, rows in per_model.items():
        for score, label in rows:
            tid += 1
            data.append((model, tid, "test", float(score), label, int(score > 0.5)))
        data.append((model, tid + 100000, "train", 0.9, 0, 1))
    return spark.createDataFrame(data, "model_name string, trade_id long, split string, score double, label int, pred int")


def test_auc_and_average_precision_match_definitions(spark):
    rng = random.Random(7)
    per_model = {
        # Heavy ties: scores on a coarse grid.
        "tied": [(rng.choice([0.1, 0.3, 0.5, 0.7]), rng.randint(0, 1)) for _ in range(300)],
        "fine": [(rng.random(), rng.randint(0, 1)) for _ in range(300)],
        "one_class": [(rng.random(), 1) for _ in range(20)],
    }
    scored = scored_frame(spark, per_model)
    auc = {r["model_name"]: r["roc_auc"] for r in evaluation.roc_auc(scored).collect()}
    ap = {r["model_name"]: r["average_precision"] for r in evaluation.average_precision(scored).collect()}
    for model, rows in per_model.items():
        want_auc = pairwise_auc(rows)
        if want_auc is None:
            assert auc[model] is None
        else:
            assert auc[model] == pytest.approx(want_auc, abs=1e-12)
        assert ap[model] == pytest.approx(stepwise_ap(rows), abs=1e-12)


def test_latest_score_wins_and_copies_count_once(spark):
    # Made-up score log: a re-score at a later time, and a re-delivered copy.
    log = spark.createDataFrame(
        [
            (1, "m", 10, "2024-01-01 00:00:00", "test", 0.2),
            (2, "m", 10, "2024-02-01 00:00:00", "test", 0.8),
            (3, "m", 11, "2024-01-01 00:00:00", "test", 0.6),
            (4, "m", 11, "2024-01-01 00:00:00", "test", 0.6),
        ],
        "score_id long, model_name string, trade_id long, scored_ts string, split string, score double",
    ).withColumn("scored_ts", F.col("scored_ts").cast("timestamp"))
    latest = {r["trade_id"]: r["score"] for r in evaluation.latest_scores(log).collect()}
    assert latest == {10: 0.8, 11: 0.6}
