"""Evaluate logged model scores against trade labels.

The score log may hold re-deliveries and re-scores; per model and trade only
the latest score counts (latest ``scored_ts``, then largest ``score_id``).
Metrics are grouped aggregates per model. Curve metrics (ROC AUC, average
precision) group test rows by distinct score and take running totals in
descending score order with ``functions.ranking.running_totals``, so a
model with billions of scores never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.columns import TARGET
from tradelens.functions.ranking import running_totals

MODEL = "model_name"


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per model and trade, the latest non-null score: model_name, trade_id, split, score."""
    picked = (
        scores.filter(F.col("score").isNotNull())
        .groupBy(MODEL, "trade_id")
        .agg(
            F.max_by(
                F.struct("score", "split"), F.struct("scored_ts", "score_id")
            ).alias("_s")
        )
    )
    return picked.select(MODEL, "trade_id", F.col("_s.split").alias("split"), F.col("_s.score").alias("score"))


def predicted_class(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is above the threshold; a tie at the threshold predicts 0."""
    return (score > F.lit(threshold)).cast("int")


def predict_class(scores: DataFrame) -> DataFrame:
    """The latest score per model and trade and its predicted class."""
    return latest_scores(scores).select(MODEL, "trade_id", "score", predicted_class(F.col("score")).alias("pred"))


def scored_trades(scores: DataFrame, trades: DataFrame, target: str = TARGET) -> DataFrame:
    """Latest scores joined to their trades' labels; rows without a trade or label are dropped."""
    return label_scores(latest_scores(scores), trades, target)


def label_scores(latest: DataFrame, trades: DataFrame, target: str = TARGET) -> DataFrame:
    """Latest scores (from ``latest_scores``) joined to their trades' labels, with the predicted class."""
    labels = trades.filter(F.col(target).isNotNull()).select("trade_id", F.col(target).cast("int").alias("label"))
    return latest.join(labels, "trade_id", "inner").withColumn("pred", predicted_class(F.col("score")))


def test_rows(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("split") == "test")


def accuracy_gap(scored: DataFrame) -> DataFrame:
    """Train and test accuracy per model, and train minus test."""
    hit = (F.col("pred") == F.col("label")).cast("double")
    acc = scored.groupBy(MODEL).agg(
        F.avg(F.when(F.col("split") == "train", hit)).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("test_accuracy"),
    )
    return acc.withColumn("gap", F.col("train_accuracy") - F.col("test_accuracy"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Actual by predicted counts on the test split, per model, zero cells included."""
    test = test_rows(scored)
    counts = test.groupBy(MODEL, F.col("label").alias("actual"), F.col("pred").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)])
    grid = test.select(MODEL).distinct().select(MODEL, F.inline(cells))
    return grid.join(counts, [MODEL, "actual", "predicted"], "left").select(
        MODEL,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means, per model."""
    cm = confusion_matrix(scored)
    wide = cm.groupBy(MODEL).agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"n{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    per_class = []
    for c in (0, 1):
        tp = F.col(f"n{c}{c}")
        predicted = F.col(f"n0{c}") + F.col(f"n1{c}")
        support = F.col(f"n{c}0") + F.col(f"n{c}1")
        precision = _ratio(tp, predicted)
        recall = _ratio(tp, support)
        f1 = _ratio(2 * precision * recall, precision + recall)
        per_class.append((precision, recall, f1, support))
    rows = []
    for c, (p, r, f, s) in enumerate(per_class):
        rows.append(F.struct(F.lit(str(c)).alias("row_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support")))
    accuracy = _ratio(F.col("n00") + F.col("n11"), total)
    rows.append(
        F.struct(
            F.lit("accuracy").alias("row_label"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            accuracy.alias("f1"),
            total.cast("long").alias("support"),
        )
    )
    macro = [(per_class[0][k] + per_class[1][k]) / 2 for k in range(3)]
    weighted = [
        _ratio(per_class[0][k] * per_class[0][3] + per_class[1][k] * per_class[1][3], total) for k in range(3)
    ]
    for label, vals in (("macro avg", macro), ("weighted avg", weighted)):
        rows.append(
            F.struct(
                F.lit(label).alias("row_label"),
                vals[0].alias("precision"),
                vals[1].alias("recall"),
                vals[2].alias("f1"),
                total.cast("long").alias("support"),
            )
        )
    return wide.select(MODEL, F.inline(F.array(*rows)))


def score_curve(scored: DataFrame) -> DataFrame:
    """Per model and distinct test score (descending): p, n, running TP and FP, totals pos_total and neg_total.

    Column names are case-insensitive in Spark, so the totals are not called P and N.
    """
    per_score = test_rows(scored).groupBy(MODEL, "score").agg(
        F.sum("label").cast("long").alias("p"),
        F.sum(1 - F.col("label")).cast("long").alias("n"),
    )
    totals = per_score.groupBy(MODEL).agg(F.sum("p").alias("pos_total"), F.sum("n").alias("neg_total"))
    ordered = per_score.withColumn("_neg", -F.col("score"))
    running = running_totals(
        ordered, ["_neg"], [MODEL], sums={"TP": F.col("p"), "FP": F.col("n")}
    ).drop("_neg")
    return running.join(F.broadcast(totals), MODEL)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Area under the ROC curve per model; tied scores get half credit; NULL without both classes."""
    curve = score_curve(scored)
    term = F.col("n") * (F.col("TP") - F.col("p") / 2.0)
    return curve.groupBy(MODEL).agg(
        F.first("pos_total").alias("_pos"), F.first("neg_total").alias("_neg"), F.sum(term).alias("_s")
    ).select(
        MODEL,
        F.when(
            (F.col("_pos") > 0) & (F.col("_neg") > 0),
            F.col("_s") / (F.col("_pos").cast("double") * F.col("_neg")),
        ).alias("roc_auc"),
    )


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision per model (not the trapezoidal area); NULL without positives."""
    curve = score_curve(scored)
    term = F.col("p") * F.col("TP") / (F.col("TP") + F.col("FP"))
    return curve.groupBy(MODEL).agg(F.first("pos_total").alias("_pos"), F.sum(term).alias("_s")).select(
        MODEL, F.when(F.col("_pos") > 0, F.col("_s") / F.col("_pos")).alias("average_precision")
    )


def approx_roc_auc(scored: DataFrame, buckets: int = 1000, accuracy: int = 10_000) -> DataFrame:
    """ROC AUC from about ``buckets`` ranges of scores per model, with half credit within a range.

    Sketched percentiles cut each model's scores into ranges that hold nearly
    equal numbers of rows, however close the scores lie. A cut score has a range
    of its own, so heavy ties stay exact. The result is off by at most the share
    of rows in the largest other range, ``1 / buckets + 2 / accuracy``.
    """
    test = test_rows(scored)
    cuts = test.groupBy(MODEL).agg(F.percentile_approx("score", [i / buckets for i in range(buckets + 1)], accuracy).alias("_cuts"))
    halves = F.array(*[F.lit(1 << i) for i in reversed(range((buckets + 1).bit_length()))])

    # Binary search: how many cuts are below the score.
    below = F.aggregate(
        halves, F.lit(0), lambda at, step: at + F.when(F.get("_cuts", at + step - 1) < F.col("score"), step).otherwise(0)
    )
    placed = test.join(F.broadcast(cuts), MODEL).select(MODEL, "label", "score", "_cuts", below.alias("_below"))
    bucket = 2 * F.col("_below") + F.when(F.get("_cuts", F.col("_below")) == F.col("score"), 1).otherwise(0)
    per_bucket = placed.groupBy(MODEL, bucket.alias("_b")).agg(
        F.sum("label").cast("long").alias("p"), F.sum(1 - F.col("label")).cast("long").alias("n")
    )
    w = Window.partitionBy(MODEL).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_bucket.withColumn("TP", F.sum("p").over(w))
    agg = running.groupBy(MODEL).agg(
        F.sum("p").alias("_pos"), F.sum("n").alias("_neg"), F.sum(F.col("n") * (F.col("TP") - F.col("p") / 2.0)).alias("_s")
    )
    return agg.filter((F.col("_pos") > 0) & (F.col("_neg") > 0)).select(
        MODEL, (F.col("_s") / (F.col("_pos").cast("double") * F.col("_neg"))).alias("approx_roc_auc")
    )


def calibration(scored: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Actual win rate and count per predicted probability, per model, highest first.

    With ``decimals`` the probability is rounded half-to-even
    (``rint(score * 10^d) / 10^d``); with None the exact score is used.
    """
    test = test_rows(scored)
    if decimals is None:
        prob = F.col("score")
    else:
        scale = float(10**decimals)
        prob = F.rint(F.col("score") * scale) / scale
    return (
        test.groupBy(MODEL, prob.alias("Predicted_Prob"))
        .agg(F.avg("label").alias("Actual_Win_Rate"), F.count(F.lit(1)).cast("long").alias("Sample_Count"))
        .orderBy(MODEL, F.desc("Predicted_Prob"))
    )


def score_log_metrics(scored: DataFrame) -> DataFrame:
    """Per model with test rows: size, positives, accuracy, confusion counts, ROC AUC, average precision."""
    test = test_rows(scored)
    base = test.groupBy(MODEL).agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.sum("label").cast("long").alias("positives"),
        F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
        F.count_if((F.col("label") == 0) & (F.col("pred") == 0)).cast("long").alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("pred") == 1)).cast("long").alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("pred") == 0)).cast("long").alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("pred") == 1)).cast("long").alias("tp"),
    )
    return base.join(roc_auc(scored), MODEL, "left").join(average_precision(scored), MODEL, "left")
