"""Compare scoring models with each other, and turn their scores into win probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.evaluation import MODEL, roc_auc, test_rows


def compare_models(scored: DataFrame) -> DataFrame:
    """Every two models on the test trades that both have scored.

    Returns model_a, model_b (in name order), n_shared, how often only one of
    them is right, and both areas under the ROC curve over the shared trades.
    """
    right = (F.col("pred") == F.col("label")).alias("right")
    rows = test_rows(scored).select("trade_id", "label", F.struct(F.col(MODEL).alias("name"), "score", right).alias("m"))
    a = rows.select("trade_id", "label", F.col("m").alias("a"))
    b = rows.select("trade_id", F.col("m").alias("b"))
    shared = a.join(b, "trade_id").filter(F.col("a.name") < F.col("b.name"))
    pair = [F.col("a.name").alias("model_a"), F.col("b.name").alias("model_b")]

    counts = shared.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.count_if(F.col("a.right") & ~F.col("b.right")).alias("only_a_right"),
        F.count_if(F.col("b.right") & ~F.col("a.right")).alias("only_b_right"),
    )
    # Each side of each pair is evaluated like a model of its own.
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s)["score"].alias("score")) for s in ("a", "b")])
    each = shared.select(*pair, "label", F.inline(sides)).select(
        F.struct("model_a", "model_b", "side").alias(MODEL), F.lit("test").alias("split"), "label", "score"
    )
    auc = roc_auc(each).select(f"{MODEL}.*", "roc_auc").groupBy("model_a", "model_b").agg(
        *[F.max(F.when(F.col("side") == s, F.col("roc_auc"))).alias(f"auc_{s}") for s in ("a", "b")]
    )
    return counts.join(auc, ["model_a", "model_b"])


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """Test trades with ``calibrated``, the win probability that their model's training trades give the score.

    A model's curve is the non-decreasing least-squares fit of the label
    (isotonic regression), straight between neighbouring training scores and
    flat beyond them. A model without training trades has no curve: NULL.
    The curves are fitted one model after the other, each on the executors.
    """
    names = scored.groupBy(MODEL).agg(F.count_if(F.col("split") == "train").alias("n")).collect()
    columns = [MODEL, "trade_id", "label", "score"]
    parts = []
    for name, n_train in names:
        rows = scored.filter(F.col(MODEL) == name)
        test = test_rows(rows).select(*columns)
        if n_train:
            curve = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="calibrated")
            parts.append(curve.fit(rows.filter(F.col("split") == "train").select("score", "label")).transform(test))
        else:
            parts.append(test.withColumn("calibrated", F.lit(None).cast("double")))
    if not parts:
        return scored.select(*columns, F.lit(None).cast("double").alias("calibrated"))
    return reduce(DataFrame.unionByName, parts)
