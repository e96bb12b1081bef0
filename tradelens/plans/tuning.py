"""The depth and leaf size with which a tree predicts unseen trades best, by cross-validation.

A tree grows level by level, and its limit of depth only decides where it
stops. So one deep tree per leaf size and fold gives the scores of every
smaller depth too: they are the values of the nodes on a row's way down.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.columns import FEATURES
from tradelens.operators.models import TreeParams, fit_tree
from tradelens.operators.sampling import with_weights
from tradelens.operators.tree_paths import depth_scores, tree_paths
from tradelens.plans.modelling import prepare
from tradelens.session import fresh_work_path


def grouped_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``auc`` per group, from the rows ``n`` and wins ``wins`` of each distinct ``score``; NULL for one class.

    A win counts for every loss with a lower score, and half for one with the
    same. A group has one row per leaf of its tree at most.
    """
    lower = Window.partitionBy(*groups).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    losses = F.col("n") - F.col("wins")
    ranked = scored.withColumn("beaten", F.coalesce(F.sum(losses).over(lower), F.lit(0)) + losses / 2)
    pairs = F.sum("wins") * F.sum(losses)
    return ranked.groupBy(*groups).agg(F.when(pairs > 0, F.sum(F.col("wins") * F.col("beaten")) / pairs).alias("auc"))


def tune_tree(
    trades: DataFrame,
    depths: int = 8,
    leaf_sizes: Sequence[int] = (10, 50, 250),
    folds: int = 5,
    seed: int = 42,
    at_once: int = 4,
) -> DataFrame:
    """One row per depth and leaf size: the mean AUC on the folds fitted on and on those left out.

    Only the training rows of the usual split take part. Trades of the same
    ticker and date share a fold. ``chosen`` marks the best setting on unseen
    rows (ties: the smaller depth, then the larger leaves). ``at_once`` fits
    run side by side, each on the executors.
    """
    spark = trades.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(seed), "Ticker", "Detect_Date"), F.lit(folds)).cast("int").alias("fold")
    training = prepare(trades).rows.filter("split = 'train'").drop("weight")
    path = fresh_work_path(spark, "tuning")
    training.join(trades.select("trade_id", fold), "trade_id").write.parquet(path)
    rows = spark.read.parquet(path)

    settings = [(leaf, left_out) for leaf in leaf_sizes for left_out in range(folds)]

    def fit(setting: tuple[int, int]) -> PipelineModel:
        leaf, left_out = setting
        return fit_tree(with_weights(rows.filter(F.col("fold") != left_out)), FEATURES, TreeParams(max_depth=depths, min_rows_per_leaf=leaf, seed=seed))

    with ThreadPool(at_once) as pool:
        models = pool.map(inheritable_thread_target(spark)(fit), settings)

    scores = depth_scores(tree_paths(models, spark), list(FEATURES), depths)
    each = rows.select("fold", "label", F.posexplode(scores).alias("place", "score"))
    run = F.floor(F.col("place") / depths).cast("int")
    unseen = F.col("fold") == run % folds  # settings list the folds of a leaf size in turn
    counts = each.groupBy("place", unseen.alias("unseen"), "score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("wins"))
    leaf = F.get(F.array(*[F.lit(s) for s in leaf_sizes]), F.floor(F.col("place") / (depths * folds)).cast("int"))
    means = (
        grouped_auc(counts, ["place", "unseen"])
        .groupBy((F.col("place") % depths + 1).alias("max_depth"), leaf.alias("min_leaf"))
        .agg(F.avg(F.when(~F.col("unseen"), F.col("auc"))).alias("fitted_auc"), F.avg(F.when(F.col("unseen"), F.col("auc"))).alias("unseen_auc"))
    )
    best = Window.orderBy(F.desc_nulls_last("unseen_auc"), "max_depth", F.desc("min_leaf"))
    return means.withColumn("chosen", F.row_number().over(best) == 1)
