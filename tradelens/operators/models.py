"""Weighted decision trees and random forests that predict a win, and their explanations.

MLlib's tree classifiers merge sibling leaves that predict the same class
and lose the leaf probabilities, so the 0/1 label is fitted with regression
trees: for a 0/1 label the variance criterion is half the Gini
impurity, each leaf predicts the weighted win share, and a forest averages
its trees, which is the win probability the reports rank by.

Fitting runs on the executors; only the fitted trees (bounded by depth and
tree count) live on the driver. Single trees are MLlib's. Its forests visit
every row for every tree one at a time, which takes too long for hundreds of
trees on large tables, so forests are grown by ``operators.forest``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.columns import FEATURES
from tradelens.operators.forest import Forest, grow_forest
from tradelens.operators.sampling import stratified_split, with_weights
from tradelens.session import fresh_work_path


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 3
    min_rows_per_leaf: int = 10
    seed: int = 42
    max_bins: int = 256


@dataclass(frozen=True)
class ForestParams:
    n_trees: int = 300
    max_depth: int = 5
    features_per_split: int = 4
    seed: int = 42
    max_bins: int = 256


def prepared_rows(rows: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Model rows with ``split`` and the balanced training ``weight``."""
    return with_weights(stratified_split(rows, "label", "trade_id", test_size, seed))


def _training(rows: DataFrame, partitions: int | None) -> DataFrame:
    """Training rows in a fixed order, in as many partitions as the session shuffles into by default."""
    train = rows.filter(F.col("split") == "train")
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return train.repartition(partitions, "trade_id").sortWithinPartitions("trade_id")


def fit_tree(
    rows: DataFrame, features: Sequence[str] = FEATURES, params: TreeParams = TreeParams(), partitions: int | None = None
) -> PipelineModel:
    """A weighted regression tree on the training rows of prepared model rows."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        predictionCol="score",
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        maxBins=params.max_bins,
        seed=params.seed,
    )
    return Pipeline(stages=[assembler, tree]).fit(_training(rows, partitions))


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    params: ForestParams = ForestParams(),
    partitions: int | None = None,
) -> Forest:
    """A weighted bagged forest of regression trees on the training rows."""
    train = rows.filter(F.col("split") == "train")
    return grow_forest(
        train, features, params.n_trees, params.max_depth, params.features_per_split, params.max_bins, params.seed, partitions
    )


def predict(model: PipelineModel | Forest, rows: DataFrame) -> DataFrame:
    """Rows with their ``score`` (win probability)."""
    if isinstance(model, PipelineModel):
        return model.transform(rows).drop("features")
    paths = model.paths

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(paths.scores(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)))

    return rows.withColumn("score", score(F.array(*[F.col(f).cast("double") for f in model.features])))


def tree_nodes(model: PipelineModel, session: SparkSession) -> list[dict]:
    """The fitted tree's nodes (id, prediction, rawCount, children, split), read from its saved form.

    The tree is saved under the session's shared folder and its node table
    (at most 2^(depth+1) rows) is read back with Spark.
    """
    path = fresh_work_path(session, "tree-models")
    model.stages[-1].save(path)
    rows = session.read.parquet(f"{path}/data").collect()
    return [r.asDict(recursive=True) for r in rows]


def tree_leaves(model: PipelineModel, session: SparkSession, features: Sequence[str] = FEATURES) -> list[dict]:
    """Leaves of the fitted tree: id, depth, training row count, score and path conditions."""
    nodes = {n["id"]: n for n in tree_nodes(model, session)}
    children = {c for n in nodes.values() for c in (n["leftChild"], n["rightChild"]) if c >= 0}
    root = next(i for i in nodes if i not in children)
    leaves = []

    def walk(node_id: int, depth: int, path: list[tuple[str, str, float]]) -> None:
        node = nodes[node_id]
        if node["leftChild"] < 0:
            leaves.append(
                {"leaf_id": node_id, "depth": depth, "n_train": node["rawCount"], "score": node["prediction"], "path": path}
            )
            return
        feature = features[node["split"]["featureIndex"]]
        threshold = float(node["split"]["leftCategoriesOrThreshold"][0])
        walk(node["leftChild"], depth + 1, [*path, (feature, "<=", threshold)])
        walk(node["rightChild"], depth + 1, [*path, (feature, ">", threshold)])

    walk(root, 0, [])
    return sorted(leaves, key=lambda leaf: leaf["leaf_id"])


def rule_text(path: list[tuple[str, str, float]]) -> str:
    return " AND ".join(f"{f} {op} {t!r}" for f, op, t in path) if path else "TRUE"


def rule_condition(path: list[tuple[str, str, float]]) -> Column:
    cond = F.lit(True)
    for f, op, t in path:
        cond = cond & ((F.col(f) <= F.lit(t)) if op == "<=" else (F.col(f) > F.lit(t)))
    return cond


def leaf_of(leaves: list[dict]) -> Column:
    """The id of the leaf whose rule a row satisfies, as one CASE expression."""
    expr = None
    for leaf in leaves:
        cond = rule_condition(leaf["path"])
        expr = F.when(cond, F.lit(leaf["leaf_id"])) if expr is None else expr.when(cond, F.lit(leaf["leaf_id"]))
    return expr


def decision_tree_leaves(model: PipelineModel, rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per leaf: leaf_id, depth, n_train, score."""
    spark = rows.sparkSession
    leaves = tree_leaves(model, spark, features)
    return spark.createDataFrame(
        [(int(x["leaf_id"]), int(x["depth"]), int(x["n_train"]), float(x["score"])) for x in leaves],
        "leaf_id int, depth int, n_train bigint, score double",
    )


def tree_rules(model: PipelineModel, rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One rule per leaf with its score, and the test rows it covers and their win rate."""
    spark = rows.sparkSession
    leaves = tree_leaves(model, spark, features)
    rules = spark.createDataFrame(
        [(int(x["leaf_id"]), rule_text(x["path"]), float(x["score"])) for x in leaves],
        "leaf_id int, rule string, score double",
    )
    test = rows.filter(F.col("split") == "test").withColumn("leaf_id", leaf_of(leaves))
    support = test.groupBy("leaf_id").agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("win_rate"))
    return rules.join(support, "leaf_id", "left").select(
        "leaf_id", "rule", "score", F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"), "win_rate"
    )


def impurity_importance(model: PipelineModel | Forest, session: SparkSession, features: Sequence[str] = FEATURES) -> DataFrame:
    """Normalised impurity decrease per feature, averaged per tree, ranked (ties by feature order)."""
    found = model.importances if isinstance(model, Forest) else model.stages[-1].featureImportances.toArray()
    imp = found.tolist()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0, i) for i, f in enumerate(features)]
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    ranked = [(f, v, k + 1) for k, (f, v, _) in enumerate(order)]
    return session.createDataFrame(ranked, "feature string, importance double, rank int")
