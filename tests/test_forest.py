"""Forests grown for all trees at once: their splits, the values of their nodes, and what they do not depend on."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tradelens.operators.models import ForestParams, fit_forest, predict

PARAMS = ForestParams(n_trees=3, max_depth=3, features_per_split=2)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: ``a`` and ``b`` decide the label together, ``c`` is constant. Some go to no tree's training."""
    hashed = [F.pmod(F.xxhash64(F.lit(name), "trade_id"), F.lit(n)).cast("double").alias(name) for name, n in (("a", 1000), ("b", 7))]
    x = spark.range(40_000).withColumnRenamed("id", "trade_id").select("trade_id", *hashed, F.lit(1.0).alias("c"))
    labelled = x.withColumn("label", ((F.col("a") > 300) & (F.col("b") > 2)).cast("int"))
    return labelled.select("*", (F.col("label") + 1.5).alias("weight"), F.when(F.col("trade_id") % 5 == 0, "test").otherwise("train").alias("split"))


def test_the_forest_does_not_depend_on_partitions(rows):
    one, many = (fit_forest(rows.repartition(n), ["a", "b", "c"], PARAMS, partitions=n) for n in (1, 5))
    for found, expected in zip(one.paths, many.paths):
        assert np.array_equal(found, expected)
    assert one.importances.tolist() == many.importances.tolist()


def test_scores_of_test_rows_do_not_depend_on_partitions(rows):
    test = rows.filter("split = 'test'")
    one, many = (predict(fit_forest(rows, ["a", "b", "c"], PARAMS, partitions=n), test).select("trade_id", "label", "score").toPandas() for n in (1, 5))
    one, many = one.sort_values("trade_id"), many.sort_values("trade_id")
    assert len(one) == 8_000 and one["score"].between(0, 1).all()
    assert one["score"].tolist() == many["score"].tolist()
    assert one.loc[one["label"] == 1, "score"].mean() > one.loc[one["label"] == 0, "score"].mean()


@pytest.mark.parametrize("bins", [127, 128, 129])
def test_cells_are_counted_where_they_just_fill_a_byte(rows, bins):
    params = ForestParams(n_trees=2, max_depth=1, features_per_split=1, max_bins=bins)
    paths = fit_forest(rows, ["a"], params).paths
    assert paths.sizes() == [(3, 1), (3, 1)]
    assert paths.threshold[paths.roots] == pytest.approx([300, 300], abs=10)
