"""Quantiles found between brackets equal those of the sorted values, however close the brackets are."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.functions.quantiles import interpolated_quantiles, medians, ranked_neighbours

PROBS = [0.0, 0.2, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {
        "spread": rng.normal(size=3_000),
        "tied": np.repeat([0.0, 1.0, 7.5], [2_000, 10, 500]),
        "few": np.array([3.0, -1.0]),
        "one": np.array([4.0]),
        None: rng.integers(0, 50, 700).astype(float),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [("empty", None), ("few", None)]
    return spark.createDataFrame(rows, "g string, x double").repartition(5).cache()


def test_quantiles_equal_those_of_sorted_values(values, groups):
    found = {r["g"]: r for r in interpolated_quantiles(values, ["g"], "x", PROBS).collect()}
    assert found.keys() == groups.keys()
    for g, xs in groups.items():
        assert found[g]["_n"] == len(xs)
        assert [found[g][f"q{i}"] for i in range(len(PROBS))] == list(np.quantile(xs, PROBS))


def test_brackets_that_miss_are_widened(values, groups):
    rough = ranked_neighbours(values, ["g"], "x", [0.5, 0.1], points=300, accuracy=10)
    found = {(r["g"], r["_i"]): (r["_a"], r["_b"]) for r in rough.collect()}
    for g, xs in groups.items():
        for i, p in enumerate([0.5, 0.1]):
            j = int((len(xs) - 1) * p)
            assert found[g, i] == (np.sort(xs)[j], np.sort(xs)[min(j + 1, len(xs) - 1)])


def test_medians_with_infinite_values(spark):
    rows = [("a", float("inf")), ("a", 1.0), ("a", float("inf")), ("b", 1.0), ("b", 2.0), ("c", None)]
    found = medians(spark.createDataFrame(rows, "g string, x double"), ["g"], "x")
    assert {r["g"]: r["median"] for r in found.collect()} == {"a": float("inf"), "b": 1.5}


def test_no_rows_give_no_groups(values):
    assert interpolated_quantiles(values.filter(F.lit(False)), ["g"], "x", PROBS).count() == 0
