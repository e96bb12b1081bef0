"""Frequent values and associations against plain versions in pandas."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tradelens.operators.column_values import TEXT_COLUMNS, frequent_values, text_associations
from tradelens.sources.tables import read_trade_history


@pytest.fixture(scope="module")
def trades(spark, odd_dir):
    return read_trade_history(spark, odd_dir)


def test_frequent_values_are_those_of_a_plain_count(trades):
    rows = trades.toPandas()
    found = frequent_values(trades).toPandas()
    assert set(found.column_name) <= set(rows.columns) - {"trade_id"}
    for name in set(rows.columns) - {"trade_id"}:
        values = [v for v in rows[name] if v is not None and (isinstance(v, str) or math.isfinite(v))]
        best = sorted(Counter(values).items(), key=lambda vn: (-vn[1], vn[0]))[:10]
        own = found[found.column_name == name].sort_values("rank")
        got = own.text_value if isinstance(values[0], str) else own.number_value
        assert list(zip(got, own.n)) == best and list(own["rank"]) == list(range(1, len(best) + 1))
        assert np.allclose(own.share, [n / len(values) for _, n in best])


def test_zero_is_one_number_and_infinite_values_are_missing(spark):
    df = spark.createDataFrame([(1, 0.0), (2, -0.0), (3, float("inf")), (4, 2.0), (5, None)], "trade_id long, x double")
    assert [tuple(r) for r in frequent_values(df).orderBy("rank").collect()] == [("x", 1, None, 0.0, 2, 2 / 3), ("x", 2, None, 2.0, 1, 1 / 3)]


def entropy(values):
    shares = values.value_counts(normalize=True)
    return -(shares * np.log(shares)).sum()


def plain_association(rows, text, other):
    both = rows[[text, other]].replace([np.inf, -np.inf], np.nan).dropna()
    if both[text].nunique() < 2 or both[other].nunique() < 2:
        return len(both), None
    if other in TEXT_COLUMNS:
        inner = sum(len(g) / len(both) * entropy(g) for _, g in both.groupby(text)[other])
        return len(both), (entropy(both[other]) - inner) / entropy(both[other])
    x = both[other].astype(float)
    means = x.groupby(both[text]).transform("mean")
    return len(both), math.sqrt(((means - x.mean()) ** 2).sum() / ((x - x.mean()) ** 2).sum())


def test_associations_match_a_plain_calculation(trades):
    rows, found = trades.toPandas(), text_associations(trades).collect()
    assert len(found) == 3 * (2 + 19)
    for r in found:
        n, value = plain_association(rows, r.text_column, r.other_column)
        assert r.n == n
        assert r.association == (None if value is None else pytest.approx(value, abs=1e-9)), r


def test_a_column_that_settles_the_other_has_association_one(spark):
    rows = pd.DataFrame({"a": list("xxyyzz"), "b": list("ppqqpp"), "v": [0.1, 0.1, 0.7, 0.7, 0.3, 0.3], "same": [1.0] * 6})
    found = {(r.text_column, r.other_column): r.association for r in text_associations(spark.createDataFrame(rows), ("a", "b"), ("v", "same")).collect()}
    assert found["a", "b"] == found["a", "v"] == 1.0
    assert found["b", "a"] < 1 and found["a", "same"] is None
