"""Quality rules: plain text statistics, then robust outliers per language and source.

Every text gets counts that simple rules judge directly, and a vector of
transformed rates (letters per word, capitals, punctuation, symbols,
repetition, variety of words). For each language and source the centre and
spread of ordinary vectors come from a minimum-covariance-determinant
estimate, and a document whose squared Mahalanobis distance is too large is
rejected.

The estimate runs as concentration steps over the whole table. A step ranks
the rows of a group by distance through a histogram of log distances, and
takes mean and covariance of the nearest share of rows from sums kept per
histogram bin. So a step is one map-side combined aggregate, however large a
group is, and a group's task sees a few hundred rows of sums.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.tables import whole_rows, written

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\f\r"
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?.,;:"

N_FEATURES = 6
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = tuple(f"x{i}" for i in range(N_FEATURES))
STATS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in FEATURES]
)
#: Least spread of each feature: differences below it are taken as noise.
SPREAD_FLOOR = (0.05, 0.05, 0.05, 0.05, 0.1, 0.03)


def text_stats(text: str | None) -> tuple:
    """The counts and the transformed vector of one text; a null counts as empty.

    Words are runs of characters other than the six ASCII space characters.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    chars = len(text or "") - (len(raw) - len(raw.translate(None, _SPACES)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))

    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    dup_lines = len(lines) - len(set(lines))

    repeated = 0
    triples = list(zip(words, words[1:], words[2:]))
    if len(set(triples)) < len(triples):
        counts = Counter(triples)
        covered = bytearray(n)
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                covered[i : i + 3] = b"\1\1\1"
        repeated = sum(covered)

    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    marks = len(raw) - len(raw.translate(None, _MARKS))
    return (
        n,
        chars,
        symbols,
        dup_lines,
        repeated,
        math.log(max(chars, 1) * per_word + 1),
        math.sqrt(capitals * per_char),
        math.sqrt(marks * per_word),
        math.sqrt(symbols * per_word),
        repeated * per_word,
        math.log(len(set(words)) + 1) / math.log(n + 2),
    )


@F.pandas_udf(STATS_SCHEMA)
def _stats(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame.from_records([text_stats(t) for t in texts], columns=[*COUNTS, *FEATURES])


def base_failed(min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    """The plain rules: too few words, or too many of them inside repeated three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))


def _squared_distance() -> Column:
    """Mahalanobis distance of the row's vector under its group's ``centre`` and ``precision``."""
    gaps = [F.col(f"x{i}") - F.col("centre")[i] for i in range(N_FEATURES)]
    terms = [
        gaps[i] * gaps[j] * F.col("precision")[i * N_FEATURES + j] * (1 if i == j else 2)
        for i in range(N_FEATURES)
        for j in range(i, N_FEATURES)
    ]
    return F.greatest(sum(terms[1:], terms[0]), F.lit(0.0))


ESTIMATE_SCHEMA = "grp string, centre array<double>, precision array<double>"


def _chi_squared_median(p: int) -> float:
    return p * (1 - 2 / (9 * p)) ** 3


def _concentrate(share: float):
    """One concentration step of a group from its histogram bins, nearest first."""

    def step(bins: pd.DataFrame) -> pd.DataFrame:
        p = N_FEATURES
        bins = bins.sort_values("bin")
        below = bins["n"].cumsum().to_numpy()
        last = int(np.searchsorted(below, share * below[-1]))
        near = bins.iloc[: last + 1]
        n = near["n"].sum()
        centre = np.array([near[f"s{i}"].sum() for i in range(p)]) / n
        spread = np.empty((p, p))
        for i in range(p):
            for j in range(i, p):
                spread[i, j] = spread[j, i] = near[f"s{i}_{j}"].sum() / n - centre[i] * centre[j]
        # The nearest rows understate the spread: match the group's median distance to a normal's.
        floor = np.diag(np.square(SPREAD_FLOOR))
        half = bins["bin"].iloc[int(np.searchsorted(below, 0.5 * below[-1]))]
        median = math.exp(half / BINS_PER_E) if bins["fitted"].iloc[0] else _chi_squared_median(p)
        scale = min(max(median / _chi_squared_median(p), 1.0), 4.0)
        precision = np.linalg.inv(spread * scale + floor)
        return pd.DataFrame({"grp": [bins["grp"].iloc[0]], "centre": [centre], "precision": [precision.ravel()]})

    return step


BINS_PER_E = 16


def robust_estimates(stats: DataFrame, share: float = 0.75, steps: int = 6) -> DataFrame:
    """Minimum-covariance-determinant centre and precision per value of ``grp``.

    Starts from each group's medians and absolute deviations, taken over
    vectors rounded to two decimals so that the counts behind them stay small.
    """
    xs = FEATURES
    rounded = stats.select("grp", *[F.round(x, 2).alias(x) for x in xs])
    centres = rounded.groupBy("grp").agg(F.array(*[F.median(x) for x in xs]).alias("centre"))
    centres = written(centres, "quality-medians")
    gaps = rounded.join(centres, "grp").select(
        "grp", "centre", *[F.round(F.abs(F.col(x) - F.col("centre")[i]), 2).alias(x) for i, x in enumerate(xs)]
    )
    spreads = [F.greatest(F.median(x) * 1.4826, F.lit(SPREAD_FLOOR[i])) for i, x in enumerate(xs)]
    zero = F.lit(0.0)
    estimates = gaps.groupBy("grp").agg(
        F.first("centre").alias("centre"),
        F.array(*[1 / (spreads[i] * spreads[i]) if i == j else zero for i in range(N_FEATURES) for j in range(N_FEATURES)]).alias("precision"),
    )
    for step in range(steps):
        estimates = written(estimates, f"quality-step-{step}")
        sums = [F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)] + [
            F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"s{i}_{j}") for i in range(N_FEATURES) for j in range(i, N_FEATURES)
        ]
        bins = (
            stats.join(estimates, "grp")
            .withColumn("bin", F.ceil(BINS_PER_E * F.log(_squared_distance() + 1e-3)))
            .groupBy("grp", "bin")
            .agg(F.count(F.lit(1)).alias("n"), *sums)
            .withColumn("fitted", F.lit(step > 0))
        )
        estimates = bins.groupBy("grp").applyInPandas(_concentrate(share), ESTIMATE_SCHEMA)
    return written(estimates, "quality-estimates")


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_words: int = 50,
    max_repeat_pct: int = 50,
    min_group_rows: int = 100,
    max_distance: float = 60.0,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Judge every document by the plain rules and by its distance from ordinary ones.

    Returns each input row as ``doc`` with its counts, ``base_failed``,
    ``distance`` (squared; null where no estimate applies) and ``kept``.

    Rows that the plain rules reject take no part in the estimates. A language
    and source with fewer than ``min_group_rows`` others is judged by the
    estimate of its whole language, or else of the whole table; where even that
    has too few rows, the plain rules decide alone. Null languages and sources
    form groups of their own. A null or empty text has no words and fails.
    """
    name = docs[lang].cast("string").alias("lang"), docs[source].cast("string").alias("source")
    levels = F.array(F.to_json(F.struct(*name)), F.to_json(F.struct(name[0])), F.lit("all"))
    rows = whole_rows(docs, carry, levels=levels, stats=_stats(docs[text])).select("doc", "levels", "stats.*")
    rows = written(rows.withColumn("base_failed", base_failed(min_words, max_repeat_pct)), "quality-stats")

    vectors = rows.filter(~F.col("base_failed")).select(F.explode("levels").alias("grp"), *FEATURES)
    enough = vectors.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_group_rows)
    vectors = written(vectors.join(written(enough, "quality-groups"), "grp", "left_semi"), "quality-vectors")
    estimates = robust_estimates(vectors)

    nearest = (
        rows.select("levels").distinct().select(F.col("levels")[0].alias("own"), F.posexplode("levels").alias("level", "grp"))
        .join(estimates, "grp")
        .groupBy("own")
        .agg(F.min_by(F.struct("centre", "precision"), "level").alias("estimate"))
        .select("own", "estimate.*")
    )
    judged = rows.withColumn("own", F.col("levels")[0]).join(written(nearest, "quality-verdicts"), "own", "left")
    measured = ~F.col("base_failed") & F.col("centre").isNotNull()
    judged = judged.withColumn("distance", F.when(measured, _squared_distance()))
    far = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("own", "levels", "centre", "precision")
