"""Data-quality checks and column profiles of the trade table.

Moments, counts and extremes come from one wide aggregate per table (one
pass, combined map-side); order statistics go through the exact quantile
machinery in ``functions.quantiles``; only bounded results (one row per
column or metric) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.columns import FEATURES, TARGET
from tradelens.functions.copies import possible_copies
from tradelens.functions.cross_products import pair_moments
from tradelens.functions.joins import attach_one_row
from tradelens.functions.nulls import finite_or_null, is_missing
from tradelens.functions.quantiles import interpolated_quantiles


# Reference SQL (DuckDB, tables as views under their names) for the table-level checks.
TABLE_SHAPE_SQL = """
SELECT
    count(*)::BIGINT AS n_rows,
    (SELECT count(*) - 1 FROM information_schema.columns WHERE table_name = 'trade_history')::INTEGER AS n_columns
FROM trade_history
"""

DUPLICATE_COUNT_SQL = """
SELECT (
    (SELECT count(*) FROM trade_history)
    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (trade_id) FROM trade_history))
)::BIGINT AS n_duplicates
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM trade_history ORDER BY trade_id LIMIT 5
"""

MISSINGNESS_WIN_RATE_SQL = """
WITH sides AS (SELECT * FROM (VALUES (true), (false)) AS s(bb_width_missing))
SELECT
    s.bb_width_missing,
    count(t.trade_id)::BIGINT AS n_rows,
    avg(t.Target_Profit)::DOUBLE AS win_rate
FROM sides s
LEFT JOIN trade_history t
    ON (t.BB_Width IS NULL OR isnan(t.BB_Width)) = s.bb_width_missing
GROUP BY s.bb_width_missing
"""

DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def long_values(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    name: str = "feature",
    value: str = "x",
    finite: bool = True,
) -> DataFrame:
    """Unpivot the columns to (ids..., name, value) rows, missing values dropped.

    With ``finite`` NaN and infinite values count as missing.
    """
    casted = df.select(
        *ids,
        *[(finite_or_null(F.col(c).cast("double")) if finite else F.col(c).cast("double")).alias(c) for c in columns],
    )
    return casted.unpivot(list(ids), list(columns), name, value).filter(F.col(value).isNotNull())


def table_shape(df: DataFrame, id_col: str = "trade_id") -> DataFrame:
    """Row count (copies included) and column count other than the id."""
    n_cols = len([c for c in df.columns if c != id_col])
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col("n_rows").cast("long"), F.lit(n_cols).cast("int").alias("n_columns")
    )


def missing_counts(df: DataFrame, id_col: str = "trade_id") -> DataFrame:
    """Per column with any missing value (NULL, or NaN in floating columns): the count."""
    cols = [c for c in df.columns if c != id_col]
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = df.agg(
        *[
            F.count_if(is_missing(c) if c in floating else F.col(c).isNull()).alias(f"_m{i}")
            for i, c in enumerate(cols)
        ]
    )
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("long").alias("n_missing"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    return stacked.filter(F.col("n_missing") > 0)


def duplicate_count(df: DataFrame, id_col: str = "trade_id") -> DataFrame:
    """Rows minus distinct rows, comparing every column but the id (NULLs and NaNs equal)."""
    cols = [c for c in df.columns if c != id_col]
    groups = possible_copies(df, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates")
    )


def missingness_win_rate(df: DataFrame, column: str = "BB_Width", target: str = TARGET) -> DataFrame:
    """Trade count and win rate with the column missing and present; an empty side gives 0 and NULL."""
    miss = is_missing(column)
    wide = df.agg(
        F.count_if(miss).alias("n_t"),
        F.avg(F.when(miss, F.col(target))).alias("w_t"),
        F.count_if(~miss).alias("n_f"),
        F.avg(F.when(~miss, F.col(target))).alias("w_f"),
    )
    return wide.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("bb_width_missing"), F.col("n_t").cast("long").alias("n_rows"), F.col("w_t").alias("win_rate")),
                F.struct(F.lit(False).alias("bb_width_missing"), F.col("n_f").cast("long").alias("n_rows"), F.col("w_f").alias("win_rate")),
            )
        )
    )


def class_distribution(trades: DataFrame, scores: DataFrame, target: str = TARGET, id_col: str = "trade_id") -> DataFrame:
    """Count and share of each label over all labelled trades and within train and test.

    A trade belongs to a split when any model scored it in that split.
    """
    labelled = trades.filter(F.col(target).isNotNull()).select(id_col, F.col(target).alias("label"))
    split_ids = scores.select(id_col, "split").filter(F.col("split").isin("train", "test")).distinct()
    in_split = labelled.join(split_ids, id_col, "inner").select(F.col("split").alias("subset"), "label")
    everything = labelled.select(F.lit("all").alias("subset"), "label")
    counts = everything.unionByName(in_split).groupBy("subset", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("subset").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "subset").select(
        "subset", F.col("label").cast("int"), F.col("n").cast("long"), (F.col("n") / F.col("_total")).alias("share")
    )


def describe_long(long: DataFrame, group_cols: Sequence[str], value: str = "x") -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per group of a long table."""
    g = list(group_cols)
    moments = long.groupBy(*g).agg(
        F.count(value).cast("long").alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quants = interpolated_quantiles(long, g, value, DESCRIBE_PROBS, ["q25", "q50", "q75"]).drop("_n")
    out = moments.join(quants, g, "left")
    return out.select(
        *g,
        "count",
        "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def describe_numeric(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Summary statistics per feature; a feature without values has count 0 and NULLs."""
    long = long_values(df, features)
    stats = describe_long(long, ["feature"])
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    return (
        names.join(stats, "feature", "left")
        .select(
            "feature",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean", "std", "min", "q25", "q50", "q75", "max", "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def column_profile(df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Per feature and the label: missing, distinct and zero counts, spread and shape.

    Skewness and kurtosis carry the sample adjustment (Spark's are the
    population forms); they are NULL below 3 and 4 values or with zero spread.
    """
    columns = [*features, target]
    n_total = F.count(F.lit(1))
    long = long_values(df.select(*columns), columns, name="column_name")
    stats = long.groupBy("column_name").agg(
        F.count("x").alias("n"),
        F.count_distinct("x").alias("n_distinct"),
        F.count_if(F.col("x") == 0).alias("n_zero"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"),
        F.var_pop("x").alias("_var"),
    )
    total = df.agg(n_total.alias("_rows"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    n = F.col("n").cast("double")
    spread = F.col("_var") > 0
    skew = F.when((F.col("n") >= 3) & spread, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(
        (F.col("n") >= 4) & spread,
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
    return (
        attach_one_row(names.join(stats, "column_name", "left"), total)
        .select(
            "column_name",
            (F.col("_rows") - F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n_missing"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
            F.coalesce(F.col("n_zero"), F.lit(0)).cast("long").alias("n_zero"),
            "mean",
            F.when(F.col("n") > 1, F.col("std")).alias("std"),
            "min",
            "max",
            skew.alias("skewness"),
            kurt.alias("kurtosis"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def column_histogram(df: DataFrame, features: Sequence[str] = FEATURES, n_bins: int = 10) -> DataFrame:
    """Equal-width histogram per feature, empty bins included.

    Edges are ``min + k * (max - min) / n_bins``; bin k is ``[lo, hi)`` and the
    last bin includes the maximum. A constant feature has one bin.
    """
    long = long_values(df, features)
    ranges = long.groupBy("feature").agg(F.min("x").alias("_min"), F.max("x").alias("_max"), F.count("x").alias("_n"))
    step = (F.col("_max") - F.col("_min")) / n_bins

    def edge(k: Column) -> Column:
        return F.when(k >= n_bins, F.col("_max")).otherwise(F.col("_min") + k * step)

    guess = F.least(
        F.floor((F.col("x") - F.col("_min")) * (F.lit(float(n_bins)) / (F.col("_max") - F.col("_min")))).cast("int"),
        F.lit(n_bins - 1),
    )
    binned = (
        long.join(F.broadcast(ranges.filter(F.col("_max") > F.col("_min"))), "feature")
        .withColumn("_g", guess)
        .withColumn("_g", F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g")))
        .withColumn(
            "bin",
            F.when(
                (F.col("x") >= edge(F.col("_g") + 1)) & (F.col("_g") != n_bins - 1), F.col("_g") + 1
            ).otherwise(F.col("_g")),
        )
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.filter(F.col("_max") > F.col("_min")).select(
        "feature", "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    )
    spread_rows = grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int"),
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    constant_rows = ranges.filter(F.col("_max") == F.col("_min")).select(
        "feature", F.lit(0).alias("bin"), F.col("_min").alias("lo"), F.col("_max").alias("hi"), F.col("_n").cast("long").alias("n")
    )
    return spread_rows.unionByName(constant_rows)


def feature_associations(df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Pearson correlation of every unordered pair of the features and the label.

    Each pair uses the rows where both are present; ``pearson`` is NULL with
    fewer than two of them or if either column is constant there.
    """
    columns = [*features, target]
    k = len(columns)
    values = df.select(*[finite_or_null(F.col(c).cast("double")).alias(c) for c in columns])
    stats = pair_moments(values, columns)
    names = F.array(*[F.lit(c) for c in columns])
    grid = df.sparkSession.createDataFrame(
        [(i, j) for i in range(k) for j in range(i + 1, k)], "a int, b int"
    )
    ok = (F.col("n") >= 2) & (F.col("var_a") > 0) & (F.col("var_b") > 0)
    pearson = F.when(ok, F.col("cov") / F.sqrt("var_a") / F.sqrt("var_b"))
    return (
        grid.join(stats, ["a", "b"], "left")
        .select(
            F.element_at(names, F.col("a") + 1).alias("column_a"),
            F.element_at(names, F.col("b") + 1).alias("column_b"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.when(ok, F.least(F.greatest(pearson, F.lit(-1.0)), F.lit(1.0))).alias("pearson"),
            "a",
            "b",
        )
        .orderBy("a", "b")
        .drop("a", "b")
    )


def approx_column_profile(
    df: DataFrame, features: Sequence[str] = FEATURES, rsd: float = 0.01, accuracy: int = 10_000
) -> DataFrame:
    """Fast profile per feature: exact count, sketched distinct count and median.

    Values are unpivoted to (feature, x) and sketched per feature, so the
    aggregation buffer holds one distinct-count sketch per feature group
    rather than one wide row with a sketch per column.
    """
    long = long_values(df, features)
    sketched = long.groupBy("feature").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.approx_count_distinct("x", rsd).cast("double").alias("approx_distinct"),
        F.percentile_approx("x", 0.5, accuracy).cast("double").alias("approx_median"),
    )
    names = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(features)], "feature string, _pos int"
    )
    return (
        names.join(sketched, "feature", "left")
        .orderBy("_pos")
        .select(
            "feature",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "approx_distinct",
            "approx_median",
        )
    )


def data_quality_report(df: DataFrame, id_col: str = "trade_id", column: str = "BB_Width", target: str = TARGET) -> DataFrame:
    """Shape, duplicates, missing values and win rate by missingness, as (metric, value) rows.

    Infinite feature values count as missing.
    """
    finite = df.withColumns({c: finite_or_null(c) for c in FEATURES if c in df.columns})
    shape = table_shape(df, id_col).select(
        F.inline(
            F.array(
                F.struct(F.lit("n_rows").alias("metric"), F.col("n_rows").cast("double").alias("value")),
                F.struct(F.lit("n_columns").alias("metric"), F.col("n_columns").cast("double").alias("value")),
            )
        )
    )
    dups = duplicate_count(df, id_col).select(F.lit("n_duplicates").alias("metric"), F.col("n_duplicates").cast("double").alias("value"))
    missing = missing_counts(finite, id_col).select(
        F.concat(F.lit("missing:"), F.col("column_name")).alias("metric"), F.col("n_missing").cast("double").alias("value")
    )
    sides = missingness_win_rate(finite, column, target)
    side_rows = sides.select(
        F.inline(
            F.array(
                F.struct(
                    F.concat(F.lit("bb_width_"), F.when(F.col("bb_width_missing"), F.lit("missing")).otherwise(F.lit("present")), F.lit("_rows")).alias("metric"),
                    F.col("n_rows").cast("double").alias("value"),
                ),
                F.struct(
                    F.concat(F.lit("bb_width_"), F.when(F.col("bb_width_missing"), F.lit("missing")).otherwise(F.lit("present")), F.lit("_win_rate")).alias("metric"),
                    F.col("win_rate").alias("value"),
                ),
            )
        )
    )
    return shape.unionByName(dups).unionByName(missing).unionByName(side_rows)


def preview_rows(df: DataFrame, order_col: str = "trade_id", n: int = 5) -> DataFrame:
    """The first rows by the order column (a distributed top-k, not a full sort)."""
    return df.orderBy(order_col).limit(n)
