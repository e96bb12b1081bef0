"""Feature-screening jobs that write their tables: per-feature bin summaries and pair grids.

Per-feature output is one partitioned write (``partitionBy("feature")``)
with dynamic partition overwrite, so rewriting some features leaves the
other features' files in place. The pair sweep is one plan over the data,
written grouped by pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.columns import FEATURES, TARGET, UNIVARIATE_EXCLUDE
from tradelens.operators.binning import all_pairs, univariate_all
from tradelens.operators.cleaning import numeric_columns
from tradelens.operators.profiling import column_profile

UNIVARIATE_SCHEMA = (
    "bin int, bin_lo double, bin_hi double, Count bigint, WinRate double, AvgProfit double, MedianProfit double"
)
PAIR_SCHEMA = (
    "bin1 int, bin2 int, bin1_lo double, bin1_hi double, bin2_lo double, bin2_hi double, n bigint, win_rate double"
)


def export_univariate(summary: DataFrame, output_dir: str, features: Sequence[str] = ()) -> list[str]:
    """Write one CSV file with a header per feature under ``output_dir/feature=<name>``.

    Only the features of ``summary`` and those in ``features`` are replaced; one
    of the latter without bins gets a file without rows. Returns the written
    folders, one per feature.
    """
    # The summary is small (features x bins rows); keep it for the two uses
    # below so it is computed once.
    summary = summary.persist()
    try:
        binned = {r["feature"] for r in summary.select("feature").distinct().collect()}
        (
            summary.repartition("feature")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("header", True)
            .partitionBy("feature")
            .csv(output_dir)
        )
        for name in set(features) - binned:
            none = summary.limit(0).drop("feature").coalesce(1)
            none.write.mode("overwrite").option("header", True).csv(f"{output_dir.rstrip('/')}/feature={name}")
    finally:
        summary.unpersist()
    return [f"{output_dir.rstrip('/')}/feature={f}" for f in sorted({*features, *binned})]


def read_univariate(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read every feature's exported summary back, with the feature name from the folder."""
    raw = spark.read.option("header", True).schema(f"{UNIVARIATE_SCHEMA}, feature string").csv(output_dir)
    return raw.select(
        "feature", "bin", "bin_lo", "bin_hi", "Count", "WinRate", "AvgProfit", "MedianProfit"
    )


def screening_features(trades: DataFrame, exclude: Sequence[str] = UNIVARIATE_EXCLUDE) -> list[str]:
    """The screened columns: numeric, in table order, minus the exclusions."""
    return numeric_columns(trades, exclude)


def feature_screening_report(trades: DataFrame, output_dir: str, exclude: Sequence[str] = UNIVARIATE_EXCLUDE) -> DataFrame:
    """Choose columns, bin and summarise them, export one CSV per feature and write the column profile.

    Returns the per-feature bin summaries.
    """
    features = screening_features(trades, exclude)
    summary = univariate_all(trades, features)
    export_univariate(summary, f"{output_dir}/univariate", features)
    profile_features = [f for f in FEATURES if f in trades.columns]
    column_profile(trades, profile_features, TARGET).write.mode("overwrite").parquet(f"{output_dir}/profile")
    return read_univariate(trades.sparkSession, f"{output_dir}/univariate")


def pair_screening_report(trades: DataFrame, output_dir: str) -> DataFrame:
    """Sweep all feature pairs in one plan and write the grids grouped by pair, replacing earlier output."""
    grids = all_pairs(trades)
    grids.repartition("feature1", "feature2").write.mode("overwrite").partitionBy("feature1", "feature2").parquet(output_dir)
    back = trades.sparkSession.read.parquet(output_dir)
    return back.select(
        "feature1", "feature2", "bin1", "bin2", "bin1_lo", "bin1_hi", "bin2_lo", "bin2_hi", "n", "win_rate"
    )
