"""End-to-end model reports: one long table per run, section by section.

Each report checks the trade table, splits it, fits one model, and then
describes the model (importances, rules), scores every trade and evaluates
the scores with the same operators as the score-log reports. Sections are
stacked into one table of (section, item, metric, value, detail) so a
whole report is written and read as one DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import binning, evaluation, profiling, segments, validation
from tradelens.operators.evaluation import MODEL, predicted_class
from tradelens.operators.models import impurity_importance, predict, tree_rules
from tradelens.operators.permutation import permutation_importance
from tradelens.operators.sampling import balanced_weights
from tradelens.plans import modelling
from tradelens.session import fresh_work_path

REPORT_SCHEMA = "section string, item string, metric string, value double, detail string"


def stack_section(df: DataFrame, section: str, keys: Sequence[str], values: Sequence[str], detail: str | None = None) -> DataFrame:
    """Turn a result table into report rows: one per (row, value column)."""
    item = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys else F.lit("")
    cells = F.array(
        *[
            F.struct(
                F.lit(v).alias("metric"),
                F.col(v).cast("double").alias("value"),
                (F.col(detail).cast("string") if detail else F.lit(None).cast("string")).alias("detail"),
            )
            for v in values
        ]
    )
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(cells))


def model_scores(model: PipelineModel, prepared: modelling.Prepared, name: str) -> DataFrame:
    """Every prepared row scored, in the shape the evaluation operators take.

    Written once, so that no section of a report scores the rows again.
    """
    scored = predict(model, prepared.rows)
    scored = scored.select(
        F.lit(name).alias(MODEL),
        "trade_id",
        "split",
        "label",
        "score",
        predicted_class(F.col("score")).alias("pred"),
    )
    path = fresh_work_path(scored.sparkSession, "model-scores")
    scored.write.parquet(path)
    return scored.sparkSession.read.parquet(path)


def model_overview(trades: DataFrame, kind: str) -> DataFrame:
    """The full report for a ``tree`` (depth 3, exact calibration, rules) or ``forest``
    (300 trees, rounded calibration, Bollinger bins)."""
    spark = trades.sparkSession
    prepared = modelling.prepare(trades)
    if kind == "tree":
        model = modelling.tree_model(prepared)
    elif kind == "forest":
        model = modelling.forest_model(prepared)
    else:
        raise ValueError(f"unknown model kind: {kind}")
    scored = model_scores(model, prepared, kind)

    problems = validation.trade_table_problems(trades)
    reason_col = [c for c in problems.columns if c != "trade_id"][0]
    checks = problems.groupBy(reason_col).agg(F.count(F.lit(1)).alias("rows"))
    split = prepared.rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    weights = balanced_weights(prepared.rows)
    importances = impurity_importance(model, spark, prepared.features)
    accuracy = evaluation.accuracy_gap(scored)
    confusion = evaluation.confusion_matrix(scored)
    top = segments.top_fraction_win_rate(scored)

    quality = profiling.data_quality_report(trades)
    by_class = evaluation.classification_report(scored)
    best = segments.top_scored(scored)
    contrast = segments.top_segment_contrast(scored, trades)
    described = segments.top_segment_describe(scored, trades)

    sections = [
        stack_section(quality, "data_quality", ["metric"], ["value"]),
        stack_section(by_class, "classes", ["row_label"], ["precision", "recall", "f1", "support"]),
        stack_section(best, "top_rows", ["rank"], ["trade_id", "score", "label"]),
        stack_section(contrast, "top_segment_contrast", ["feature"], ["top_mean", "all_mean", "diff"]),
        stack_section(described, "top_segment", ["feature"], [c for c in described.columns if c not in (MODEL, "feature")]),
        stack_section(checks, "checks", [reason_col], ["rows"]),
        stack_section(split, "split", ["split", "label"], ["rows"]),
        stack_section(weights, "weights", [weights.columns[0]], weights.columns[1:]),
        stack_section(importances, "importance", ["feature"], ["importance", "rank"]),
        stack_section(accuracy, "accuracy", [MODEL], _keys(accuracy, [MODEL])),
        stack_section(confusion, "confusion", _keys(confusion, ["n"]), ["n"]),
        stack_section(evaluation.roc_auc(scored), "roc_auc", [MODEL], ["roc_auc"]),
        stack_section(evaluation.average_precision(scored), "average_precision", [MODEL], ["average_precision"]),
        stack_section(top, "top_fraction", _keys(top, _numeric_tail(top)[-2:]), _numeric_tail(top)[-2:]),
    ]
    if kind == "tree":
        rules = tree_rules(model, prepared.rows, prepared.features)
        sections.append(stack_section(rules, "rules", ["leaf_id"], ["score", "n_test", "win_rate"], detail="rule"))
        calib = evaluation.calibration(scored, decimals=None)
    else:
        shuffled = permutation_importance(model, prepared.rows, prepared.features)
        sections.append(stack_section(shuffled, "permutation_importance", ["feature"], ["mean_drop", "std_drop", "rank"]))
        bins = binning.bin_win_rate(trades)
        sections.append(stack_section(bins, "bollinger_bins", _keys(bins, _numeric_tail(bins)), _numeric_tail(bins)))
        calib = evaluation.calibration(scored, decimals=2)
    sections.append(stack_section(calib, "calibration", [MODEL, "Predicted_Prob"], ["Actual_Win_Rate", "Sample_Count"]))
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return report


def _keys(df: DataFrame, values: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in values]


def _numeric_tail(df: DataFrame) -> list[str]:
    """Value columns of a summary: its numeric columns other than bin numbers."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer") and f.name not in ("bin",)]
