"""Where trades' feature values come from, how they drift, and how new trades join the stored ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.columns import EPISODE_KEYS, FEATURES, TARGET
from tradelens.functions.joins import attach_one_row
from tradelens.functions.nulls import finite_or_null
from tradelens.functions.ranking import running_totals
from tradelens.operators.episodes import (
    FILL_ORDER,
    stage_field,
    buy_price,
    collapse_episodes,
    complete,
    filled,
    first_per_key,
    profit_pct,
    sell_price,
    win_label,
)
from tradelens.operators.profiling import long_values

#: The source of a feature that none of a trade's stages holds.
NO_SOURCE = "none"


def feature_fill_sources(events: DataFrame, features: Sequence[str] = FEATURES, order_col: str = "event_id") -> DataFrame:
    """Per feature and stage: how many trades took the feature from that stage, and their win rate.

    One row for every feature and source, those without trades included. A
    source of ``4th_EXIT`` marks readings that no buyer could have known.
    """
    slim = events.select(order_col, *EPISODE_KEYS, "Stage", "Detect_Date", "Detect_Price", *features)

    def source(feature: str):
        found = [F.when(F.col(stage_field(s))[feature].isNotNull(), F.lit(s)) for s in FILL_ORDER]
        return F.struct(F.lit(feature).alias("feature"), F.coalesce(*found, F.lit(NO_SOURCE)).alias("source"))

    trades = complete(collapse_episodes(slim, order_col)).select(
        "row_order",
        "Ticker",
        filled("Detect_Date").alias("Detect_Date"),
        win_label(profit_pct(buy_price(), sell_price())).alias("label"),
        F.array(*[source(f) for f in features]).alias("sources"),
    )
    kept = first_per_key(trades, ["Ticker", "Detect_Date"], "row_order")
    counts = kept.select("label", F.inline("sources")).groupBy("feature", "source").agg(
        F.count(F.lit(1)).alias("n_trades"), F.avg("label").alias("win_rate")
    )
    cells = [(f, s) for f in features for s in (*FILL_ORDER, NO_SOURCE)]
    grid = events.sparkSession.createDataFrame(cells, "feature string, source string")
    return grid.join(counts, ["feature", "source"], "left").select(
        "feature", "source", F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"), "win_rate"
    )


def feature_drift(old: DataFrame, new: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: the shares of old and new trades that miss it, and how far its values have moved.

    ``drift`` is the largest gap between the two cumulative distributions (the
    two-sample Kolmogorov-Smirnov distance), NULL when a side has no value.
    A feature column that ``new`` or ``old`` lacks is wholly missing there.
    """

    def side(df: DataFrame, is_new: int) -> DataFrame:
        held = [F.col(f).cast("double").alias(f) if f in df.columns else F.lit(None).cast("double").alias(f) for f in features]
        return df.select(F.lit(is_new).alias("is_new"), *held)

    both = side(old, 0).unionByName(side(new, 1))
    is_new = F.col("is_new")
    present = [F.count(F.when(is_new == s, finite_or_null(f))).alias(f"{f}_{s}") for f in features for s in (0, 1)]
    sizes = both.agg(F.count_if(is_new == 0).alias("rows_0"), F.count_if(is_new == 1).alias("rows_1"), *present)
    per_feature = sizes.select(
        "rows_0",
        "rows_1",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}_0").alias("n_0"), F.col(f"{f}_1").alias("n_1")) for f in features])),
    )

    counts = long_values(both, features, ids=["is_new"]).withColumn("x", F.col("x") + 0.0).groupBy("feature", "x").agg(
        F.count_if(is_new == 0).alias("c_0"), F.count_if(is_new == 1).alias("c_1")
    )
    running = running_totals(counts, ["x"], ["feature"], sums={"upto_0": F.col("c_0"), "upto_1": F.col("c_1")})
    gap = F.abs(F.try_divide("upto_0", "n_0") - F.try_divide("upto_1", "n_1"))
    drift = running.join(F.broadcast(per_feature), "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
    return per_feature.join(drift, "feature", "left").select(
        "feature",
        F.try_divide(F.col("rows_0") - F.col("n_0"), F.col("rows_0")).alias("old_missing"),
        F.try_divide(F.col("rows_1") - F.col("n_1"), F.col("rows_1")).alias("new_missing"),
        "drift",
    )


def extend_training_set(stored: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored and newly built trades as one table with one labelled trade per ticker and date.

    ``columns`` are the columns to keep from both; one that ``new`` lacks is
    NULL there. Of trades with the same ticker and date (NULLs equal) the first
    stays: stored ones by ``trade_id``, then new ones by ``row_order``. So a
    new trade never replaces a stored one, and adding a batch twice changes nothing.
    """

    def labelled(df: DataFrame, source: str, id_col: str) -> DataFrame:
        held = [F.col(c).cast(stored.schema[c].dataType).alias(c) if c in df.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in columns]
        return df.filter(F.col(TARGET).isNotNull()).select(F.lit(source).alias("source"), F.col(id_col).alias("source_id"), *held)

    rows = labelled(stored, "stored", "trade_id").unionByName(labelled(new, "new", "row_order"))
    ordered = rows.withColumn("_order", F.struct(F.col("source") == "new", "source_id"))
    return first_per_key(ordered, ["Ticker", "Detect_Date"], "_order").drop("_order")


def extension_counts(extended: DataFrame, stored: DataFrame, new: DataFrame) -> DataFrame:
    """How many trades were stored, added and left out of an extended training set."""
    kept = extended.agg(F.count_if(F.col("source") == "stored").alias("stored"), F.count_if(F.col("source") == "new").alias("added"))
    offered = stored.select(F.lit(1).alias("x")).unionByName(new.select(F.lit(1).alias("x"))).agg(F.count("x").alias("offered"))
    return attach_one_row(kept, offered).select("stored", "added", (F.col("offered") - F.col("stored") - F.col("added")).alias("left_out"))
