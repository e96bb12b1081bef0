"""What following the model with limited money would have brought: a few open positions at a time.

A day can't bring more purchases than there are positions. So each day's best
few signals are enough to replay the portfolio, however many signals it has.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tradelens.columns import EPISODE_KEYS, FEATURES
from tradelens.operators.backtest import candidates
from tradelens.operators.episodes import win_label
from tradelens.operators.models import TreeParams, fit_tree, predict
from tradelens.operators.sampling import with_weights
from tradelens.session import fresh_work_path


def scores_by_year(rows: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Each year's candidates but the first year's, scored by a tree fitted on those sold before the year.

    ``score`` is NULL where these are all wins, all losses, or none. One fit a year runs after the other.
    """
    years = sorted(r[0] for r in rows.select(F.year("Buy_Date")).distinct().collect())
    sold = rows.groupBy(F.year("Sell_Date").alias("year")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("wins")).collect()
    scored = [rows.limit(0).withColumn("score", F.lit(None).cast("double"))]
    for year in years[1:]:
        n, wins = (sum(r[c] for r in sold if r["year"] < year) for c in ("n", "wins"))
        own = rows.filter(F.year("Buy_Date") == year)
        if 0 < wins < n:
            past = rows.filter(F.year("Sell_Date") < year).withColumn("split", F.lit("train"))
            scored.append(predict(fit_tree(with_weights(past), FEATURES, params), own))
        else:
            scored.append(own.withColumn("score", F.lit(None).cast("double")))
    return reduce(DataFrame.unionByName, scored)


def replay(signals: Iterable[Row], positions: int) -> list[int]:
    """The ids of the signals bought, best first on each day, while a position is free."""
    open_until: list[str] = []
    bought = []
    for s in sorted(signals, key=lambda s: (s["Buy_Date"], -s["score"], s["trade_id"])):
        open_until = [sale for sale in open_until if sale > s["Buy_Date"]]
        if len(open_until) < positions:
            open_until.append(s["Sell_Date"])
            bought.append(s["trade_id"])
    return bought


def simulate_portfolio(events: DataFrame, positions: int = 10, params: TreeParams = TreeParams()) -> DataFrame:
    """Every candidate of the scored years, its score, and whether the portfolio took it.

    A candidate is worth buying at a score above one half. Positions close on
    their day of sale, before that day's purchases. Equal scores go to the
    episode seen first.
    """
    spark = events.sparkSession
    path = fresh_work_path(spark, "portfolio")
    rows = candidates(events, features=FEATURES).withColumnRenamed("row_order", "trade_id")
    rows.withColumn("label", win_label(F.col("Profit_Pct"))).write.parquet(f"{path}/candidates")
    scored = scores_by_year(spark.read.parquet(f"{path}/candidates"), params)
    scored.select(*EPISODE_KEYS, "trade_id", "Buy_Date", "Sell_Date", "Profit_Pct", "score").write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")

    place = F.row_number().over(Window.partitionBy("Buy_Date").orderBy(F.desc("score"), "trade_id"))
    best = scored.filter("score > 0.5").withColumn("place", place).filter(F.col("place") <= positions)
    bought = replay(best.select("trade_id", "Buy_Date", "Sell_Date", "score").collect(), positions)
    taken = spark.createDataFrame([(i, True) for i in bought], "trade_id bigint, taken boolean")
    return scored.join(F.broadcast(taken), "trade_id", "left").select(
        *EPISODE_KEYS,
        F.col("trade_id").alias("first_event_id"),
        "Buy_Date",
        "Sell_Date",
        "Profit_Pct",
        "score",
        F.coalesce("taken", F.lit(False)).alias("taken"),
    )
