"""Replay signals as a trader could have followed them: one open position per ticker at a time."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.columns import BB_STAGE, EPISODE_KEYS, EXIT_STAGE, RSI_STAGE, VALLEY_STAGE
from tradelens.functions.nulls import zero_filled
from tradelens.operators.episodes import stage_field, buy_price, collapse_episodes, complete, filled, profit_pct, sell_price

#: Stages whose readings are known at the buy, first choice first.
BEFORE_EXIT = (VALLEY_STAGE, RSI_STAGE, BB_STAGE)

TAKEN_SCHEMA = "Ticker string, Filter_Group_Id bigint, Buy_Date string, Sell_Date string, Profit_Pct double"


def is_calendar_date(text: Column) -> Column:
    """True for the text of a real date written YYYY-MM-DD."""
    written = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.length(text) == 10)
    return F.coalesce(written & text.try_cast("date").isNotNull(), F.lit(False))


def candidates(events: DataFrame, order_col: str = "event_id", features: Sequence[str] = ()) -> DataFrame:
    """Complete episodes with positive prices that are sold on a later date than bought.

    ``features`` are added as known at the buy: filled from the stages before the exit, else 0.
    """
    slim = events.select(order_col, *EPISODE_KEYS, "Stage", "Detect_Date", "Detect_Price", *features)
    known = [zero_filled(filled(f, BEFORE_EXIT)).alias(f) for f in features]
    buy, sell = F.col(stage_field(VALLEY_STAGE))["Detect_Date"], F.col(stage_field(EXIT_STAGE))["Detect_Date"]
    return (
        complete(collapse_episodes(slim, order_col))
        .filter((buy_price() > 0) & (sell_price() > 0))
        .select(
            *EPISODE_KEYS, "row_order", buy.alias("Buy_Date"), sell.alias("Sell_Date"), profit_pct(buy_price(), sell_price()).alias("Profit_Pct"), *known
        )
        .filter(is_calendar_date(F.col("Buy_Date")) & is_calendar_date(F.col("Sell_Date")))
        .filter(F.col("Sell_Date") > F.col("Buy_Date"))
    )


def _follow(days: pd.DataFrame) -> pd.DataFrame:
    """The trades taken of one ticker's candidates, at most one candidate a day."""
    days = days.sort_values("Buy_Date")
    taken, free_from = [], ""
    for buy, sell in zip(days["Buy_Date"], days["Sell_Date"]):
        take = buy >= free_from
        taken.append(take)
        free_from = sell if take else free_from
    return days[taken]


def backtest_trades(events: DataFrame, order_col: str = "event_id") -> DataFrame:
    """The trades a trader takes who buys at every signal unless the ticker's last buy is unsold.

    A day's first candidate (lowest ``row_order``) decides the day: if it is
    taken it blocks the others, and if an open position blocks it, that blocks
    them too. So a ticker is replayed from one row per calendar day, however
    many signals it has.
    """
    first = F.min_by(F.struct("Filter_Group_Id", "Sell_Date", "Profit_Pct"), "row_order").alias("first")
    days = candidates(events, order_col).groupBy("Ticker", "Buy_Date").agg(first)
    rows = days.select("Ticker", "first.Filter_Group_Id", "Buy_Date", "first.Sell_Date", "first.Profit_Pct")
    return rows.groupBy("Ticker").applyInPandas(_follow, TAKEN_SCHEMA)
