"""Collapse staged signal events into labelled trades.

An episode is the set of stage events sharing a non-null ``Ticker`` and
``Filter_Group_Id``. From each episode only the first row (lowest order
column) of each named stage is used. An episode with a valley (the buy) and
an exit (the sell) becomes one trade: the valley row, its gaps filled from
the RSI, Bollinger and exit rows in that order, plus the buy price, the
return and the win label.

The whole collapse is one grouped aggregation: per episode, ``min_by`` of a
struct of the row for each stage. It aggregates partially before the
shuffle, so an episode or ticker with a huge share of the rows never lands
whole in one task, and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import ensure_checkpoint_dir
from tradelens.columns import (
    DROP_COLUMNS,
    EPISODE_KEYS,
    EXIT_STAGE,
    RSI_STAGE,
    BB_STAGE,
    STAGES,
    VALLEY_STAGE,
    WIN_THRESHOLD,
)


# Reference SQL (DuckDB, tables as views under their names): the rows of the four named stages.
STAGE_FILTER_SQL = """
SELECT event_id, Stage
FROM stage_signals
WHERE Stage IN ('1st_RSI', '2nd_BB', '3rd_VALLEY', '4th_EXIT')
"""

# Reference SQL: each episode's keys, first event and size (rows with a null key belong to none).
GROUP_EPISODES_SQL = """
SELECT Ticker, Filter_Group_Id, min(event_id) AS first_event_id, count(*)::BIGINT AS n_rows
FROM stage_signals
WHERE Ticker IS NOT NULL AND Filter_Group_Id IS NOT NULL
GROUP BY Ticker, Filter_Group_Id
"""

# Reference SQL: stage events without the bookkeeping and exit columns
# (Group_Id, also on the drop list, is not a column of this table).
DROP_LISTED_COLUMNS_SQL = """
SELECT * EXCLUDE (Exit_Dist_Pct, Upper_Shadow_Pct, Filter_Group_Id, Filter_Target_Index)
FROM stage_signals
"""

# Reference SQL: each episode's first row id per named stage.
FIRST_ROW_PER_STAGE_SQL = """
SELECT Ticker, Filter_Group_Id, Stage, min(event_id) AS event_id
FROM stage_signals
WHERE Ticker IS NOT NULL AND Filter_Group_Id IS NOT NULL
  AND Stage IN ('1st_RSI', '2nd_BB', '3rd_VALLEY', '4th_EXIT')
GROUP BY Ticker, Filter_Group_Id, Stage
"""

# Reference SQL: buy and sell prices of each complete episode's first valley and
# exit rows, and the percentage return (infinite from a zero buy price).
TRADE_RETURN_SQL = """
WITH ep AS (
    SELECT
        Ticker,
        Filter_Group_Id,
        min(event_id) FILTER (WHERE Stage = '3rd_VALLEY') AS valley_id,
        min(event_id) FILTER (WHERE Stage = '4th_EXIT') AS exit_id
    FROM stage_signals
    WHERE Ticker IS NOT NULL AND Filter_Group_Id IS NOT NULL
    GROUP BY Ticker, Filter_Group_Id
    HAVING valley_id IS NOT NULL AND exit_id IS NOT NULL
),
px AS (
    SELECT event_id, CASE WHEN isnan(Detect_Price) THEN NULL ELSE Detect_Price END AS p
    FROM stage_signals
)
SELECT
    ep.Ticker,
    ep.Filter_Group_Id,
    b.p AS Buy_Price,
    s.p AS Sell_Price,
    CASE
        WHEN b.p IS NULL OR s.p IS NULL THEN NULL
        WHEN b.p = 0 AND s.p > 0 THEN 'Infinity'::DOUBLE
        WHEN b.p = 0 AND s.p < 0 THEN '-Infinity'::DOUBLE
        WHEN b.p = 0 THEN NULL
        ELSE (s.p - b.p) / b.p * 100
    END AS Profit_Pct
FROM ep
JOIN px b ON b.event_id = ep.valley_id
JOIN px s ON s.event_id = ep.exit_id
"""

# Reference SQL: each complete episode's return and its win label (a null return is a loss).
WIN_LABEL_SQL = (
    "SELECT Ticker, Filter_Group_Id, Profit_Pct, "
    "CASE WHEN Profit_Pct >= 5 THEN 1 ELSE 0 END::INTEGER AS Target_Profit FROM ("
    + TRADE_RETURN_SQL
    + ")"
)

# Reference SQL: episodes with both a valley and an exit row, and the first of each.
COMPLETE_EPISODES_SQL = """
SELECT
    Ticker,
    Filter_Group_Id,
    min(event_id) FILTER (WHERE Stage = '3rd_VALLEY') AS valley_event_id,
    min(event_id) FILTER (WHERE Stage = '4th_EXIT') AS exit_event_id
FROM stage_signals
WHERE Ticker IS NOT NULL AND Filter_Group_Id IS NOT NULL
GROUP BY Ticker, Filter_Group_Id
HAVING valley_event_id IS NOT NULL AND exit_event_id IS NOT NULL
"""

# Fill priority of the stages: the valley first, then RSI, Bollinger and exit.
FILL_ORDER = (VALLEY_STAGE, RSI_STAGE, BB_STAGE, EXIT_STAGE)


def stage_field(stage: str) -> str:
    return "_stage_" + str(STAGES.index(stage)) if stage in STAGES else "_stage_" + stage


def keyed_events(events: DataFrame, keys: Sequence[str] = EPISODE_KEYS) -> DataFrame:
    """Rows that belong to an episode: both key columns non-null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.filter(cond)


def stage_filter(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Rows whose Stage is exactly one of the named stages (case, spaces and Unicode matter)."""
    return events.filter(F.col("Stage").isin(list(stages)))


def group_episodes(
    events: DataFrame, order_col: str = "event_id", keys: Sequence[str] = EPISODE_KEYS
) -> DataFrame:
    """One row per episode: its keys, first-seen position and row count."""
    return keyed_events(events, keys).groupBy(*keys).agg(
        F.min(order_col).alias("first_event_id"), F.count(F.lit(1)).alias("n_rows")
    )


def first_row_per_stage(
    events: DataFrame,
    order_col: str = "event_id",
    keys: Sequence[str] = EPISODE_KEYS,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """One row per episode and named stage it has: the id of that stage's first row."""
    return (
        stage_filter(keyed_events(events, keys), stages)
        .groupBy(*keys, "Stage")
        .agg(F.min(order_col).alias(order_col))
    )


def collapse_episodes(
    events: DataFrame,
    order_col: str = "event_id",
    keys: Sequence[str] = EPISODE_KEYS,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """One row per episode with ``row_order`` and, per stage, its first row as a struct.

    ``row_order`` is the lowest order value over all the episode's rows, of
    any Stage value. The struct column of a stage the episode lacks is NULL.
    """
    value_cols = [c for c in events.columns if c != order_col]
    row = F.struct(*[F.col(c) for c in [order_col, *value_cols]])
    stage_aggs = [
        F.min_by(row, F.when(F.col("Stage") == F.lit(s), F.col(order_col))).alias(stage_field(s))
        for s in stages
    ]
    return keyed_events(events, keys).groupBy(*keys).agg(
        F.min(order_col).alias("row_order"), *stage_aggs
    )


def complete(collapsed: DataFrame) -> DataFrame:
    """Episodes with both a valley and an exit row."""
    return collapsed.filter(
        F.col(stage_field(VALLEY_STAGE)).isNotNull() & F.col(stage_field(EXIT_STAGE)).isNotNull()
    )


def complete_episodes(
    events: DataFrame, order_col: str = "event_id", keys: Sequence[str] = EPISODE_KEYS
) -> DataFrame:
    """Episodes with a valley and an exit, with the ids of the first of each."""
    return (
        keyed_events(events, keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("Stage") == VALLEY_STAGE, F.col(order_col))).alias("valley_event_id"),
            F.min(F.when(F.col("Stage") == EXIT_STAGE, F.col(order_col))).alias("exit_event_id"),
        )
        .filter(F.col("valley_event_id").isNotNull() & F.col("exit_event_id").isNotNull())
    )


def filled(column: str, fill_order: Sequence[str] = FILL_ORDER) -> Column:
    """The valley row's value, else the first non-null value of the other stages in fill order."""
    return F.coalesce(*[F.col(stage_field(s))[column] for s in fill_order])


def profit_pct(buy: Column, sell: Column) -> Column:
    """Percentage return (sell - buy) / buy * 100 in doubles.

    NULL when a price is NULL; a zero buy price gives +-Infinity by the sign
    of the sell price and NULL for 0 / 0, as floating-point division does.
    """
    return (
        F.when(buy.isNull() | sell.isNull(), F.lit(None).cast("double"))
        .when(
            buy == 0,
            F.when(sell > 0, F.lit(float("inf"))).when(sell < 0, F.lit(float("-inf"))),
        )
        .otherwise((sell - buy) / buy * 100)
    )


def win_label(profit: Column, threshold: float = WIN_THRESHOLD) -> Column:
    """1 when the return reaches the threshold (+Infinity included), else 0; NULL gives 0."""
    return F.when(profit >= F.lit(threshold), 1).otherwise(0).cast("int")


def buy_price() -> Column:
    return F.col(stage_field(VALLEY_STAGE))["Detect_Price"]


def sell_price() -> Column:
    return F.col(stage_field(EXIT_STAGE))["Detect_Price"]


def trade_returns(events: DataFrame, order_col: str = "event_id", keys: Sequence[str] = EPISODE_KEYS) -> DataFrame:
    """Per complete episode: buy price, sell price and percentage return (unfilled prices)."""
    slim = events.select(order_col, *keys, "Stage", "Detect_Price")
    c = complete(collapse_episodes(slim, order_col, keys))
    return c.select(
        *keys,
        buy_price().alias("Buy_Price"),
        sell_price().alias("Sell_Price"),
        profit_pct(buy_price(), sell_price()).alias("Profit_Pct"),
    )


def win_labels(events: DataFrame, order_col: str = "event_id", keys: Sequence[str] = EPISODE_KEYS) -> DataFrame:
    """Per complete episode: its return and win label."""
    r = trade_returns(events, order_col, keys)
    return r.select(*keys, "Profit_Pct", win_label(F.col("Profit_Pct")).alias("Target_Profit"))


def stage_coalesce(
    events: DataFrame,
    order_col: str = "event_id",
    keys: Sequence[str] = EPISODE_KEYS,
    fill_order: Sequence[str] = FILL_ORDER,
) -> DataFrame:
    """Per complete episode: keys, ``row_order`` and every other column filled by priority."""
    c = complete(collapse_episodes(events, order_col, keys))
    others = [x for x in events.columns if x not in (order_col, *keys)]
    return c.select(*keys, "row_order", *[filled(x, fill_order).alias(x) for x in others])


def labelled_episodes(
    events: DataFrame,
    order_col: str = "event_id",
    keys: Sequence[str] = EPISODE_KEYS,
    fill_order: Sequence[str] = FILL_ORDER,
    threshold: float = WIN_THRESHOLD,
) -> DataFrame:
    """Every complete episode as a trade row, before the per-date dedup and column drops.

    Columns: ``row_order``, the event columns filled by priority in their
    order (keys included), then ``Buy_Price``, ``Profit_Pct`` and ``Target_Profit``.
    """
    c = collapse_episodes(events, order_col, keys)
    others = [x for x in events.columns if x != order_col]
    return label_collapsed(c, others, fill_order, threshold)


def label_collapsed(
    collapsed: DataFrame,
    columns: Sequence[str],
    fill_order: Sequence[str] = FILL_ORDER,
    threshold: float = WIN_THRESHOLD,
) -> DataFrame:
    """Trade rows of the complete episodes of a collapsed table (see ``collapse_episodes``).

    ``columns`` are the event columns to fill, in output order. Used both on
    a fresh collapse and on an episode table kept up to date by a stream.
    """
    c = complete(collapsed)
    others = list(columns)
    profit = profit_pct(buy_price(), sell_price())
    return c.select(
        F.col("row_order"),
        *[filled(x, fill_order).alias(x) for x in others],
        buy_price().alias("Buy_Price"),
        profit.alias("Profit_Pct"),
        win_label(profit, threshold).alias("Target_Profit"),
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key (NULL keys compare equal).

    A grouped ``min_by`` of the whole row: it combines map-side, so a hot key
    is reduced before the shuffle instead of being sorted in one task.
    """
    cols = df.columns
    picked = df.groupBy(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_row")
    )
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def drop_listed(df: DataFrame, names: Sequence[str] = DROP_COLUMNS) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns with no value in any row (a one-row aggregate)."""
    if not df.columns:
        return []
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"_n{i}"] == 0]


def build_trades(
    events: DataFrame,
    order_col: str = "event_id",
    keys: Sequence[str] = EPISODE_KEYS,
    drop_empty: bool = True,
    drop_columns: Sequence[str] = DROP_COLUMNS,
    threshold: float = WIN_THRESHOLD,
    dedup_keys: Sequence[str] = ("Ticker", "Detect_Date"),
    checkpoint: bool = True,
) -> DataFrame:
    """The labelled trade table from stage events.

    Complete episodes are labelled; unlabelled rows are dropped; columns with
    no value in any labelled episode are dropped (found before the dedup,
    so a column may survive and still end up empty); the first trade per
    ticker and date is kept; the bookkeeping and exit columns are dropped.
    ``drop_empty=False`` keeps every column, for tables that must keep a
    fixed schema. With no complete episode the result is empty.

    Finding empty columns needs an action; with ``checkpoint`` the labelled
    episodes are checkpointed first, so the aggregation runs once and the
    lineage is cut in the session's checkpoint folder.
    """
    trades = labelled_episodes(events, order_col, keys, threshold=threshold).filter(
        F.col("Target_Profit").isNotNull()
    )
    if drop_empty and checkpoint:
        ensure_checkpoint_dir(trades.sparkSession)
        trades = trades.checkpoint(eager=True)
    if drop_empty:
        empty = empty_columns(trades)
        if len(empty) < len(trades.columns):  # else there are no rows
            trades = trades.drop(*empty)
    deduped = first_per_key(trades, [k for k in dedup_keys if k in trades.columns], "row_order")
    return drop_listed(deduped, drop_columns)
