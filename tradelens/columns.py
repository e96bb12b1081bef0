"""Column names, stage names and explicit schemas of the signal study.

Every operator takes column names as parameters; the values here are the
defaults of the study and the names its tables use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Episode key of the stage events: one episode per ticker and filter group.
EPISODE_KEYS = ("Ticker", "Filter_Group_Id")

# The four named stages, in the order an episode passes through them.
RSI_STAGE = "1st_RSI"
BB_STAGE = "2nd_BB"
VALLEY_STAGE = "3rd_VALLEY"
EXIT_STAGE = "4th_EXIT"
STAGES = (RSI_STAGE, BB_STAGE, VALLEY_STAGE, EXIT_STAGE)

# A trade wins when its return in percent reaches this value.
WIN_THRESHOLD = 5.0

# Target label and return columns of the trade table.
TARGET = "Target_Profit"
PROFIT = "Profit_Pct"
BUY_PRICE = "Buy_Price"

# The 18 model features: eight RSI, six Bollinger-band, four candle and volume.
FEATURES = (
    "RSI",
    "Prev_RSI",
    "RSI_Diff",
    "RSI_Drop_Pct",
    "RSI_Depth",
    "RSI_Down_Streak",
    "RSI_Rank20",
    "RSI_Zscore20",
    "BB_Days",
    "BB_Close_Ratio",
    "BB_Touch_Ratio",
    "BB_Width",
    "BB_Position",
    "BB_Width_Zscore20",
    "Lower_Shadow_Pct",
    "Volume_Ratio",
    "Valley_Body_Pct",
    "Volume_Zscore20",
)

# Bookkeeping and exit columns dropped from the trade table.
DROP_COLUMNS = (
    "Exit_Dist_Pct",
    "Upper_Shadow_Pct",
    "Filter_Group_Id",
    "Filter_Target_Index",
    "Group_Id",
)

# Numeric columns left out of single-feature screening (label, outcome, prices, position).
UNIVARIATE_EXCLUDE = (
    "Target_Profit",
    "Profit_Pct",
    "Buy_Price",
    "Filter_Relative_Pos",
    "Detect_Price",
    "Last_Price",
)

# Numeric columns left out of the feature-pair sweep (label and outcome only).
PAIR_EXCLUDE = ("Target_Profit", "Profit_Pct")

# Bollinger features whose quintile win rates the model reports show.
BB_REPORT_FEATURES = ("BB_Position", "BB_Width", "BB_Close_Ratio", "BB_Touch_Ratio")

# Features compared between the best-scored segment and all test trades.
SEGMENT_FEATURES = ("Volume_Ratio", "BB_Width", "Lower_Shadow_Pct")

# Shares of the best-scored test trades whose win rate the reports show.
TOP_FRACTIONS = (0.1, 0.2, 0.3, 0.5)

STAGE_SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Filter_Group_Id", T.LongType()),
        T.StructField("Stage", T.StringType()),
        T.StructField("Detect_Date", T.StringType()),
        T.StructField("Detect_Price", T.DoubleType()),
        T.StructField("Last_Price", T.DoubleType()),
        T.StructField("Filter_Target_Index", T.LongType()),
        T.StructField("Filter_Relative_Pos", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("Exit_Dist_Pct", T.DoubleType()),
        T.StructField("Upper_Shadow_Pct", T.DoubleType()),
        T.StructField("Signal_Note", T.StringType()),
    ]
)

TRADE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Detect_Date", T.StringType()),
        T.StructField("Stage", T.StringType()),
        T.StructField("Detect_Price", T.DoubleType()),
        T.StructField("Last_Price", T.DoubleType()),
        T.StructField("Filter_Relative_Pos", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("Buy_Price", T.DoubleType()),
        T.StructField("Profit_Pct", T.DoubleType()),
        T.StructField("Target_Profit", T.IntegerType()),
    ]
)

SIGNAL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_ts", T.TimestampType()),
    ]
)

PENDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed columns of a raw stage-event CSV export, in output order.
CSV_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Ticker", T.StringType()),
        T.StructField("Filter_Group_Id", T.LongType()),
        T.StructField("Stage", T.StringType()),
        T.StructField("Detect_Date", T.StringType()),
        T.StructField("Detect_Price", T.DoubleType()),
        T.StructField("Last_Price", T.DoubleType()),
        T.StructField("Filter_Target_Index", T.LongType()),
        T.StructField("Filter_Relative_Pos", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("Exit_Dist_Pct", T.DoubleType()),
        T.StructField("Upper_Shadow_Pct", T.DoubleType()),
        T.StructField("Memo", T.StringType()),
    ]
)

# Output columns of the trade table built from stage events.
TRADE_TABLE_COLUMNS = (
    "row_order",
    "source_file",
    "ingest_ts",
    "Ticker",
    "Stage",
    "Detect_Date",
    "Detect_Price",
    "Last_Price",
    "Filter_Relative_Pos",
    *FEATURES,
    "Signal_Note",
    "Buy_Price",
    "Profit_Pct",
    "Target_Profit",
)
