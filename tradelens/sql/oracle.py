"""Reference SQL (DuckDB dialect) per query name, gathered from beside each query's code."""

from tradelens.operators.cleaning import (
    DEDUP_FIRST_SQL,
    DROP_NULL_TARGET_SQL,
    FILL_ZERO_SQL,
    NULL_SPLIT_SQL,
    SELECT_FEATURES_SQL,
)
from tradelens.operators.episodes import (
    COMPLETE_EPISODES_SQL,
    DROP_LISTED_COLUMNS_SQL,
    FIRST_ROW_PER_STAGE_SQL,
    GROUP_EPISODES_SQL,
    STAGE_FILTER_SQL,
    TRADE_RETURN_SQL,
    WIN_LABEL_SQL,
)
from tradelens.operators.profiling import (
    DUPLICATE_COUNT_SQL,
    MISSINGNESS_WIN_RATE_SQL,
    PREVIEW_ROWS_SQL,
    TABLE_SHAPE_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "stage_filter": STAGE_FILTER_SQL,
    "drop_null_target": DROP_NULL_TARGET_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "missingness_win_rate": MISSINGNESS_WIN_RATE_SQL,
    "null_split": NULL_SPLIT_SQL,
    "dedup_first": DEDUP_FIRST_SQL,
    "group_episodes": GROUP_EPISODES_SQL,
    "complete_episodes": COMPLETE_EPISODES_SQL,
    "fill_zero": FILL_ZERO_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "first_row_per_stage": FIRST_ROW_PER_STAGE_SQL,
    "trade_return": TRADE_RETURN_SQL,
    "win_label": WIN_LABEL_SQL,
    "drop_listed_columns": DROP_LISTED_COLUMNS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
}
