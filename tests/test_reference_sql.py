"""Queries with reference SQL give the same rows in Spark as the SQL gives in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tradelens.plans import jobs
from tradelens.sql.oracle import ORACLE_SQL

JOBS = {
    "stage_filter": jobs.stage_filter_job,
    "drop_null_target": jobs.drop_null_target_job,
    "table_shape": jobs.table_shape_job,
    "duplicate_count": jobs.duplicate_count_job,
    "missingness_win_rate": jobs.missingness_win_rate_job,
    "null_split": jobs.null_split_job,
    "dedup_first": jobs.dedup_first_job,
    "group_episodes": jobs.group_episodes_job,
    "complete_episodes": jobs.complete_episodes_job,
    "fill_zero": jobs.fill_zero_job,
    "select_features": jobs.select_features_job,
    "first_row_per_stage": jobs.first_row_per_stage_job,
    "trade_return": jobs.trade_return_job,
    "win_label": jobs.win_label_job,
    "drop_listed_columns": jobs.drop_listed_columns_job,
    "preview_rows": jobs.preview_rows_job,
}


def normalise(rows):
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, float):
                vals.append(None if math.isnan(v) else round(v, 9))
            elif isinstance(v, dt.datetime) and v.tzinfo is not None:
                vals.append(v.astimezone(dt.timezone.utc).replace(tzinfo=None))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for name in ("stage_signals", "trade_history", "signal_scores", "pending_files"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = normalise(tuple(r) for r in JOBS[name](spark, data_dir).collect())
    want = normalise(duckdb_rows(data_dir, ORACLE_SQL[name]))
    assert got == want
