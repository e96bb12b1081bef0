"""Screen every numeric column of raw CSV files, whatever the columns are called."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.columns import DROP_COLUMNS, PAIR_EXCLUDE, UNIVARIATE_EXCLUDE
from tradelens.operators.binning import univariate_all
from tradelens.operators.episodes import build_trades
from tradelens.sources.csv_lines import classify_data, clean_lines, data_rows, header_rows, infer_columns, require_files, with_row_order

TEXT_COLUMNS = ("Ticker", "Stage", "Detect_Date")
#: Columns that the trade build works with by name; all others get plain names meanwhile.
BUILD_COLUMNS = (*TEXT_COLUMNS, "Filter_Group_Id", "Detect_Price")


def screen_csv_columns(
    pending: DataFrame, output_dir: str, exclude: Sequence[str] = (*UNIVARIATE_EXCLUDE, *PAIR_EXCLUDE, *DROP_COLUMNS)
) -> DataFrame:
    """Build trades from raw CSV lines and summarise the quantile bins of every numeric column found.

    Types follow from the values, see ``infer_columns``. Writes the parsed
    lines and the quarantine of bad ones below ``output_dir``, replacing earlier
    output. Fails if there is no input, or if a column that trades need is absent.
    """
    require_files(pending)
    spark = pending.sparkSession
    cleaned = clean_lines(pending)
    data, headers = data_rows(cleaned), header_rows(cleaned)
    found = infer_columns(data, headers, TEXT_COLUMNS)
    if missing := set(BUILD_COLUMNS) - set(found.names):
        raise ValueError(f"no file has the columns {sorted(missing)}")
    parsed = classify_data(data, headers, found)
    # Names may hold dots or differ only in case, which Spark's own can't.
    plain = [n if n in BUILD_COLUMNS else f"column_{i}" for i, n in enumerate(found.names)]
    fixed = ["file_path", "line_no", "line", "status", "reason"]
    path = f"{output_dir}/lines"
    parsed.lines.toDF(*fixed, *plain).write.mode("overwrite").parquet(path)
    types = [T.StructField(p, f.dataType) for p, f in zip(plain, found.fields)]
    lines = spark.read.schema(T.StructType([T.StructField(c, T.LongType() if c == "line_no" else T.StringType()) for c in fixed] + types)).parquet(path)
    lines.filter("status = 'bad'").select("file_path", "line_no", "reason", "line").write.mode("overwrite").parquet(f"{output_dir}/quarantine")

    events = with_row_order(lines.filter("status = 'good'").select("file_path", "line_no", *plain))
    trades = build_trades(events.drop("file_path", "line_no"), order_col="row_order", drop_empty=False)
    screened = {
        p: f.name for p, f in zip(plain, found.fields) if isinstance(f.dataType, T.DoubleType) and f.name not in exclude and p in trades.columns
    }
    names = spark.createDataFrame(list(screened.items()), "feature string, name string")
    summary = univariate_all(trades, list(screened)).join(F.broadcast(names), "feature")
    return summary.select(F.col("name").alias("feature"), *[c for c in summary.columns if c not in ("feature", "name")])
