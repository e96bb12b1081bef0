"""The trade-table build as a batch job: read stage events, collapse, label, write.

The table is written with ``mode("overwrite")`` to the given folder and the
returned DataFrame reads the written files back, which also cuts the
lineage for anything computed from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.columns import TRADE_TABLE_COLUMNS, VALLEY_STAGE
from tradelens.operators.episodes import build_trades, drop_listed, first_per_key, label_collapsed, stage_field
from tradelens.plans.ingest import ingest_pending_csv
from tradelens.sources.csv_files import read_file_lines

log = logging.getLogger(__name__)


def write_trade_table(trades: DataFrame, output_path: str) -> DataFrame:
    """Write the trade table as Parquet, replacing earlier output, and read it back."""
    trades.write.mode("overwrite").parquet(output_path)
    return trades.sparkSession.read.parquet(output_path)


def build_trade_table(spark: SparkSession, events: DataFrame, output_path: str) -> DataFrame:
    """Build the labelled trade table from stage events and write it.

    Logs the input and output row counts.
    """
    n_in = events.count()
    trades = build_trades(events)
    written = write_trade_table(trades, output_path)
    n_out = written.count()
    log.info("trade table: %d stage events in, %d trades out, written to %s", n_in, n_out, output_path)
    return written


def fixed_schema_trades(events: DataFrame) -> DataFrame:
    """The trade table with every output column kept (none dropped for being empty)."""
    trades = build_trades(events, drop_empty=False)
    return trades.select(*[c for c in TRADE_TABLE_COLUMNS if c in trades.columns])


def trades_of_episodes(episodes: DataFrame) -> DataFrame:
    """The trade table from collapsed episodes, every trade-table column kept."""
    columns = [c for c in episodes.schema[stage_field(VALLEY_STAGE)].dataType.names if c != "event_id"]
    trades = label_collapsed(episodes, columns).filter(F.col("Target_Profit").isNotNull())
    deduped = drop_listed(first_per_key(trades, ["Ticker", "Detect_Date"], "row_order"))
    return deduped.select(*[c for c in TRADE_TABLE_COLUMNS if c in deduped.columns])


def csv_folder_to_trades(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Build the labelled trade table from all raw CSV files below a folder (or matching a path pattern).

    Writes the typed events, the quarantined lines and the ``trades`` below
    ``output_dir``, each replacing earlier output, and logs the counts of
    files, input rows and trades. Fails if there is no file. Every column is
    kept, even one without a value.
    """
    events = ingest_pending_csv(read_file_lines(spark, folder), output_dir)
    trades = build_trades(events.drop("file_path", "line_no"), order_col="row_order", drop_empty=False)
    written = write_trade_table(trades, f"{output_dir}/trades")
    files, rows = events.agg(F.count_distinct("file_path"), F.count(F.lit(1))).first()
    log.info("%d files with %d good rows in, %d trades out, written to %s", files, rows, written.count(), output_dir)
    return written


#: Stands for a quoted empty field while reading, so that it stays apart from NULL, an unquoted one.
_QUOTED_EMPTY = "\x01"


def write_trade_csv(trades: DataFrame, output_path: str) -> None:
    """Write trades as CSV with a header, no index, NULL as an empty field, replacing earlier output.

    Doubles are written with their shortest round-trip text, and
    +-Infinity as ``Infinity``/``-Infinity``; timestamps in the session time zone.
    """
    text = trades.select(*[F.col(f.name).cast("string").alias(f.name) for f in trades.schema.fields])
    (
        text.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(output_path)
    )


def read_trade_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written trade CSV folder back with the given types."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _QUOTED_EMPTY)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(",".join(f"`{f.name}` string" for f in schema.fields))
        .csv(path)
    )
    return raw.select(
        *[
            (
                F.col(f.name).cast(f.dataType)
                if f.dataType.typeName() != "string"
                else F.when(F.col(f.name) == _QUOTED_EMPTY, "").otherwise(F.col(f.name))
            ).alias(f.name)
            for f in schema.fields
        ]
    )
