"""Readers for the study's Parquet tables.

Each reader takes the folder that holds the tables and turns NaN into NULL on entry, so that every
operator downstream sees one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.columns import (
    PENDING_FILES_SCHEMA,
    SIGNAL_SCORES_SCHEMA,
    STAGE_SIGNALS_SCHEMA,
)
from tradelens.functions.nulls import nan_to_null


#: The most that a stream reads per micro-batch, unless a single file is larger.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder and file name pattern by which a stream finds a table: a single file, or a folder of files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), "*"
    return data_dir, f"{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one Parquet table, NaN turned into NULL."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return nan_to_null(reader.parquet(table_path(data_dir, name)))


def read_stage_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged signal detections: one row per detected stage of an episode."""
    return read_table(spark, data_dir, "stage_signals", STAGE_SIGNALS_SCHEMA)


def read_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trades from earlier builds, with the columns that the table itself has."""
    return read_table(spark, data_dir, "trade_history")


def read_trade_history_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table with NaN and NULL kept apart."""
    return spark.read.parquet(table_path(data_dir, "trade_history"))


def read_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score log: one predicted win probability per model, trade and scoring run."""
    return read_table(spark, data_dir, "signal_scores", SIGNAL_SCORES_SCHEMA)


def read_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports of stage events, one row per text line."""
    return spark.read.schema(PENDING_FILES_SCHEMA).parquet(table_path(data_dir, "pending_files"))
