"""Raw CSV lines ingested as a stream into typed stage events and a quarantine.

A data line needs only its own file's header (line 1) to be parsed. Each
micro-batch therefore:

1. logs its header lines (one per file) under its batch id;
2. takes its data lines plus the lines still waiting from the previous
   batch, and parses those whose file header has arrived by now;
3. logs the parsed lines (good, bad or blank) and the lines still waiting.

Every output is a partition of its batch id, replaced if the batch is
replayed, and a batch reads only committed earlier batches, so a restart
from the checkpoint gives the same result. When the stream has consumed
everything, lines whose file never sent a header are quarantined, and the
typed events are numbered in file_path, line_no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.columns import PENDING_FILES_SCHEMA
from tradelens.sources.csv_lines import (
    CSV_EVENT_SCHEMA,
    EVENT_COLUMNS,
    ParsedLines,
    classify_data,
    clean_lines,
    data_rows,
    header_rows,
    require_files,
    split_classified,
    with_row_order,
)
from tradelens.sources.tables import BATCH_BYTES


def read_line_stream(spark: SparkSession, folder: str, file_pattern: str = "*", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Raw CSV lines as a stream of the Parquet files in ``folder`` matching ``file_pattern``."""
    return (
        spark.readStream.schema(PENDING_FILES_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("pathGlobFilter", file_pattern)
        .parquet(folder)
    )


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# Each file's header fields, as logged per batch.
HEADERS_SCHEMA = "file_path string, _header array<string>, batch_id bigint"

# Lines waiting for their file's header, and parsed lines, as logged per batch.
WAITING_SCHEMA = "file_path string, line_no bigint, _text string, _fields array<string>, batch_id bigint"
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        *CSV_EVENT_SCHEMA.fields,
        T.StructField("batch_id", T.LongType()),
    ]
)


class CsvIngestState:
    """The folders of one streaming ingest run."""

    def __init__(self, output_dir: str):
        self.headers = f"{output_dir}/headers"
        self.parsed = f"{output_dir}/parsed_lines"
        self.waiting = f"{output_dir}/waiting"
        self.checkpoint = f"{output_dir}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_lines(batch)
        _write_partition(header_rows(cleaned), self.headers, batch_id)
        headers = (
            spark.read.schema(HEADERS_SCHEMA)
            .parquet(self.headers)
            .filter(F.col("batch_id") <= batch_id)
            .groupBy("file_path")
            .agg(F.first("_header").alias("_header"))
        )
        data = data_rows(cleaned)
        if batch_id > 0:
            data = data.unionByName(self._waiting_of(spark, batch_id - 1))
        known = headers.select("file_path")
        ready = data.join(known, "file_path", "left_semi")
        still_waiting = data.join(known, "file_path", "left_anti")
        parsed = classify_data(ready, headers)
        _write_partition(parsed.lines, self.parsed, batch_id)
        _write_partition(still_waiting, self.waiting, batch_id)

    def _waiting_of(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return (
            spark.read.schema(WAITING_SCHEMA)
            .parquet(self.waiting)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def final(self, spark: SparkSession) -> ParsedLines:
        """All parsed lines, plus lines whose file never sent a header, quarantined."""
        lines = spark.read.schema(LINES_SCHEMA).parquet(self.parsed)
        # A last batch may hold only waiting lines, or only parsed ones.
        waiting = spark.read.schema(WAITING_SCHEMA).parquet(self.waiting)
        last = lines.select("batch_id").unionByName(waiting.select("batch_id")).agg(F.max("batch_id")).first()[0]
        lines = lines.drop("batch_id")
        if last is not None:
            orphans = self._waiting_of(spark, last)
            no_headers = spark.createDataFrame([], "file_path string, _header array<string>")
            lines = lines.unionByName(classify_data(orphans, no_headers).lines)
        return split_classified(lines)


def stream_csv_ingest(spark: SparkSession, folder: str, file_pattern: str, output_dir: str) -> DataFrame:
    """Run the stream over the matching files of ``folder``; write and return the typed events.

    The quarantine of bad lines is written to ``output_dir/quarantine``.
    """
    require_files(spark.read.schema(PENDING_FILES_SCHEMA).option("pathGlobFilter", file_pattern).parquet(folder))
    state = CsvIngestState(output_dir)
    query = (
        read_line_stream(spark, folder, file_pattern)
        .writeStream.foreachBatch(state.process)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    parsed = state.final(spark)
    parsed.bad.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    with_row_order(parsed.good).write.mode("overwrite").parquet(f"{output_dir}/events")
    return spark.read.parquet(f"{output_dir}/events").select("row_order", "file_path", "line_no", *EVENT_COLUMNS)
