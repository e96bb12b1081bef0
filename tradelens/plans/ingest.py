"""Ingest raw CSV exports: typed stage events, a quarantine of bad lines, and line counts.

Outputs go under one folder, each replaced as a whole on every run:

- ``events``: good lines, typed, with ``row_order`` (file_path, line_no order);
- ``quarantine``: bad lines with file_path, line_no, reason and the text;
- ``line_counts``: good, bad and blank line counts.

The returned DataFrame reads the written events back, so later steps start
from files rather than from the parsing lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tradelens.sources.csv_lines import (
    classify_lines,
    line_counts,
    require_files,
    split_classified,
    with_row_order,
)

log = logging.getLogger(__name__)


def ingest_pending_csv(pending: DataFrame, output_dir: str) -> DataFrame:
    """Parse, quarantine and write; return the written typed events."""
    require_files(pending)
    spark = pending.sparkSession
    parsed = classify_lines(pending)
    # Parse once; the three outputs below all read this written table.
    lines_path = f"{output_dir}/parsed_lines"
    parsed.lines.write.mode("overwrite").parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    written = split_classified(lines)
    with_row_order(written.good).write.mode("overwrite").parquet(f"{output_dir}/events")
    written.bad.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    line_counts(written).write.mode("overwrite").parquet(f"{output_dir}/line_counts")
    counts = {r["status"]: r["lines"] for r in spark.read.parquet(f"{output_dir}/line_counts").collect()}
    log.info(
        "CSV ingest: %d good, %d bad, %d blank lines",
        counts.get("good", 0),
        counts.get("bad", 0),
        counts.get("blank", 0),
    )
    return spark.read.parquet(f"{output_dir}/events")
