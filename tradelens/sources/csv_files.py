"""Real CSV files as a table of numbered text lines."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.ranking import positions


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Files with content that Spark's readers would skip, as they or a folder above them start with ``_`` or ``.``.

    Checksum files don't count.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(folder)
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for top in system.globStatus(pattern) or []:
        base = top.getPath().toUri().getPath()
        files = system.listFiles(top.getPath(), True)
        while files.hasNext():
            file = files.next()
            path = file.getPath().toUri().getPath()
            parts = path[len(base) :].strip("/").split("/") if path != base else [path.rsplit("/", 1)[-1]]
            if file.getLen() and any(p.startswith(("_", ".")) for p in parts) and not path.endswith(".crc"):
                found.append(path)
    return sorted(found)


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``file_path``, ``line_no`` from 1, ``line``.

    ``folder`` is an absolute path, a URI or a path pattern. ``file_path`` is
    relative to it (the whole path for a pattern). Large files are read in
    blocks; a line's number follows from its block's place in the file. Fails
    if a file's name or folder would hide it from Spark, rather than skip it.
    """
    if hidden := hidden_files(spark, folder):
        raise ValueError(f"{len(hidden)} files can't be read, rename them or their folders so that none starts with _ or a dot: {hidden[:10]}")
    base = urlparse(folder).path.rstrip("/") + "/"
    rows = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    at = F.instr(path, base)
    relative = F.when(at > 0, F.substring(path, at + len(base), F.length(path))).otherwise(path)
    lines = rows.select(
        relative.alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    return positions(lines, ["_block", "_row"], ["file_path"], name="line_no").select("file_path", "line_no", "line")
