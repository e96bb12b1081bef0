"""Columns that no list names are found in raw CSV files, typed and screened."""

import pytest
from pyspark.sql import functions as F

from tradelens.plans.csv_screening import screen_csv_columns
from tradelens.sources.csv_lines import clean_lines, data_rows, header_rows, infer_columns

LINES = "line_id long, file_path string, line_no long, line string"


def lines_of(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LINES)


def test_types_follow_the_values_of_all_files(spark):
    files = {
        "b.csv": ["Ticker,half,More.Than,empty", "1,2,3,", "2,x,4,NA", "3,y,z,nan", "bad,1,1"],
        "a.csv": ["more.than,Ticker", "x,7"],
        "c.csv": ["half,Ticker", "5,1"],
    }
    cleaned = clean_lines(lines_of(spark, files))
    found = infer_columns(data_rows(cleaned), header_rows(cleaned), ["Ticker"])
    kinds = [(f.name, f.dataType.typeName()) for f in found.fields]
    assert kinds == [("more.than", "string"), ("Ticker", "string"), ("half", "string"), ("More.Than", "double"), ("empty", "string")]


def test_renaming_a_column_renames_its_rows_only(spark, sf01, tmp_path):
    pending = spark.read.parquet(f"{sf01}/pending_files.parquet")

    def screened(name, folder):
        header = F.when(F.col("line_no") == 1, F.replace("line", F.lit("Volume_Ratio"), F.lit(name))).otherwise(F.col("line"))
        rows = screen_csv_columns(pending.withColumn("line", header), str(tmp_path / folder)).collect()
        return {tuple("Volume_Ratio" if v == name else v for v in r) for r in rows}

    first = screened("Volume_Ratio", "one")
    assert first == screened("x.y", "two") and len({r[0] for r in first}) == 18
    assert spark.read.parquet(str(tmp_path / "one" / "quarantine")).count() > 0


def test_no_file_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        screen_csv_columns(lines_of(spark, {"a": ["x"]}).limit(0), str(tmp_path))
