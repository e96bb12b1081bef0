"""A CSV stream in several batches: data before its header, and a last file without one."""

from tradelens.columns import PENDING_FILES_SCHEMA
from tradelens.sources.csv_lines import classify_lines, csv_glob_union
from tradelens.streaming.csv_stream import stream_csv_ingest

HEADER = "Ticker,Filter_Group_Id,Detect_Price"
BATCHES = [
    [("late.csv", 2, "K1,1,2.5"), ("late.csv", 3, "K1,2.5,1")],
    [("late.csv", 1, HEADER), ("b.csv", 1, HEADER), ("b.csv", 2, "K2,3.0,x"), ("b.csv", 3, "K2,4e0,7")],
    [("none.csv", 2, "K3,1,1")],
]


def test_batches_with_stops_give_the_batch_result(spark, tmp_path):
    folder, out, n = str(tmp_path / "in"), str(tmp_path / "out"), 0
    for batch in BATCHES:
        rows = [(n + i, *line) for i, line in enumerate(batch)]
        n += len(rows)
        spark.createDataFrame(rows, PENDING_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        streamed = stream_csv_ingest(spark, folder, "*.parquet", out)
    pending = spark.read.parquet(folder)
    assert sorted(streamed.collect()) == sorted(csv_glob_union(pending).collect())
    assert [(r.file_path, r.Filter_Group_Id) for r in streamed.orderBy("row_order").collect()] == [("b.csv", 4), ("late.csv", 1)]
    bad = {(r.file_path, r.line_no): r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {(r.file_path, r.line_no): r.reason for r in classify_lines(pending).bad.collect()}
    assert bad == {
        ("late.csv", 3): "not a whole number: Filter_Group_Id",
        ("b.csv", 2): "not a number: Detect_Price",
        ("none.csv", 2): "no header line",
    }
