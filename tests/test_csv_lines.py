"""Raw CSV parsing checked against a plain-Python parser of the same rules."""

import math
import re

from pyspark.sql import functions as F

from tradelens.columns import PENDING_FILES_SCHEMA
from tradelens.sources import csv_lines
from tradelens.sources.tables import read_pending_files

NULLS = {"", "NA", "nan", "NaN", "null"}
NUMBER = re.compile(csv_lines.NUMBER_PATTERN)


def split_line(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def brute_force(rows):
    """Good rows keyed by (file_path, line_no), each a dict of typed values."""
    files = {}
    for line_id, path, no, text in rows:
        files.setdefault(path, {})[no] = text
    out = {}
    for path, lines in files.items():
        header = None
        if 1 in lines:
            h = lines[1]
            h = h[:-1] if h.endswith("\r") else h
            h = h[1:] if h.startswith("﻿") else h
            header = split_line(h)
        for no, text in lines.items():
            if no == 1:
                continue
            t = text[:-1] if text.endswith("\r") else text
            if t.strip() == "" or header is None:
                continue
            fields = split_line(t)
            if len(fields) != len(header):
                continue
            row, bad = {}, False
            for f in csv_lines.CSV_EVENT_SCHEMA.fields:
                raw = fields[header.index(f.name)] if f.name in header else None
                val = None if raw is None or raw in NULLS else raw
                if val is not None and f.dataType.typeName() != "string":
                    if not NUMBER.match(val):
                        bad = True
                        break
                    val = int(float(val)) if f.dataType.typeName() == "long" else float(val)
                row[f.name] = val
            if not bad:
                out[(path, no)] = row
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=0) or a == b
    return a == b


# Made-up CSV text for the test: reordered headers, quotes with commas,
# a byte-order mark, carriage returns, null tokens, bad lines and blanks.
LINES = [
    (1, "a.csv", 1, "﻿Ticker,Stage,RSI,Detect_Price,Memo\r"),
    (2, "a.csv", 2, 'K1,1st_RSI,30.5,"1,000",plain\r'),
    (3, "a.csv", 3, 'K2, 3rd_VALLEY ,NA,12.25,"quoted, memo"'),
    (4, "a.csv", 4, "K3,4th_EXIT,abc,1.0,x"),
    (5, "a.csv", 5, "K4,2nd_BB,1e-3"),
    (6, "a.csv", 6, ""),
    (7, "a.csv", 7, "K5,OTHER,nan,-.5e2,null"),
    (8, "b.csv", 1, "Stage,Ticker,Filter_Group_Id,Volume_Ratio"),
    (9, "b.csv", 2, "4th_EXIT ,k6,7,NaN"),
    (10, "b.csv", 3, "3rd_VALLEY,K7,8.0,inf"),
    (11, "c.csv", 2, "no,header,here"),
]


def test_parsed_rows_match_plain_parser(spark):
    pending = spark.createDataFrame(LINES, PENDING_FILES_SCHEMA)
    got = {(r["file_path"], r["line_no"]): r.asDict() for r in csv_lines.csv_scan(pending).collect()}
    want = brute_force(LINES)
    assert set(got) == set(want)
    for key, row in want.items():
        for name, value in row.items():
            assert same(got[key][name], value), (key, name, got[key][name], value)


def test_bad_lines_have_reasons_and_blank_lines_are_counted(spark):
    pending = spark.createDataFrame(LINES, PENDING_FILES_SCHEMA)
    parsed = csv_lines.classify_lines(pending)
    bad = {(r["file_path"], r["line_no"]): r["reason"] for r in parsed.bad.collect()}
    assert set(bad) == {("a.csv", 2), ("a.csv", 4), ("a.csv", 5), ("b.csv", 3), ("c.csv", 2)}
    assert bad[("a.csv", 2)] == "not a number: Detect_Price"
    assert bad[("a.csv", 4)] == "not a number: RSI"
    assert bad[("a.csv", 5)] == "field count 3 differs from header's 5"
    assert bad[("c.csv", 2)] == "no header line"
    counts = {r["status"]: r["lines"] for r in csv_lines.line_counts(parsed).collect()}
    assert counts == {"good": 3, "bad": 5, "blank": 1}


def test_union_numbers_rows_in_path_order(spark):
    pending = spark.createDataFrame(LINES, PENDING_FILES_SCHEMA)
    rows = csv_lines.csv_glob_union(pending).orderBy("row_order").collect()
    keys = [(r["file_path"], r["line_no"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["row_order"] for r in rows] == list(range(1, len(rows) + 1))


def test_union_fails_without_files(spark):
    empty = spark.createDataFrame([], PENDING_FILES_SCHEMA)
    try:
        csv_lines.csv_glob_union(empty)
    except FileNotFoundError:
        return
    raise AssertionError("expected a failure on empty input")


def test_odd_table_matches_plain_parser(spark, odd_dir):
    pending = read_pending_files(spark, odd_dir)
    raw = [tuple(r) for r in pending.select("line_id", "file_path", "line_no", "line").collect()]
    want = brute_force(raw)
    got = {(r["file_path"], r["line_no"]): r.asDict() for r in csv_lines.csv_scan(pending).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for name, value in row.items():
            assert same(got[key][name], value), (key, name)


def test_lines_with_very_many_quotes_are_split(spark):
    lines = ['"a",' * 50_000 + "b", '"' * 100_000 + ",c", 'x,"y,z",\'', "", ","]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    found = {r.i: r.fields for r in rows.select("i", csv_lines.split_fields(F.col("line")).alias("fields")).collect()}
    assert found == {i: split_line(line) for i, line in enumerate(lines)}


def test_only_one_carriage_return_ends_a_number(spark):
    lines = [("f.csv", 1, "Ticker,RSI"), ("f.csv", 2, "A,1.5\r"), ("f.csv", 3, "A,1.5\r\r")]
    parsed = csv_lines.classify_lines(spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], PENDING_FILES_SCHEMA))
    assert [(r.line_no, r.RSI) for r in parsed.good.collect()] == [(2, 1.5)]
    assert [(r.line_no, r.reason) for r in parsed.bad.collect()] == [(3, "not a number: RSI")]
