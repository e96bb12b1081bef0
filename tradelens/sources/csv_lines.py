"""Raw CSV exports, kept line by line, parsed into typed stage events.

The ``pending_files`` table holds every text line of every exported CSV
file (``file_path``, ``line_no``, ``line``). Files differ in which columns
they carry and in their order, so each data line is matched to its own
file's header line and values are placed by header name.

Parsing is a handful of DataFrame steps, all JVM-side:

1. clean each line (a byte-order mark before the header, one trailing
   carriage return);
2. split each line at commas outside double quotes and strip enclosing
   quotes;
3. join data lines to their file's header (one row per file, so adaptive
   execution broadcasts it at run time when it is small);
4. look up each target column's position in the header and type the text,
   checking numbers against a decimal/exponent pattern first so that a
   bad value is reported, not silently turned into null.

Lines are never grouped per file, so one huge file spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.columns import CSV_EVENT_SCHEMA
from tradelens.functions.ranking import positions

# Text that means a missing value, besides the empty field.
NULL_TOKENS = ["", "NA", "nan", "NaN", "null"]

# A number in decimal or exponent notation, and nothing after it (``$`` would allow a line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"

# Marks the commas to split at; a bare comma stays text.
_SPLIT = "\x00,"

EVENT_COLUMNS = [f.name for f in CSV_EVENT_SCHEMA.fields]


@dataclass
class ParsedLines:
    """Every data line, classified: ``good`` rows, ``bad`` lines with a reason, and counts."""

    good: DataFrame
    bad: DataFrame
    lines: DataFrame


def _clean_line(line: Column, line_no: Column) -> Column:
    no_cr = F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split at commas outside quotes, enclosing quotes removed.

    A comma is outside if an even number of double quotes follows it, so the
    stretches between quotes alternate, counted from the end of the line.
    """

    def marked(stretches: Column) -> Column:
        outside = F.transform(
            stretches, lambda p, i: F.when((F.size(stretches) - i) % 2 == 1, F.replace(p, F.lit(","), F.lit(_SPLIT))).otherwise(p)
        )
        return F.array_join(outside, '"')

    # As the argument of a function, the stretches are found once and not again for each of them.
    text = F.get(F.transform(F.array(F.split(line, '"', -1)), marked), F.lit(0))
    parts = F.split(text, _SPLIT, -1)
    return F.transform(
        parts,
        lambda p: F.when(
            (F.length(p) >= 2) & p.startswith('"') & p.endswith('"'),
            p.substr(F.lit(2), F.length(p) - 2),
        ).otherwise(p),
    )


def _null_token(value: Column) -> Column:
    return value.isNull() | value.isin(*NULL_TOKENS)


def clean_lines(pending: DataFrame) -> DataFrame:
    """``file_path``, ``line_no`` and the cleaned text ``_text`` of every line."""
    return pending.select("file_path", "line_no", _clean_line(F.col("line"), F.col("line_no")).alias("_text"))


def header_rows(cleaned: DataFrame) -> DataFrame:
    """Each file's header fields, from its line 1."""
    return cleaned.filter(F.col("line_no") == 1).select("file_path", split_fields(F.col("_text")).alias("_header"))


def data_rows(cleaned: DataFrame) -> DataFrame:
    """Data lines (after line 1) with their split fields."""
    # Split before the header join: filters on the parsed result are pushed
    # down to just above the join, and must find the fields already computed.
    return cleaned.filter(F.col("line_no") > 1).withColumn("_fields", split_fields(F.col("_text")))


def classify_lines(pending: DataFrame) -> ParsedLines:
    """Parse ``pending_files`` lines into typed rows and quarantined bad lines.

    ``lines`` has one row per data line (line_no > 1) with ``status`` one of
    ``good``, ``bad`` or ``blank`` and ``reason`` for bad ones.
    """
    cleaned = clean_lines(pending)
    return classify_data(data_rows(cleaned), header_rows(cleaned))


def _whole_number(text: Column) -> Column:
    """The written number as a long, or NULL if it has a fraction or is out of range."""
    exact = text.try_cast("decimal(38,18)")
    whole = exact.try_cast("long")
    return F.when(whole.cast("decimal(38,18)") == exact, whole)


def field_texts(names: Sequence[str]) -> Column:
    """Each named column's text in a line joined to its header; missing values are null.

    One array expression keeps the plan small even when filters on the result
    are pushed below it.
    """

    def lookup(name: Column) -> Column:
        pos = F.array_position(F.col("_header"), name).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        return F.when(~_null_token(raw), raw)

    return F.transform(F.array(*[F.lit(n) for n in names]), lookup)


def classify_data(data: DataFrame, headers: DataFrame, schema: T.StructType = CSV_EVENT_SCHEMA) -> ParsedLines:
    """Classify data lines (from ``data_rows``) against file headers (from ``header_rows``).

    ``schema`` names the columns to read and their types: string, long or double.
    A line whose file has no header row is bad.
    """
    joined = data.join(headers, "file_path", "left")

    names = F.array(*[F.lit(f.name) for f in schema.fields])
    numeric = F.array(*[F.lit(not isinstance(f.dataType, T.StringType)) for f in schema.fields])
    whole = F.array(*[F.lit(isinstance(f.dataType, T.LongType)) for f in schema.fields])
    with_vals = joined.withColumn("_vals", field_texts(schema.names))
    first_bad = F.array_position(
        F.zip_with(
            F.col("_vals"),
            numeric,
            lambda v, is_num: F.coalesce(is_num & v.isNotNull() & ~v.rlike(NUMBER_PATTERN), F.lit(False)),
        ),
        True,
    ).cast("int")
    first_fraction = F.array_position(
        F.zip_with(F.col("_vals"), whole, lambda v, is_whole: is_whole & v.isNotNull() & _whole_number(v).isNull()), True
    ).cast("int")
    n_fields = F.size("_fields")
    n_header = F.size("_header")
    blank = F.trim(F.col("_text")) == ""
    reason = (
        F.when(blank, F.lit(None).cast("string"))
        .when(F.col("_header").isNull(), F.lit("no header line"))
        .when(
            n_fields != n_header,
            F.concat(
                F.lit("field count "), n_fields.cast("string"),
                F.lit(" differs from header's "), n_header.cast("string"),
            ),
        )
        .when(first_bad > 0, F.concat(F.lit("not a number: "), F.element_at(names, first_bad)))
        .when(first_fraction > 0, F.concat(F.lit("not a whole number: "), F.element_at(names, first_fraction)))
    )
    classified = with_vals.select(
        "file_path",
        "line_no",
        "_text",
        "_vals",
        F.when(blank, "blank").when(reason.isNotNull(), "bad").otherwise("good").alias("status"),
        reason.alias("reason"),
    )

    # Type the checked texts by position in the target column list.
    typed: list[Column] = []
    for i, field in enumerate(schema.fields):
        text = F.get(F.col("_vals"), i)
        if isinstance(field.dataType, T.StringType):
            value = text
        elif isinstance(field.dataType, T.LongType):
            value = _whole_number(text)
        else:
            value = text.try_cast("double")
        typed.append(value.alias(field.name))
    lines = classified.select(
        "file_path",
        "line_no",
        F.col("_text").alias("line"),
        "status",
        "reason",
        *typed,
    )
    return split_classified(lines, schema.names)


def split_classified(lines: DataFrame, columns: Sequence[str] = tuple(EVENT_COLUMNS)) -> ParsedLines:
    """Good and bad views over a classified line table (from ``classify_lines`` or read back)."""
    good = lines.filter(F.col("status") == "good").select("file_path", "line_no", *[_quoted(c) for c in columns])
    bad = lines.filter(F.col("status") == "bad").select("file_path", "line_no", "reason", "line")
    return ParsedLines(good=good, bad=bad, lines=lines)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def infer_columns(data: DataFrame, headers: DataFrame, text_columns: Sequence[str]) -> T.StructType:
    """Every column that a header names, as text or as a number.

    A column is a number if more than half of its values are, missing ones
    aside, over all lines with the right field count. Each task counts values
    and numbers per column, so files may disagree. Columns are in the order of
    the first file, by path, that names them.
    """
    each = headers.select(F.posexplode("_header").alias("at", "name"), "file_path")
    names = [r["name"] for r in each.groupBy("name").agg(F.min(F.struct("file_path", "at")).alias("first")).orderBy("first").collect()]
    lines = data.join(headers, "file_path").filter((F.size("_fields") == F.size("_header")) & (F.trim("_text") != ""))
    values = lines.select(F.posexplode(field_texts(names)).alias("at", "value")).filter("value IS NOT NULL")
    counts = values.groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").rlike(NUMBER_PATTERN)).alias("numbers"))
    numeric = {names[r["at"]] for r in counts.collect() if 2 * r["numbers"] > r["n"]} - set(text_columns)
    return T.StructType([T.StructField(n, T.DoubleType() if n in numeric else T.StringType()) for n in names])


def csv_scan(pending: DataFrame) -> DataFrame:
    """Typed rows of every good data line, keyed by file_path and line_no."""
    return classify_lines(pending).good


def with_row_order(rows: DataFrame) -> DataFrame:
    """Number rows from 1 in file_path, then line_no order, without one task per file."""
    ordered = positions(rows, ["file_path", "line_no"], name="row_order")
    return ordered.select("row_order", *rows.columns)


def require_files(pending: DataFrame) -> None:
    """Fail when there is no input line at all."""
    if pending.select("file_path").limit(1).count() == 0:
        raise FileNotFoundError("no CSV file to read: the pending files table is empty")


def csv_glob_union(pending: DataFrame) -> DataFrame:
    """All files' good rows stacked in file_path, line_no order, columns aligned by header name."""
    require_files(pending)
    return with_row_order(csv_scan(pending))


def line_counts(parsed: ParsedLines) -> DataFrame:
    """Counts of good, bad and blank data lines."""
    return parsed.lines.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
