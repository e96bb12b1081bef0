"""Find credentials: known shapes, and strings that pass tests of randomness.

Three patterns find assignments, access keys and long hexadecimal runs. Other
long strings that mix letters and digits, or capitals and small letters, are
tested as what they seem to encode (hexadecimal, base 32, letters and digits,
letters, or base 64). A generated
secret uses its alphabet evenly and without order. Three tests look for the
opposite: a chi-squared test of symbol counts, a runs test around the middle
of the alphabet, and a test of the correlation between neighbours. In strings of
letters only, the second test compares the numbers of capitals and small letters.

Every string starts out as a secret, and the tests can show it to be readable.
Benjamini-Hochberg thresholds, one per class of lengths because short strings
show little, bound the share of true secrets among those called readable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.joins import attach_one_row
from tradelens.llm.tables import before_each, let, whole_rows, written

ASSIGN = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "random"]

#: Equals signs belong to a candidate only as padding at its end, and count towards its 20 characters.
_SYMBOL, _PADDING = "[A-Za-z0-9+/_-]", "={1,6}(?![A-Za-z0-9+/_=-])"
CANDIDATE = f"{_SYMBOL}{{20,}}(?:{_PADDING})?|(?=[A-Za-z0-9+/_=-]{{20}}){_SYMBOL}{{18,19}}{_PADDING}"
#: Encodings from the narrowest alphabet to the widest, in alphabet order.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
#: Lower ends of the classes of lengths.
LENGTHS = (20, 32, 48, 96)
#: P-values are kept as whole tenths of -log10, up to this many.
FINEST = 300


def _matches(text: Column, pattern: str) -> Column:
    """Every match as a struct of ``start``, ``end`` and ``value``; positions count characters."""

    def walk(gaps: Column) -> Column:
        found = F.zip_with(
            F.slice(gaps, F.lit(1), F.size(gaps) - 1),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value")),
        )
        return let(found, placed)

    def placed(found: Column) -> Column:
        ends = before_each(F.transform(found, lambda m: m["gap"] + m["length"]), lambda a, b: a + b)

        def place(m: Column, end: Column) -> Column:
            start = end + m["gap"]
            return F.struct(start.alias("start"), (start + m["length"]).alias("end"), m["value"].alias("value"))

        return F.zip_with(found, ends, place)

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), let(F.split(text, pattern, -1), walk)).otherwise(empty)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to about seven places (a rational approximation)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    terms = F.array(*map(F.lit, (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)))
    poly = F.aggregate(terms, F.lit(0.0), lambda total, c: (total + c) * t)
    above = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * poly
    return F.abs(F.when(z < 0, 1.0).otherwise(0.0) - above)


def _randomness(value: Column, alphabet: Column) -> Column:
    """Smallest p-value of the three tests, times three: low if the string isn't random."""
    k, n = F.length(alphabet), F.length(value)
    symbols = F.split(value, "")
    squares = F.aggregate(
        F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2))
    )
    chi = F.greatest(squares * k / n - n, F.lit(0.0))
    spare = 2 / (9 * (k - 1))
    uneven = (F.pow(chi / (k - 1), F.lit(1 / 3)) - (1 - spare)) / F.sqrt(spare)

    def runs(sides: Column) -> Column:
        high = F.length(F.replace(sides, F.lit("0"), F.lit("")))
        changes = (2 * n - F.length(F.replace(sides, F.lit("01"), F.lit(""))) - F.length(F.replace(sides, F.lit("10"), F.lit("")))) / 2
        twice = 2.0 * high * (n - high)
        spread = F.sqrt(F.greatest(twice * (twice - n) / (n * n * (n - 1.0)), F.lit(1e-9)))
        order = F.when(twice == 0, 0.0).otherwise(F.abs(changes - twice / n) / spread)
        # Joined words have few capitals, which shows more than the order of capitals and small letters.
        return F.when(alphabet == ALPHABETS["letters"], F.abs(2 * high - n) / F.sqrt(n)).otherwise(order)

    low = F.floor(k / 2).cast("int")
    halves = F.concat(F.repeat(F.lit("0"), low), F.repeat(F.lit("1"), k - low))
    order = let(F.call_function("translate", value, alphabet, halves), runs)

    places = F.transform(symbols, lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    products = let(places, lambda x: F.zip_with(F.slice(x, F.lit(1), n - 1), F.slice(x, F.lit(2), n - 1), lambda a, b: a * b))
    related = F.abs(F.aggregate(products, F.lit(0.0), lambda s, x: s + x)) / ((k * k - 1) / 12 * F.sqrt(n - 1.0))

    # The first test has one tail and the others two; all count three times.
    tails = F.transform(F.array(uneven, order, related), lambda z, i: F.when(i == 0, 3.0).otherwise(6.0) * _tail(z))
    return F.least(F.lit(1.0), F.array_min(tails))


def _tested(found: Column) -> Column:
    """Strings with letters and digits, or with capitals after small letters, with their class of lengths and p-value."""

    def tenths(value: Column, alphabet: Column) -> Column:
        p = F.greatest(_randomness(value, alphabet), F.lit(1e-300))
        # Without an alphabet there is no p-value; least() and greatest() would pass over the null.
        return F.when(alphabet.isNotNull(), F.least(F.lit(FINEST), F.floor(-10 * F.log10(p))).cast("int"))

    def one(m: Column) -> Column:
        def parts(value: Column) -> Column:
            fits = [F.when(F.translate(value, a, "") == "", F.lit(a)) for a in ALPHABETS.values()]
            fine = let(F.coalesce(*fits), lambda alphabet: tenths(value, alphabet))
            size = sum([(F.length(value) >= n).cast("int") for n in LENGTHS], F.lit(0))
            return F.struct(m["start"].alias("start"), m["end"].alias("end"), size.alias("size"), fine.alias("p10"))

        return let(F.rtrim(m["value"], F.lit("=")), parts)

    def is_mixed(m: Column) -> Column:
        value = m["value"]
        return F.rlike(value, F.lit("[a-z][A-Z]")) | F.rlike(value, F.lit("[0-9]")) & F.rlike(value, F.lit("[A-Za-z]"))

    mixed = F.filter(found, is_mixed)
    return F.filter(F.transform(mixed, one), lambda m: m["p10"].isNotNull())


def _readable_from(tested: DataFrame, false_share: float) -> DataFrame:
    """One row: per class of lengths, the tenths of -log10 p from which a string is readable."""
    counts = tested.groupBy("size", "p10").agg(F.count(F.lit(1)).alias("n"))
    as_low = Window.partitionBy("size").orderBy(F.desc("p10"))
    ranked = counts.select(
        "size", "p10", F.sum("n").over(as_low).alias("rank"), F.sum("n").over(Window.partitionBy("size")).alias("all")
    )
    passed = ranked.filter(F.pow(F.lit(10.0), -F.col("p10") / 10) <= false_share * F.col("rank") / F.col("all"))
    limits = passed.groupBy("size").agg(F.min("p10").alias("p10"))
    return limits.agg(F.map_from_entries(F.collect_list(F.struct("size", "p10"))).alias("readable"))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.05, carry: Sequence[str] | None = None) -> DataFrame:
    """Each input row as ``doc`` with ``spans``, an array of ``kind``, ``start`` and ``end``.

    Kinds are those of ``KINDS``. Positions count characters from 0 and ends are
    exclusive. Spans of the three patterns are always kept and may overlap each
    other; a ``random`` span stands only where none of them does. Null and
    empty texts have no spans.
    """
    body = F.coalesce(docs[text], F.lit(""))
    named = F.filter(_matches(body, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 12)
    by_shape = F.concat(_spans(named, "assign"), _spans(_matches(body, ACCESS), "access"), _spans(_matches(body, HEX), "hex"))
    rows = written(whole_rows(docs, carry, known=by_shape, tested=_tested(_matches(body, CANDIDATE))), "secrets")

    limits = written(_readable_from(rows.select(F.explode("tested").alias("t")).select("t.*"), false_share), "secret-limits")
    rows = attach_one_row(rows, limits)

    def secret(m: Column) -> Column:
        limit = F.coalesce(F.element_at("readable", m["size"]), F.lit(FINEST + 1))
        apart = ~F.exists("known", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        return (m["p10"] < limit) & apart

    return rows.select("doc", F.concat("known", _spans(F.filter("tested", secret), "random")).alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each stretch of spans replaced by ``mask``. Null stays null."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def replaced(spans: Column) -> Column:
        def piece(s: Column, done: Column) -> Column:
            apart = (s["start"] > done) | (s["start"] == 0) & (done == 0)
            return F.when(apart, F.concat(F.substring(text, done + 1, s["start"] - done), F.lit(mask))).otherwise("")

        ends = F.transform(spans, lambda s: s["end"])
        pieces = F.zip_with(spans, before_each(ends, F.greatest), piece)
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(ordered, replaced)).otherwise(text)
