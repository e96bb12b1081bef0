"""Toxicity scores that see through disguised spelling.

A disguised word is taken as an ordinary word sent through a noisy channel,
which swaps letters for look-alikes, repeats them, or puts marks and spaces
between them. Each such word becomes a lattice of possible letters, and the
Viterbi path under a character model of the corpus restores it. Words without
such signs have a single path and stay as they are. A one-letter word beside
spaced-out letters belongs to their lattice, and may be joined to their word.

The score of a text is the highest toxic share, shrunk towards the average,
among the beginnings of its restored words. The shares come from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.near_copies import near_copies
from tradelens.llm.recent import RecentWords
from tradelens.llm.tables import written

#: The character model knows a gap, the letters a to z, and any other letter.
_GAP, _OTHER, CLASSES, ORDER = 0, 27, 28, 4
_CLASS = bytes(
    c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else _OTHER if c >= 192 or 48 <= c <= 57 else _GAP for c in range(256)
)
_TRAILING = bytes(range(128, 192))

#: Letters that a digit or mark can stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_MARKS = set(".-_*~'")
_EDGES = ".,;:!?\"'()[]{}<>*#%&-_"
_SWAPPED = re.compile(r"[^\W\d_][\d@$!|+]|[\d@$!|+][^\W\d_]")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
_MARKED = re.compile(r"^[^\W_](?:[.\-_*~'][^\W_]){2,}$")
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
SWAP_COST, DROP_COST = 2.0, 0.5


def letter_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of four character classes occurs in all texts: ``run`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**ORDER, np.int64)
        weights = CLASSES ** np.arange(ORDER)[::-1]
        for batch in batches:
            for value in batch.column(0):
                raw = (value.as_py() or "").encode("utf-8", "surrogatepass").translate(_CLASS, _TRAILING)
                classes = np.frombuffer(b"\0" * (ORDER - 1) + raw + b"\0", np.uint8).astype(np.int32)
                runs = sum(classes[i : len(classes) - ORDER + 1 + i] * int(weights[i]) for i in range(ORDER))
                if len(runs) > len(total):
                    total += np.bincount(runs, minlength=len(total))
                else:
                    np.add.at(total, runs, 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["run", "n"])

    return docs.select(text).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def letter_costs(counts: pd.DataFrame) -> np.ndarray:
    """Negative log-probability of each class after three others, backed by shorter contexts."""
    full = np.zeros(CLASSES**ORDER)
    full[counts["run"].to_numpy()] = counts["n"].to_numpy()
    full = full.reshape([CLASSES] * ORDER)
    chance = np.full(CLASSES, 1 / CLASSES)
    for used in range(1, ORDER + 1):
        seen = full.sum(axis=tuple(range(ORDER - used))) if used < ORDER else full
        chance = (seen + 5 * chance) / (seen.sum(-1, keepdims=True) + 5)
    return -np.log(chance).astype(np.float32)


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _GAP if letter == " " else _OTHER


def _spelled(chain: tuple) -> str:
    letters = []
    while chain:
        letter, chain = chain
        letters.append(letter)
    return "".join(reversed(letters))


def restore(word: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a lower-case word, or of spaced-out letters."""
    # A path's letters are a chain from its last letter to its first, so a step costs the same in long runs.
    paths: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
    for at, letter in enumerate(word):
        choices = [(letter, 0.0)] if letter.isalpha() else [(c, SWAP_COST / 2) for c in LOOK_ALIKES.get(letter, "")]
        if letter.isdigit() or not choices and letter not in _MARKS and letter != " ":
            choices.append((letter, SWAP_COST))
        if letter in _MARKS or letter == " ":
            choices = [("", 0.0), (" ", DROP_COST)]
        elif at and word[at - 1] == letter:
            choices.append(("", DROP_COST))
        new: dict[tuple[int, int, int], tuple[float, tuple]] = {}
        for context, (cost, out) in paths.items():
            for c, extra in choices:
                if c:
                    k = _class(c)
                    after, total = (*context[1:], k), cost + extra + float(costs[(*context, k)])
                else:
                    after, total = context, cost + extra
                if after not in new or total < new[after][0]:
                    new[after] = (total, (c, out) if c else out)
        paths = new
    return min((cost + float(costs[(*context, _GAP)]), _spelled(out)) for context, (cost, out) in paths.items())[1]


def plain_words(word: str, costs: np.ndarray) -> list[str]:
    """The restored words behind one word or one run of spaced-out letters."""
    word = word.lower()
    bare = word.strip(_EDGES)
    if _SWAPPED.search(word) or _DRAWN_OUT.search(bare) or _MARKED.match(bare) or " " in bare:
        return restore(word.strip(".,;:?\"'()[]{}<>#%&"), costs).split()
    return [bare]


def beginnings(word: str) -> set[str]:
    """What the classifier knows of a word: the word, and its first four, five and six letters."""
    return {word + " ", word[:4], word[:5], word[:6]} if len(word) > 3 else {word + " "}


def _units(text: str) -> list[str]:
    return text.split() + _SPACED.findall(text)


def toxic_shares(labelled: DataFrame, costs: np.ndarray, text: str = "text", label: str = "toxic", least: int = 5) -> dict[str, float]:
    """The toxic share among labelled texts with each word beginning, shrunk towards the average.

    Of each group of near-duplicate texts one counts, so copies prove nothing.
    The caller bounds the number of labelled texts, and with it this table.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(costs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for value, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {b for u in set(_units(value or "")) for w in plain_words(u, shared.value) for b in beginnings(w)}
                seen[toxic].update(found | {""})
        for toxic, counts in seen.items():
            if counts:
                columns = [pa.array(counts, pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["start", "toxic", "n"])

    known = labelled.filter(F.col(label).isin(0, 1)).select(text, F.col(label).cast("int").alias("toxic"))
    known = near_copies(known.withColumn("row", F.monotonically_increasing_id()), "row", text).filter("first").select("doc.*").drop("row")
    sums = known.mapInArrow(count, "start string, toxic int, n long").groupBy("start").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("n")
    )
    table = sums.filter((F.col("bad") >= least) | (F.col("start") == "")).toPandas()
    whole = table[table["start"] == ""]
    average = float(whole["bad"].sum() / max(whole["n"].sum(), 1))
    shares = (table["bad"] + 10 * average) / (table["n"] + 10)
    return {"": average * 0.5} | {s: float(p) for s, p in zip(table["start"], shares) if s and p > average}


class ToxicityModel:
    def __init__(self, costs: np.ndarray, shares: dict[str, float]):
        self.costs, self.shares = costs, shares
        self.known = RecentWords(self._word)

    def _word(self, unit: str) -> float:
        lowest = self.shares.get("", 0.0)
        found = [self.shares.get(b, lowest) for w in plain_words(unit, self.costs) for b in beginnings(w)]
        return max(found, default=lowest)

    def score(self, text: str) -> float:
        known = self.known
        scores = [known[u] for u in _units(text)]
        return max(scores, default=self.shares.get("", 0.0))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn the character model from all of ``docs``, and the toxic shares from ``labelled``."""
    costs = letter_costs(written(letter_counts(docs, text), "letter-counts").toPandas())
    return ToxicityModel(costs, toxic_shares(labelled, costs, text, label))


def toxicity(text: Column, docs: DataFrame, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; null and empty texts get the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast((model.costs, model.shares))

    @F.arrow_udf(T.DoubleType())
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = ToxicityModel(*shared.value)
        for texts in parts:
            yield pa.array([min(1.0, max(0.0, own.score(t or ""))) for t in texts.to_pylist()], pa.float64())

    return score(text)


def bounded_labels(labels: DataFrame, key: str = "doc_id", most: int = 20_000) -> DataFrame:
    """About ``most`` of the labelled rows at most, chosen by a hash of their key."""
    share = min(1.0, most / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
