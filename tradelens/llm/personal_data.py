"""Find personal data: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual forms. A tagger finds others, such as phone
numbers without a country code: a character-level bidirectional LSTM whose
scores go through a conditional random field. It is trained here, in numpy,
on windows of text with labelled spans.

A span always holds a digit or an at sign, which may be spelt as ``[at]``.
Windows are therefore laid over the stretches around those, and the rest of a
text can't change the result.
Windows overlap by half, so every span up to half a window lies whole in one.
Each window is decoded, and the best set of non-overlapping spans is chosen
over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.tables import whole_rows

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STEP, MARGIN = 128, 64, 24
#: Least characters and digits of a tagged span; an e-mail address needs an at sign instead.
LIMITS = {"email": (6, 0), "ip": (7, 4), "card": (14, 14), "phone": (9, 9)}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# --- plain patterns ---------------------------------------------------------

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield Span("email", start, free)
        at = text.find("@", max(free, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that pass its check."""
    spans = list(_emails(text))
    if not _DIGITS.search(text):
        return spans
    spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span()))
    spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15]
    return spans


# --- the tagger -------------------------------------------------------------

_SHAPES = "@.-+() _%:/=\"'\n[]"
#: What windows are laid around: digits and at signs.
_MARKS = re.compile(r"[0-9@]+|[\[(]\x20?(?i:at)\x20?[\])]")
_AT = re.compile(r"@|[\[(]\x20?(?i:at)\x20?[\])]")


def _shape(code: int) -> int:
    c = chr(code)
    if c in _SHAPES:
        return 4 + _SHAPES.index(c)
    return 0 if "0" <= c <= "9" else 1 if "a" <= c <= "z" else 2 if "A" <= c <= "Z" else 3


_SHAPE_OF = np.array([_shape(c) for c in range(256)], np.int64)
N_SHAPES, N_TAGS = 4 + len(_SHAPES), 1 + len(KINDS)


def shapes(text: str) -> np.ndarray:
    """Class of each character: a digit, a small or capital letter, one of some marks, or other."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 256, _SHAPE_OF[np.minimum(codes, 255)], 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Bidirectional LSTM over character classes with a linear-chain CRF on top.

    Per direction: ``W`` (class to gates), ``U`` (state to gates); then ``V``
    and ``b`` (both states to tag scores) and ``A`` (tag to next tag).
    """

    def __init__(self, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.hidden = hidden
        self.p = {"V": draw(2 * hidden, N_TAGS), "b": np.zeros(N_TAGS, np.float32), "A": np.zeros((N_TAGS, N_TAGS), np.float32)}
        for d in "fr":
            self.p |= {f"W{d}": draw(N_SHAPES, 4 * hidden), f"U{d}": draw(hidden, 4 * hidden)}
            self.p[f"W{d}"][:, hidden : 2 * hidden] += 1  # remember at first

    def _run(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States of one direction for a batch of rows, and what its gradient needs."""
        n, length = x.shape
        h, W, U = self.hidden, self.p[f"W{d}"], self.p[f"U{d}"]
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        out, memory = np.empty((length, n, h), np.float32), []
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            gates = W[x[:, t]] + state @ U
            ifo, new = _sigmoid(gates[:, : 3 * h]), np.tanh(gates[:, 3 * h :])
            before, earlier = state, cell
            cell = ifo[:, h : 2 * h] * cell + ifo[:, :h] * new
            squashed = np.tanh(cell)
            out[t] = state = ifo[:, 2 * h :] * squashed
            memory.append((t, ifo, new, before, earlier, squashed))
        return out, memory

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores by position, row and tag."""
        both = np.concatenate([self._run(x, "f")[0], self._run(x, "r")[0]], axis=2)
        return both @ self.p["V"] + self.p["b"]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per row, and its gradient."""
        n, length = x.shape
        h, A = self.hidden, self.p["A"]
        runs = {d: self._run(x, d) for d in "fr"}
        both = np.concatenate([runs["f"][0], runs["r"][0]], axis=2)
        emit = both @ self.p["V"] + self.p["b"]

        def lse(v: np.ndarray, axis: int) -> np.ndarray:
            top = v.max(axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(v - top).sum(axis))

        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, length):
            alpha[t] = emit[t] + lse(alpha[t - 1][:, :, None] + A, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = lse(A + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        norm = lse(alpha[-1], 1)
        y = tags.T
        rows = np.arange(n)
        gold = sum(emit[t, rows, y[t]] for t in range(length)) + sum(A[y[t], y[t + 1]] for t in range(length - 1))
        loss = float((norm - gold).mean())

        d_emit = np.exp(alpha + beta - norm[:, None])
        for t in range(length):
            d_emit[t, rows, y[t]] -= 1
        d_emit /= n
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        one_class = np.eye(N_SHAPES, dtype=np.float32)
        for t in range(length - 1):
            pair = np.exp(alpha[t][:, :, None] + A + (emit[t + 1] + beta[t + 1])[:, None, :] - norm[:, None, None])
            grads["A"] += pair.sum(0) / n
            grads["A"] -= np.bincount(y[t] * N_TAGS + y[t + 1], minlength=N_TAGS**2).reshape(N_TAGS, N_TAGS) / n
        grads["V"] = np.einsum("tnh,tnk->hk", both, d_emit)
        grads["b"] = d_emit.sum((0, 1))
        d_both = d_emit @ self.p["V"].T
        for d, part in (("f", slice(0, h)), ("r", slice(h, 2 * h))):
            U = self.p[f"U{d}"]
            d_state, d_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            for t, ifo, new, before, earlier, squashed in reversed(runs[d][1]):
                d_state = d_state + d_both[t][:, part]
                i, f, o = ifo[:, :h], ifo[:, h : 2 * h], ifo[:, 2 * h :]
                d_cell = d_cell + d_state * o * (1 - squashed**2)
                d_gates = np.concatenate(
                    [d_cell * new * i * (1 - i), d_cell * earlier * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - new**2)], 1
                )
                grads[f"U{d}"] += before.T @ d_gates
                grads[f"W{d}"] += one_class[x[:, t]].T @ d_gates
                d_state, d_cell = d_gates @ U.T, d_cell * f
        return loss, grads

    def train(self, x: np.ndarray, tags: np.ndarray, rounds: int = 10, batch: int = 64, rate: float = 0.01, seed: int = 7) -> float:
        """Fit by Adam on rows of character classes and tags; returns the last round's mean loss.

        Each round forgets the earlier gradients, which keeps it from settling on no tags at all.
        """
        rng = np.random.default_rng(seed)
        loss = 0.0
        for _ in range(rounds):
            mean, square, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
            order, losses = rng.permutation(len(x)), []
            for start in range(0, len(x), batch):
                part = order[start : start + batch]
                value, grads = self.gradients(x[part], tags[part])
                losses.append(value)
                step += 1
                for k, g in grads.items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each row, and how far each tag's score is above that of no tag."""
        emit, A = self.scores(x), self.p["A"]
        length, n, _ = emit.shape
        best, back = emit[0], np.empty((length, n, N_TAGS), np.int8)
        for t in range(1, length):
            options = best[:, :, None] + A
            back[t] = options.argmax(1)
            best = options.max(1) + emit[t]
        tags = np.empty((n, length), np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(n), tags[:, t]]
        gain = np.take_along_axis(emit, tags.T[:, :, None], 2)[:, :, 0] - emit[:, :, 0]
        return tags, gain.T


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows over the stretches around digits and at signs."""
    starts: list[int] = []
    covered = 0
    for m in _MARKS.finditer(text):
        first, last = max(0, m.start() - MARGIN), m.end() + MARGIN
        if first > covered - MARGIN or not starts:
            starts.append(first)
            covered = first + WINDOW
        while covered < last:
            starts.append(starts[-1] + STEP)
            covered = starts[-1] + WINDOW
    return starts


def _padded(text: str, starts: Sequence[int]) -> np.ndarray:
    classes = np.concatenate([shapes(text), np.full(WINDOW, 3)])
    return np.stack([classes[s : s + WINDOW] for s in starts])


def best_apart(found: list[tuple[float, Span]]) -> list[Span]:
    """The non-overlapping spans with the highest total score."""
    found = sorted(set(found), key=lambda f: (f[1].end, f[1].start))
    ends = [s.end for _, s in found]
    total, take = [0.0], []
    for score, span in found:
        fits = int(np.searchsorted(ends, span.start, "right"))
        take.append(total[fits] + score > total[-1])
        total.append(max(total[-1], total[fits] + score))
    chosen, at = [], len(found)
    while at:
        if take[at - 1]:
            chosen.append(found[at - 1][1])
            at = int(np.searchsorted(ends, found[at - 1][1].start, "right"))
        else:
            at -= 1
    return chosen[::-1]


def _plausible(text: str, span: Span) -> bool:
    part = text[span.start : span.end]
    letters, digits = LIMITS[span.kind]
    found = "".join(_DIGITS.findall(part))
    if span.kind == "email":
        return len(part) >= letters and bool(_AT.search(part))
    return len(part) >= letters and len(found) >= digits and (span.kind != "card" or luhn(found))


def _whole_words(text: str, kind: str, start: int, end: int) -> Span:
    """The span without spaces at its ends, and with all of the words and numbers that it cuts."""
    part = text[start:end]
    start, end = start + len(part) - len(part.lstrip()), start + len(part.rstrip())
    while start < end and start > 0 and text[start].isalnum() and text[start - 1].isalnum():
        start -= 1
    while start < end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return Span(kind, start, end)


def tagged_spans(texts: Sequence[str], tagger: Tagger, batch: int = 512) -> list[list[Span]]:
    """The tagger's spans of each text, reconciled over its windows."""
    places = [(i, s) for i, text in enumerate(texts) for s in window_starts(text)]
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for at in range(0, len(places), batch):
        part = places[at : at + batch]
        tags, gains = tagger.decode(np.concatenate([_padded(texts[i], [s]) for i, s in part]))
        for row, (i, start) in enumerate(part):
            own = np.concatenate([[0], tags[row], [0]])
            cuts = np.flatnonzero(np.diff(own))
            for a, b in zip(cuts, cuts[1:]):
                if own[a + 1]:
                    span = _whole_words(texts[i], KINDS[own[a + 1] - 1], int(start + a), int(start + b))
                    gain = float(gains[row, a:b].sum())
                    if gain > 0 and _plausible(texts[i], span):
                        found[i].append((gain, span))
    return [best_apart(f) for f in found]


# --- training data ----------------------------------------------------------


def _disguised(kind: str, value: str, rng: np.random.Generator) -> str:
    """Another common way to write a span: other separators, spelt signs, or no country code."""
    digits = "".join(_DIGITS.findall(value))

    def one_of(*forms: str) -> str:
        return forms[int(rng.integers(len(forms)))]

    if kind == "phone":
        n = digits[-10:]
        dashed = f"{n[:3]}-{n[3:6]}-{n[6:]}"
        local = one_of(f"({n[:3]}) {n[3:6]}-{n[6:]}", dashed, dashed, f"{n[:3]}.{n[3:6]}.{n[6:]}", f"{n[:3]} {n[3:6]} {n[6:]}")
        return one_of(value, local, local, f"0{n[:2]} {n[2:6]} {n[6:]}", f"0{n[:4]} {n[4:]}")
    if kind == "card":
        return one_of(value, *(sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in " -."))
    if kind == "ip":
        return one_of(value, value.replace(".", "[.]"), value.replace(".", " . "))
    name, _, host = value.partition("@")
    dot = one_of(".", "[dot]", " [dot] ", "(dot)", " (dot) ")
    return one_of(value, name + one_of("[at]", " [at] ", "(at)", " (at) ", " @ ") + host.replace(".", dot))


def _decoy(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, a range of years, a price, a book number, a plain number."""
    n = "".join(map(str, rng.integers(1, 10, 13)))
    forms = (f"{n[:4]}-{n[4:6]}-{n[6:8]}", f"{n[:4]}-{n[4:8]}", f"{n[:2]},{n[2:5]}.{n[5:7]}", f"{n[:3]}-{n[3]}-{n[4:6]}-{n[6:12]}-{n[12]}", n[: 3 + int(rng.integers(8))])
    return forms[int(rng.integers(len(forms)))]


def training_windows(texts: Sequence[str], most: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of up to ``most`` windows around digits and at signs.

    Spans of the plain patterns are the labels, many of them written another
    way; a quarter give way to other numbers, which are none. Texts with spans
    come again with new spellings until there are enough.
    """
    rng = np.random.default_rng(seed)
    found = [(t, sorted(best_apart([(s.end - s.start, s) for s in plain_spans(t)]), key=lambda s: s.start)) for t in texts]
    telling = [f for f in found if f[1]]
    rows, tags, n = [], [], 0
    while found and n < most:
        for text, spans in found:
            pieces, marks, at = [], [], 0
            for span in spans:
                other = rng.random() < 0.25
                value = _decoy(rng) if other else _disguised(span.kind, text[span.start : span.end], rng)
                pieces += [text[at : span.start], value]
                marks += [np.zeros(span.start - at, np.int64), np.full(len(value), 0 if other else 1 + KINDS.index(span.kind))]
                at = span.end
            whole = "".join([*pieces, text[at:]])
            labels = np.concatenate([*marks, np.zeros(len(text) - at + WINDOW, np.int64)])
            if starts := window_starts(whole):
                rows.append(_padded(whole, starts))
                tags.append(np.stack([labels[s : s + WINDOW] for s in starts]))
                n += len(starts)
        found = telling
    if not rows:
        return np.empty((0, WINDOW), np.int64), np.empty((0, WINDOW), np.int64)
    chosen = rng.permutation(n)[:most]
    return np.concatenate(rows)[chosen], np.concatenate(tags)[chosen]


def fit_tagger(
    docs: DataFrame, text: str = "text", most_texts: int = 3_000, most_clips: int = 8, most_windows: int = 2_500
) -> Tagger | None:
    """Train on a sample of the texts with digits or at signs; none if no text has any.

    The sample is bounded: at most ``most_texts`` texts, chosen by a hash, the
    first ``most_clips`` stretches around such signs from each, and
    ``most_windows`` windows over them.
    """
    near = F.regexp_extract_all(text, F.lit(r"[^0-9@]{0,80}[0-9@][^\n]{0,100}"), F.lit(0))
    clips = docs.filter(F.rlike(text, F.lit("[0-9@]"))).select(F.concat_ws("\n", F.slice(near, 1, most_clips)).alias("clip"))
    sample = clips.distinct().orderBy(F.xxhash64("clip")).limit(most_texts).toPandas()["clip"]
    x, tags = training_windows(list(sample), most_windows)
    if not len(x):
        return None
    tagger = Tagger()
    tagger.train(x, tags)
    return tagger


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("tagged", T.BooleanType()),
        ]
    )
)


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Each input row as ``doc`` with ``spans``, an array of ``kind``, ``start``, ``end`` and ``tagged``.

    ``tagged`` tells the tagger's spans from those of the plain patterns. The latter are always kept and may overlap each other; the tagger adds spans only where none of them stands. Positions count characters
    from 0 and ends are exclusive. Null and empty texts have no spans.
    """

    @F.arrow_udf(SPANS)
    def find(values: pa.Array) -> pa.Array:
        texts = [v or "" for v in values.to_pylist()]
        found = []
        for plain, more in zip(map(plain_spans, texts), tagged_spans(texts, tagger) if tagger else [[]] * len(texts)):
            added = [m for m in more if not any(s.start < m.end and m.start < s.end for s in plain)]
            found.append([s._asdict() | {"tagged": False} for s in plain] + [s._asdict() | {"tagged": True} for s in added])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("tagged", pa.bool_())])))

    return whole_rows(docs, carry, spans=find(docs[text]))
