"""Encode and decode text with the pieces of a SentencePiece model.

An Aho-Corasick automaton holds all pieces. One pass over a text visits, at
each position, every piece that ends there (the automaton's output links), and
keeps the best way to reach that position. The best path from the end gives
the pieces.

Models of the unigram kind score pieces by log-probability, and the best path
has the highest sum. Models of the merge kind only rank their pieces; there the
best path has the fewest pieces, and the lowest sum of ranks among those.

Characters without a piece are spelt in byte pieces, so decoding gives back
exactly the text that was encoded.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tradelens.llm.recent import RecentWords

_SPACE = "▁"
_PER_PIECE = 1 << 32


class PieceCodec:
    """The pieces of one model, and a bounded memory of words already encoded."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        scores = [vocabulary.get_score(i) for i in range(size)]
        ranked = all(s == int(s) for s in scores)
        self.unknown = vocabulary.unk_id()
        self.of_byte: dict[int, int] = {}
        self.spelt: list[bytes] = [b""] * size
        self.automaton = ahocorasick.Automaton()
        self.splits = True
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.of_byte[int(piece[3:-1], 16)] = i
                self.spelt[i] = bytes([int(piece[3:-1], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                text = piece.replace(_SPACE, " ")
                self.spelt[i] = text.encode()
                self.splits &= " " not in text.lstrip(" ")
                self.automaton.add_word(text, (len(text), i, _PER_PIECE - scores[i] if ranked else -scores[i]))
        self.automaton.make_automaton()
        self.byte_cost = 2 * _PER_PIECE if ranked else 10 - min(scores)
        self.words = RecentWords(self._word)

    def best_path(self, text: str) -> list[int]:
        """Ids of the best pieces for a text, taken as it is."""
        n, spell = len(text), self.byte_cost
        best = [0.0] + [math.inf] * n
        piece, size = [-1] * (n + 1), [1] * (n + 1)
        at = 0
        for last, (length, i, cost) in self.automaton.iter(text):
            while at < last:
                at += 1
                if best[at] == math.inf:
                    best[at] = best[at - 1] + spell
            total = best[last + 1 - length] + cost
            if total < best[last + 1]:
                best[last + 1], piece[last + 1], size[last + 1] = total, i, length

        ids: list[int] = []
        at = n
        while at:
            if piece[at] >= 0:
                ids.append(piece[at])
            else:
                ids += [self.of_byte.get(b, self.unknown) for b in reversed(text[at - 1].encode("utf-8", "surrogatepass"))]
            at -= size[at]
        ids.reverse()
        return ids

    def _word(self, word: str) -> bytes:
        return array("i", self.best_path(" " + word)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. No piece spans the end of a word, so words are encoded one by one, once each."""
        if not text:
            return np.empty(0, "<i4")
        if not self.splits:
            return np.array(self.best_path(" " + text), "<i4")
        words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if "  " in text or text[0] == " " else text.split(" ")
        known = self.words
        return np.frombuffer(b"".join([known[w] for w in words]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; it starts after the space that encoding puts first."""
        return b"".join([self.spelt[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of each text, an array of integers. Null and empty texts give an empty array.

    ``model`` is the content of a SentencePiece model file.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        rows = [codec.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<i4"), *rows]))

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null stays null."""

    @F.arrow_udf(T.StringType())
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([None if r is None else codec.decode(r.values.to_numpy()) for r in rows], pa.string())

    return decode(ids)
