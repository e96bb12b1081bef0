"""Token ids of whole texts by a public tokenizer, each distinct word encoded once.

Both supported kinds of vocabulary start a new token at every space between
two words: byte-level ones keep the space in the word's first token, word
vocabularies drop it. A text's ids are therefore those of its words in turn.
The exception is white space in a row, which may share a token; such texts are
encoded as a whole.
"""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tradelens.llm.recent import RecentWords

#: How byte-level vocabularies write bytes: printable ones as they are, the others as letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BYTE_LETTERS = "".join(chr(_HIDDEN.get(b, b)) for b in range(256))

_WHITE = r"[\s\v\x1c-\x1f\x85\pZ]"
_SHARED_SPACES = f"{_WHITE} (?:{_WHITE}|$)"


class TextEncoder:
    """Encodes batches of texts with a tokenizer file's content; ``dtype`` is the integer type of the ids."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.letters = RecentWords(lambda code: self.normalizer.normalize_str(chr(code)))
        self.space = "" if self.model.end_of_word_suffix else " "
        self.words = RecentWords(lambda word: self._word(self.space, word))
        self.firsts = RecentWords(lambda word: self._word("", word)) if self.space else self.words
        self.tails = RecentWords(self._whole)

    def _bytes(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, space: str, word: str) -> bytes:
        """Ids of a word after ``space``. Letters alone are one unit, which the merges take without further splitting."""
        line, _, rest = word.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return self._word(space, line) + self.tails["\n"] + self.firsts[rest]
        letters = word.rstrip(".,!?;:")
        plain = letters
        if self.normalizer and letters:  # composed letters are normalised one by one
            plain = letters.translate(self.letters) if is_normalized("NFC", letters) else self.normalizer.normalize_str(letters)
        if not plain.isalpha():
            return self._whole(space + word)
        tail = self.tails[word[len(letters) :]] if len(letters) < len(word) else b""
        unit = charmap_decode((space + plain).encode(), "strict", _BYTE_LETTERS)[0]
        return self._bytes([t.id for t in self.model.tokenize(unit)]) + tail

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        shared = pc.match_substring_regex(texts, _SHARED_SPACES)
        words = pc.split_pattern(pc.if_else(shared, "", texts), " ")
        starts = np.asarray(words.offsets).astype(np.int64)
        starts -= starts[0]
        distinct = words.flatten().dictionary_encode()
        places = np.array(distinct.indices, np.int64)
        known = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [self.words[w] for w in known]
        if self.space:  # a text's first word has no space before it
            ids += [self.firsts[known[p]] for p in places[starts[:-1]]]
            places[starts[:-1]] = len(known) + np.arange(len(texts))
        parts = pa.array(ids, pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(parts.buffers()[1], "<i8")[parts.offset :] // self.dtype.itemsize
        flat = np.frombuffer(parts.buffers()[2] or b"", self.dtype)
        for i, alone in enumerate(shared.to_pylist()):
            if alone:
                yield np.frombuffer(self._whole(texts[i].as_py()), self.dtype)
            else:
                yield flat[ends[starts[i]] : ends[starts[i + 1]]]
