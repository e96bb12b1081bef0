"""Documents packed into training sequences of several context sizes, with nothing padded.

Each document goes to the smallest context size that holds it; longer ones
first fill whole sequences of the largest size. Sizes are packed from the
largest down. A gap beside a long document is filled with the longest whole
documents that fit, which come from the shorter sizes, and at last with a part
of one. A loader takes one step group at a time: sequences of one size that
hold about the same number of tokens in every group.

Every task packs the rows that it reads, batch by batch, and carries what
doesn't fill a sequence into its next batch. No document moves to another
task, so there is no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelens.llm.text_encoder import TextEncoder

SIZES = (2048, 1024, 512, 256)


class Piece(NamedTuple):
    """Ids ``start`` to ``start + len(ids)`` of a document that has ``of`` ids."""

    key: Any
    start: int
    ids: np.ndarray
    of: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Pieces that wait for a sequence, by length, and the sequences that are full."""

    def __init__(self, sizes: Sequence[int] = SIZES):
        if any(s < 1 or s & (s - 1) for s in sizes):
            raise ValueError("context sizes must be powers of two")
        self.sizes = sorted(sizes, reverse=True)
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.lengths = 0  # bit n is set if a piece of n ids waits
        self.full: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        largest = self.sizes[0]
        while len(piece.ids) >= largest:
            head, piece = piece.cut(largest)
            self.full.append([head])
        if len(piece.ids):
            self.waiting[len(piece.ids)].append(piece)
            self.lengths |= 1 << len(piece.ids)

    def _take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        return piece

    def pack(self, last: bool) -> list[list[Piece]]:
        """All sequences that can be filled. With ``last``, the rest fills ever smaller powers of two."""
        while self.lengths:
            longest = self.lengths.bit_length() - 1
            size = min(s for s in self.sizes if s >= longest)
            sequence = [self._take(longest)]
            gap = size - longest
            while gap and self.lengths:
                fitting = self.lengths & ((2 << gap) - 1)
                if fitting:
                    sequence.append(self._take(fitting.bit_length() - 1))
                    gap -= len(sequence[-1].ids)
                else:
                    shortest = (self.lengths & -self.lengths).bit_length() - 1
                    head, rest = self._take(shortest).cut(gap)
                    sequence.append(head)
                    self.add(rest)
                    gap = 0
            if not gap:
                self.full.append(sequence)
            elif last:
                self._finish(sequence, size - gap)
            else:
                for piece in sequence:
                    self.add(piece)
                break
        full, self.full = self.full, []
        return full

    def _finish(self, pieces: list[Piece], length: int) -> None:
        """Cut the last pieces into sequences as long as the powers of two that make up their length."""
        pieces = pieces[::-1]
        while length:
            gap = 1 << (length.bit_length() - 1)
            length -= gap
            self.full.append([])
            while gap:
                piece = pieces.pop()
                head, rest = piece.cut(gap)
                self.full[-1].append(head)
                gap -= len(head.ids)
                if len(rest.ids):
                    pieces.append(rest)


def step_groups(sequences: list[list[Piece]], step_tokens: int) -> list[int]:
    """A group for each sequence: one context size, and about ``step_tokens`` tokens in each of its groups."""
    by_size = defaultdict(list)
    for i, sequence in enumerate(sequences):
        by_size[sum(len(p.ids) for p in sequence)].append(i)
    groups, first = [0] * len(sequences), 0
    for size, members in sorted(by_size.items(), reverse=True):
        count = max(1, round(len(members) * size / step_tokens))
        for place, i in enumerate(members):
            groups[i] = first + place * count // len(members)
        first += count
    return groups


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sizes: Sequence[int] = SIZES,
    step_tokens: int = 1 << 17,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Returns ``key``; ``start``, the document's ids before the piece; ``ids``,
    little-endian unsigned 32-bit integers; ``doc_tokens``, with the end id that
    closes each document; ``sequence`` and the piece's ``offset`` in it;
    ``size``, the sequence's length; and ``step``, its step group.

    All sequences are full. The last ids of a task, too few for the smallest
    context size, make sequences of smaller powers of two. Null and empty
    texts are documents of one id. Rows with a null or repeated key are
    documents of their own. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    sizes = tuple(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(shared.value), Packer(sizes)
        sequence = step = TaskContext.get().partitionId() << 40

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequence, step
            full = packer.pack(last)
            rows = []
            groups = step_groups(full, step_tokens)
            for pieces, group in zip(full, groups):
                offset, size = 0, sum(len(p.ids) for p in pieces)
                for p in pieces:
                    rows.append((p.key, p.start, p.ids.tobytes(), p.of, sequence, offset, size, step + group))
                    offset += len(p.ids)
                sequence += 1
            step += max(groups, default=-1) + 1
            columns = zip(*rows) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        kinds = None
        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                whole = np.append(ids, end_id).astype("<u4")
                packer.add(Piece(name, 0, whole, len(whole)))
            yield packed(last=False)
        if kinds:
            yield packed(last=True)

    names = ["key", "start", "ids", "doc_tokens", "sequence", "offset", "size", "step"]
    numbers = [T.StructField(n, T.LongType()) for n in names[3:]]
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()), *numbers])
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema)
