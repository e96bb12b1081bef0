"""Token ids as flat binary files that training jobs can memory-map.

A corpus becomes a folder of shards in key order. Each shard has three flat
little-endian files:

* ``.ids``: token ids, unsigned 16-bit if the vocabulary fits, else 32-bit;
* ``.offsets``: 64-bit positions of each document's first id, and the end;
* ``.keys``: 64-bit document keys (the smallest 64-bit integer for null).

Offsets count from the shard's start. ``base``, the number of ids in all
earlier shards, turns them into positions in the whole corpus; it is a prefix
sum over one count per shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.text_encoder import TextEncoder

NULL_KEY = -(1 << 63)
SHARD_SCHEMA = "shard int, path string, width int, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode every text, append ``end_id``, and write shards in ascending key order.

    ``tokenizer_json`` is the content of a tokenizer file with byte-level
    pieces, ``folder`` a folder or URI that all executors can write to.
    Returns one row per shard: ``shard``, ``path`` (without the ending),
    ``width`` (bytes per id), ``n_docs``, ``n_tokens`` and ``base``.

    Null and empty texts are documents of one token, the end id. Null keys
    come first. An empty table gives no shards. A repeated task writes files
    of its own, and only those of the finished one are in the result.
    """
    dtype = "<u2" if max(TextEncoder(tokenizer_json).size, end_id + 1) <= 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        encoder = TextEncoder(shared.value)
        end, width = np.array([end_id], dtype).tobytes(), np.dtype(dtype).itemsize
        at = n_docs = 0
        with (
            store.open_output_stream(f"{root}/{name}.ids") as ids,
            store.open_output_stream(f"{root}/{name}.offsets") as offsets,
            store.open_output_stream(f"{root}/{name}.keys") as keys,
        ):
            while first is not None:
                starts = []
                for value in encoder.encode(first.column(1)):
                    starts.append(at)
                    data = value.astype(dtype, copy=False).tobytes() + end
                    ids.write(data)
                    at += len(data) // width
                offsets.write(np.array(starts, "<i8").tobytes())
                keys.write(np.array(first.column(0).fill_null(NULL_KEY), "<i8").tobytes())
                n_docs += len(starts)
                first = next(batches, None)
            offsets.write(np.array([at], "<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "path": f"{folder}/{name}", "width": width, "n_docs": n_docs, "n_tokens": at}],
            pa.schema([("shard", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
        )

    ordered = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    return ordered.mapInArrow(write, SHARD_SCHEMA)


def with_bases(shards: DataFrame) -> DataFrame:
    """Add ``base`` to written shard rows: the ids in all earlier shards."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


class Document(NamedTuple):
    key: int | None
    start: int
    ids: np.ndarray


def _mapped(path: str, dtype: str) -> np.ndarray:
    """The file as an array: memory-mapped if it is on a mounted disk, else read from its store."""
    store, inner = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(inner) as source:
            return np.frombuffer(source.read_buffer(), dtype)
    with store.open_input_file(inner) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def read_shard(path: str, width: int, base: int) -> Iterator[Document]:
    """The documents of one shard in order; ``start`` counts the ids of all earlier documents."""
    ids = _mapped(f"{path}.ids", f"<u{width}")
    offsets = _mapped(f"{path}.offsets", "<i8")
    keys = _mapped(f"{path}.keys", "<i8")
    for key, start, end in zip(keys, offsets, offsets[1:]):
        yield Document(None if key == NULL_KEY else int(key), base + int(start), ids[start:end])
