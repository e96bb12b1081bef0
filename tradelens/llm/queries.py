"""Jobs of (spark, data_dir) that apply the text operators to whole tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.benchmark_leaks import find_leaks
from tradelens.llm.clustering import cluster_vectors, first_by_hash
from tradelens.llm.licences import find_licences
from tradelens.llm.near_copies import near_copies
from tradelens.llm.packing import pack_documents
from tradelens.llm.personal_data import KINDS, find_personal_data, fit_tagger
from tradelens.llm.pieces import decode_pieces, encode_pieces
from tradelens.llm.quality import judge_quality
from tradelens.llm.secrets import find_secrets
from tradelens.llm.sharding import assign_shards, shard_of
from tradelens.llm.tables import read_table, span_digest, written
from tradelens.llm.token_files import read_shard, with_bases, write_token_files
from tradelens.llm.toxicity import bounded_labels, fit_toxicity, toxicity
from tradelens.llm.vectors import all_finite, complete_vectors
from tradelens.llm.whitening import whiten
from tradelens.session import fresh_work_path

END_OF_DOCUMENT = 2
SHARDS = 16
KINDS_BY_SHAPE = ["assign", "access", "hex"]
#: Closes each document in packed sequences.
END_OF_PACKED = 1
#: Whitening works on embeddings in steps of 1/64, moved by this much; clustering on steps of 1/1024.
WHITENING_STEPS, WHITENING_SHIFT = 64, 1_000_000
CLUSTER_STEPS, CLUSTERS, CLUSTER_SIZE = 1024, 8, 64


def vocabulary_file(name: str) -> bytes:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, at a shingle similarity of 0.8 or more."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "part", "start", "similarity")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to flat files, and report what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_work_path(spark, "llm", "token-files")
    shards = write_token_files(docs, vocabulary_file("byte_bpe_50k.json").decode(), folder, END_OF_DOCUMENT)
    shards = with_bases(written(shards, "token-shards"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for shard in batch.to_pylist():
                rows = [(d.key, d.start, len(d.ids), zlib.crc32(d.ids.astype("<u4"))) for d in read_shard(shard["path"], shard["width"], shard["base"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    each = shards.repartition(max(1, shards.count()), "shard")  # a given number keeps the shards in tasks of their own
    return each.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_copies(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc.doc_id", fingerprint.alias("fingerprint"), F.col("group").alias("component_id"))


def pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text exactly."""
    docs = read_table(spark, data_dir, "documents")
    model = vocabulary_file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", "text", encode_pieces(docs["text"], model).alias("ids"))
    same = decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", same.alias("exact"))


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 equal shards, and its shard if there were one more."""
    docs = read_table(spark, data_dir, "documents")
    body = F.coalesce(docs["text"], F.lit(""))
    assigned = assign_shards(
        docs,
        [1.0] * SHARDS,
        carry=["doc_id"],
        size=(F.octet_length(body) + 1).cast("long"),
        text_crc32=F.crc32(body.cast("binary")),
        grown_shard=shard_of(docs["doc_id"], [1.0] * (SHARDS + 1)),
    )
    return assigned.select(
        "doc.doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = find_licences(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return found.select("doc.doc_id", "unit", "place", "licence", "dice", "notice")


def _span_report(found: DataFrame, is_base: Callable[[Column], Column], base: list[str], kinds: list[str]) -> DataFrame:
    """Counts per base kind and a hash of the base spans, and all spans as text."""
    own = F.filter("spans", is_base)

    def count(kind: str) -> Column:
        return F.size(F.filter(own, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(span_digest(kinds, own).cast("binary"), 256)
    return found.select("doc.doc_id", *map(count, base), digest.alias("base_sha256"), span_digest(kinds, F.col("spans")).alias("spans"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return _span_report(found, lambda s: s["kind"] != "random", KINDS_BY_SHAPE, [*KINDS_BY_SHAPE, "random"])


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a hash of their id, never teach the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = written(bounded_labels(read_table(spark, data_dir, "labels").filter(~held_out)).select("doc_id", "toxic"), "toxic-labels")
    model = fit_toxicity(docs, docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs["text"], docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_tagger(docs), carry=["doc_id"])
    return _span_report(found, lambda s: ~s["tagged"], KINDS, KINDS)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, vocabulary_file("word_bpe_49k.json").decode(), END_OF_PACKED)
    return pieces.select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
        "size",
        "step",
    )


def _in_steps(vector: Column, steps: int, shift: int = 0) -> Column:
    return F.transform(vector, lambda v: F.floor(v.cast("double") * steps).cast("long") + F.lit(shift))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    table = complete_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    steps = _in_steps(table["embedding"], WHITENING_STEPS, WHITENING_SHIFT)
    fit = whiten(table.select("vec_id", steps.alias("steps")), "steps", carry=["vec_id"])
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    each = fit.rows.select("doc.vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among eight, with its distance from the centroid and the clusters' inertia."""
    table = read_table(spark, data_dir, "embeddings")
    table = table.filter(all_finite(table["embedding"]) & (F.size("embedding") == CLUSTER_SIZE))
    table = table.select("vec_id", _in_steps(table["embedding"], CLUSTER_STEPS).alias("steps"))
    found = cluster_vectors(table, "steps", first_by_hash(table, "vec_id", "steps", CLUSTERS, "3:"), carry=["vec_id"])
    rows = written(found.rows, "clusters")
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [
        (c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(found.centroids.tolist())
    ]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.select("doc.vec_id", "cluster", "distance").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
