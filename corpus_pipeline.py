"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns a table that is written before the next one reads
it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.benchmark_leaks import find_leaks, without_leaks
from tradelens.llm.near_copies import near_copies
from tradelens.llm.pieces import decode_pieces, encode_pieces
from tradelens.llm.quality import judge_quality
from tradelens.llm.queries import vocabulary_file
from tradelens.llm.secrets import find_secrets, masked
from tradelens.llm.tables import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs).filter("kept").select("doc.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_copies(docs).filter("first").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count the characters anew where they were counted."""
    clean = find_secrets(docs).select("doc", masked(F.col("doc.text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("doc.text") == F.col("clean"), F.col("doc.n_chars")).otherwise(F.length("clean"))}
    return clean.select(*[new.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; ``exact`` says whether the piece ids decode to the text."""
    model = vocabulary_file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", "lang", "source", "text", encode_pieces(docs["text"], model).alias("ids"))
    exact = decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_pieces"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("piece ids", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
