"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, repeated_lines, sequence_packing, similar_documents, text_quality
from revlens.sources.storage import shared_dir, write_table
from revlens.sources.tables import read_table


def _whole(docs: DataFrame) -> DataFrame:
    """The text beside a struct of all columns, so that new columns can't clash with them."""
    return docs.select(F.struct(*docs.columns).alias("_doc"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    labels = read_table(spark, data_dir, "labels")
    model = text_quality.train(docs, labels, "quality", F.lit(True))
    scores = text_quality.score_texts(_whole(docs), model)
    return scores.where(F.col("score") >= text_quality.THRESHOLD).select("_doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal lines, and drop documents that this leaves blank."""
    whole = docs.select(F.struct("*").alias("_doc"), "doc_id", "text")
    rest = repeated_lines.drop_repeated_lines(whole, out="_dropped")
    rest = rest.where((F.size("_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    doc = F.col("_doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("text").cast("long"))
    return rest.select(doc.alias("_doc")).select("_doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_documents.keep_one_of_similar(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    found = decontamination.add_leaks(_whole(docs), read_table(spark, data_dir, "benchmark"), "_leaks")
    return found.where(F.size("_leaks") == 0).select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return sequence_packing.pack(sequence_packing.cut_into_pieces(docs, sequence_packing.read_ranks()))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's result is written to Parquet."""
    folder = posixpath.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), posixpath.join(folder, str(number)))
    return docs
