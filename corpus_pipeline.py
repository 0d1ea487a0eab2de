"""Prepares a document table for training a language model, stage by stage.

Good documents are kept, near duplicates reduced to one, documents with benchmark passages
left out, secrets masked, and what remains is encoded to piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseroll.llm.decontamination import contaminated, find_contamination
from pulseroll.llm.jaccard_join import near_duplicates
from pulseroll.llm.quality_classifier import score_quality, train_quality
from pulseroll.llm.secret_scan import mask_secrets, scan_secrets
from pulseroll.llm.sentencepiece_transducer import PieceTransducer, encode_pieces
from pulseroll.storage import staged


#: Names that begin with two underscores are for the stages' own columns; documents may have
#: columns of any other name, which stay as they are.
ROW = "__row"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    learned = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    model = train_quality(docs, learned, metadata=["n_chars"])
    scored = score_quality(docs, model, metadata=["n_chars"], score="__quality")
    return scored.where("__quality >= 0.3").select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number of their own, ``ROW``, since ids may be null or shared."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row is not among the dropped ones."""
    dropped = staged(dropped.select(ROW), "dropped")
    few = dropped.count() <= 5_000_000
    return numbered.join(F.broadcast(dropped) if few else dropped, ROW, "left_anti").drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each component of near duplicates one document: that with the smallest id, and of
    several with this id any one. Documents without an id come last."""
    numbered = _numbered(docs)
    linked = staged(near_duplicates(numbered, key=ROW).where(f"{ROW} != component_id").select(ROW, "component_id"), "linked")
    members = linked.union(linked.select("component_id", "component_id").distinct())
    first = (members.join(numbered.select(ROW, "doc_id"), ROW).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")).select(F.col("first")[ROW].alias(ROW)))
    return _without(numbered, members.join(first, ROW, "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    numbered = _numbered(docs)
    return _without(numbered, find_contamination(numbered, benchmark, key=ROW).where(contaminated()))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and their lengths brought up to date."""
    masked = mask_secrets(scan_secrets(docs, spans="__secrets"), spans="__secrets")
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their piece ids."""
    model = PieceTransducer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs, model)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each one's result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
