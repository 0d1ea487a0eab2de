"""Ready-made runs of the text operators over a folder holding one
``<table>.parquet`` per table. Each returns one row per input row, with digests in
place of long lists, so that two runs are easy to compare.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseroll.llm import (decontamination, html_extraction, jaccard_join, language_id, lm_scoring, quality_classifier,
                           quality_rules, secret_scan, sentencepiece_transducer, substring_dedup, toxicity,
                           vector_codes)
from pulseroll.llm.lattice import Vocabulary
from pulseroll.storage import staged


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _listed(spans) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where secrets stand in each document: counts of those found by pattern alone,
    a digest of their places, and all places with those confirmed by decoding."""
    found = secret_scan.scan_secrets(_table(spark, source_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed("secrets").alias("spans"))


def _held_out(one_in: int, remainder: int = 0) -> Column:
    """Documents kept out of training, chosen by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == remainder


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is to be of good quality, learned from the labelled ones."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = quality_classifier.train_quality(documents, labels.where(~_held_out(5)), metadata=["n_chars"])
    scored = quality_classifier.score_quality(documents, model, metadata=["n_chars"])
    return scored.select("doc_id", _held_out(5).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the labelled ones."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = _held_out(4, 2)
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _piece_model(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_language(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """The likeliest language of each document, learned from those whose language is known."""
    documents = _table(spark, source_dir, "documents")
    model = language_id.train_languages(documents.where(~_held_out(5)), Vocabulary.load(_piece_model(model_file)))
    return language_id.identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out(5).alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Log probability of each document by two models learned from nine tenths of them."""
    scored = lm_scoring.score_likelihood(_table(spark, source_dir, "documents"), ~_held_out(10),
                                         Vocabulary.load(_piece_model(model_file)))
    return scored.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the quality rules, by thresholds of their language and source."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of near-duplicate documents that each one belongs to."""
    return jaccard_join.near_duplicates(_table(spark, source_dir, "documents"))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without passages that earlier documents have."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = html_extraction.extract_text(_table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of each document, and whether they decode to the same text. The model is
    a file on the driver, by default the piece model in the folder TOKENIZER_DIR."""
    model = sentencepiece_transducer.PieceTransducer.load(_piece_model(model_file))
    encoded = sentencepiece_transducer.encode_pieces(_table(spark, source_dir, "documents").select("doc_id", "text"), model)
    decoded = sentencepiece_transducer.decode_pieces(encoded, model, text="decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the evaluation benchmark, and in which items."""
    found = decontamination.find_contamination(_table(spark, source_dir, "documents"),
                                               _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def embedding_codes(spark: SparkSession, source_dir: str, most_labels: int = 1_000_000) -> DataFrame:
    """Each embedding's code in hexadecimal digits, its error, the error of all with its
    label, and a digest of the codebooks. Sums of up to ``most_labels`` labels are broadcast."""
    coded, books = vector_codes.compress_vectors(_table(spark, source_dir, "embeddings"), keep=["label"])
    sums = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    small = sums.count() <= most_labels
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return (coded.join(F.broadcast(sums) if small else sums, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
