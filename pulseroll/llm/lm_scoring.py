"""Language-model scores of documents: a word model, and a subword lattice model.

The word model is a smoothed unigram over words counted in the training documents. The
lattice model spells every word with the pieces of a published vocabulary and adds up all
segmentations, so unseen words get probabilities too. Its piece probabilities start from
the vocabulary's ranks and are re-estimated from the counted words.

Counts of the most frequent words, a bounded number, go to every task. Only the other
words of each document are exchanged to be joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.lattice import Lattice, Vocabulary, WordScores, count_scores, rank_scores
from pulseroll.llm.words import chunks, per_document, split_words


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs, with A-Z in lower case: ``hash``, ``word``, ``uses``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part["text"], lower=True)
            found, at, uses = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.record_batch({"hash": found.view(np.int64), "word": pa.array(words.text(at), pa.binary()), "uses": uses})

    return (documents.select(F.col(text).alias("text")).mapInArrow(count, "hash long, word binary, uses long")
            .groupBy("hash").agg(F.min("word").alias("word"), F.sum("uses").alias("uses")))


def piece_scores(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Log probabilities of pieces: their expected uses in the counted words."""
    start = rank_scores(vocabulary)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary.size)
        for part in chunks(batches, "word", 1 << 19):
            words = split_words(part["word"].cast(pa.string()))
            total += Lattice.of(words, np.arange(len(words.hash)), vocabulary).expected(start, part["uses"].to_numpy())
        piece = np.flatnonzero(total)
        yield pa.record_batch({"piece": piece, "uses": total[piece]})

    rows = (counts.select("word", "uses").mapInArrow(expect, "piece long, uses double")
            .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
    uses = np.zeros((vocabulary.size, 1))
    uses[rows.piece.to_numpy(int), 0] = rows.uses
    return count_scores(uses, start)


def score_likelihood(documents: DataFrame, training: Column, vocabulary: Vocabulary, *, key: str = "doc_id",
                     text: str = "text", frequent_words: int = 1 << 17) -> DataFrame:
    """For every row: ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in the training rows), ``train_tokens``, ``base_score`` (log10 probability by the
    word model) and ``score`` (by the lattice model).

    ``training`` says which rows are learned from; null texts are empty, and count as an
    end. Without training rows every token is unknown. Rows are scored one by one, also
    those that repeat or share a key. Other columns are ignored.
    """
    learned = documents.where(training)
    ends = learned.count()
    counts = count_words(learned, text).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    tokens = total + ends
    smooth = float(np.log10(tokens + 0.1 * (distinct + (ends > 0) + 1)))
    frequent = counts.orderBy(F.desc("uses"), "hash").limit(frequent_words).select("hash", "uses").toArrow()
    hashes, uses = frequent["hash"].to_numpy().view(np.uint64), frequent["uses"].to_numpy()
    order = np.argsort(hashes)
    hashes, logs = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(np.log10(uses[order] + 0.1), 0.0)
    scores, end_log = piece_scores(counts, vocabulary), float(np.log10(ends + 0.1))
    end_score = float(np.log10((ends + 0.1) / (tokens + 0.2)))
    word_score = float(np.log10((total + 0.1) / (tokens + 0.2)))
    fields = {"n_tokens": T.LongType(), "known": T.LongType(), "base": T.DoubleType(), "score": T.DoubleType(), "rare": T.ArrayType(T.LongType())}
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([*rows.select("row", "key").schema.fields, *[T.StructField(n, t) for n, t in fields.items()]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_scores = WordScores(vocabulary, scores)
        for part in chunks(batches):
            words = split_words(part["text"], lower=True)
            found, at, place = np.unique(words.hash, return_index=True, return_inverse=True)
            spelled = word_scores.of(words, at)[:, 0] / np.log(10) + word_score
            near = np.searchsorted(hashes[:-1], found)
            common = hashes[near] == found
            n_words, rare = np.diff(words.first), ~common[place]
            offsets = np.concatenate([[0], np.cumsum(per_document(rare, words.first))])
            yield pa.record_batch([
                part["row"], part["key"], pa.array(n_words + 1),
                pa.array(per_document(~rare, words.first).astype(np.int64) + (ends > 0)),
                pa.array(per_document(np.where(common, logs[near], 0.0)[place], words.first) + end_log - smooth * (n_words + 1)),
                pa.array(per_document(spelled[place], words.first) + end_score),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.hash[rare].view(np.int64)))], schema=pa.schema(
                    [part.schema.field("row"), part.schema.field("key"), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
                     ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]))

    scored = rows.mapInArrow(score, schema).checkpoint()
    looked_up = (scored.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "uses"), "hash", "left")
                 .groupBy("row").agg(F.count("uses").alias("more"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.1)).alias("logs")))
    return (scored.drop("rare").join(looked_up, "row", "left")
            .select(F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("logs", F.lit(0.0))).alias("base_score"), "score"))
