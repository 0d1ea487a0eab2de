"""Language identification by subword unigrams, summed over all segmentations.

Each language has its own probabilities for the pieces of one fixed public vocabulary. A
text's probability in a language is that of its words, each summed over every way to
spell it with pieces; the likeliest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.lattice import Lattice, Vocabulary, WordScores, count_scores, rank_scores
from pulseroll.llm.words import chunks, split_words
from pulseroll.storage import staged

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log probabilities of the vocabulary's pieces, one column for each language."""

    vocabulary: Vocabulary
    languages: list[str]
    scores: np.ndarray


def train_languages(documents: DataFrame, vocabulary: Vocabulary, *, key: str = "doc_id", text: str = "text",
                    lang: str = "lang", rows_per_language: int = 3000,
                    broadcast_languages: int = 100_000) -> LanguageModel:
    """Learn piece probabilities from documents whose language is known.

    About ``rows_per_language`` documents of each language are used, chosen by a hash of
    their key; rows without text, key or language teach nothing.
    """
    known = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = staged(known.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    few = sizes.count() <= broadcast_languages
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) * F.col("size") < F.lit(1_000_003 * rows_per_language)
    sample = known.join(F.broadcast(sizes) if few else sizes, "lang").where(drawn).select("text", "lang")
    start = rank_scores(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            names = np.array(part["lang"].to_pylist(), object)
            for name in sorted(set(names)):
                words = split_words(part.filter(pa.array(names == name))["text"], lower=True)
                _, at, counts = np.unique(words.hash, return_index=True, return_counts=True)
                uses = Lattice.of(words, at, vocabulary).expected(start, counts)
                piece = np.flatnonzero(uses)
                yield pa.record_batch({"lang": pa.array([name] * len(piece), pa.string()), "piece": piece, "uses": uses[piece]})

    uses = (sample.mapInArrow(count, "lang string, piece long, uses double")
            .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
    languages = sorted(uses.lang.unique())
    counts = np.zeros((vocabulary.size, len(languages)))
    counts[uses.piece.to_numpy(int), np.searchsorted(languages, uses.lang) if languages else []] = uses.uses
    columns = [count_scores(column[:, None], start) for column in counts.T]
    return LanguageModel(vocabulary, languages, np.hstack(columns) if columns else np.zeros((vocabulary.size, 0)))


def identify_language(documents: DataFrame, model: LanguageModel, *, text: str = "text",
                      name: str = "lang_pred", score: str = "score") -> DataFrame:
    """The documents with their likeliest language and its probability among those learned.

    Of languages equally likely the first by name is taken. A text that is null or has no letter gets ``und`` with score 0, as do all texts if no
    language was learned. Existing columns of the new names are replaced.
    """
    kept = [c for c in documents.columns if c not in (name, score)]
    schema = T.StructType([*documents.select(*kept).schema.fields, T.StructField(name, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def judge(texts: pa.Array, scores: WordScores) -> tuple[pa.Array, pa.Array]:
        words = split_words(texts, lower=True)
        _, at, place = np.unique(words.hash, return_index=True, return_inverse=True)
        each = scores.of(words, at)[place]
        sums = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(each, axis=0)])
        total = sums[words.first[1:]] - sums[words.first[:-1]]
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        known = [bool(t and LETTER.search(t)) for t in texts.to_pylist()]
        return (pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]),
                pa.array(np.where(known, chance.max(axis=1), 0.0)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.vocabulary, model.scores)
        for part in chunks(batches, "__text"):
            if model.languages:
                found = judge(part["__text"], scores)
            else:
                found = pa.array([UNKNOWN] * len(part)), pa.array(np.zeros(len(part)))
            yield pa.record_batch([*part.columns[:-1], *found], names=[*kept, name, score])

    return documents.select(*kept, F.col(text).alias("__text")).mapInArrow(apply, schema)
