"""Quality rules with adaptive thresholds.

A fixed cutoff that fits one language or site is wrong for the next. Here every rule's
threshold comes from quantile sketches of the measure, one for each language and source.
Sketches of parts of the data merge into those of the whole, so no group is ever sorted
or gathered; the thresholds are then joined to the documents and filter them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.words import Spans, buffer, chunks, per_document, repeated_windows, split_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
#: First bytes of UTF-8 characters; the others continue one.
LEADING = (np.arange(256) & 0xC0) != 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")

#: What the rules look at, each one count over another: shares that grow as text gets
#: worse, and the mean word length.
MEASURES = {
    "symbols": ("n_symbols", "word_chars"),
    "upper": ("n_upper", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}
#: How far above the group's upper quartile a measure may always lie, however even the group is.
MARGINS = {"symbols": 0.05, "upper": 0.2, "dup_lines": 0.2, "repeats": 0.2, "word_length": 2.0}


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that hold a word, and those of them equal to an earlier one."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    keys = Spans.of(data).hash(starts, ends) ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    texts = len(offsets) - 1
    return np.bincount(owner, minlength=texts), np.bincount(owner[~first], minlength=texts)


def _counts(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)

    def inside(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[words.data])])
        return per_document(sums[words.ends] - sums[words.starts], words.first)

    lines, repeated_lines = _repeated_lines(*buffer(texts), words.starts)
    return [np.diff(words.first), inside(LEADING), inside(SYMBOLS), inside(UPPER), lines, repeated_lines,
            per_document(repeated_windows(words, 3), words.first)]


def measure_text(documents: DataFrame, *, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the counts ``COUNTS`` of every row's text; null counts as empty."""
    schema = T.StructType([*documents.select(*keep).schema.fields, *[T.StructField(c, T.LongType()) for c in COUNTS]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "__text"):
            counts = [pa.array(np.asarray(c, np.int64)) for c in _counts(part["__text"])]
            yield pa.record_batch([*part.columns[:-1], *counts], names=[*keep, *COUNTS])

    return documents.select(*keep, F.col(text).alias("__text")).mapInArrow(apply, schema)


def _measure(name: str) -> Column:
    part, whole = MEASURES[name]
    return F.col(part) / F.greatest(whole, F.lit(1))


def adaptive_thresholds(measured: DataFrame, groups: Sequence[str], *, spread: float = 3.0) -> DataFrame:
    """One row for each group with the largest value each measure may have: the upper
    quartile, plus ``spread`` times the range between the quartiles, plus a margin."""
    sketches = measured.groupBy(*groups).agg(*[F.kll_sketch_agg_double(_measure(name)).alias(name) for name in MEASURES])

    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        return high + spread * (high - low) + MARGINS[name]

    return sketches.select(*groups, *[limit(name).alias(f"most_{name}") for name in MEASURES])


def judge_quality(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                  groups: Sequence[str] = ("lang", "source"), least_words: int = 50,
                  most_repeats: float = 0.5, spread: float = 3.0) -> DataFrame:
    """For every row: ``key``, the counts ``COUNTS``, ``base_failed`` (too short, or too
    much of it repeated, for any group) and ``kept`` (within all limits).

    Rows whose group columns are null form groups of their own. Thresholds come from rows
    that pass the fixed rules; a group without such rows keeps none. Null texts are empty
    and fail. Repeated rows count as often as they occur; other columns are ignored.
    """
    names = [f"__group_{i}" for i in range(len(groups))]
    rows = documents.select(F.col(key).alias("__key"), *[F.col(g).alias(n) for g, n in zip(groups, names)], F.col(text).alias("__text_in"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    measured = measure_text(rows, text="__text_in", keep=["__key", *names]).withColumn("base_failed", failed).checkpoint()
    limits = adaptive_thresholds(measured.where(~F.col("base_failed")), names, spread=spread)
    limits = limits.withColumnsRenamed({n: f"{n}_of" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"{n}_of")) for n in names]
    within = ~F.col("base_failed")
    for name in MEASURES:
        within &= F.coalesce(_measure(name) <= F.col(f"most_{name}"), F.lit(False))
    return (measured.join(limits, same, "left")
            .select(F.col("__key").alias(key), *COUNTS, "base_failed", within.alias("kept")))
