"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes ratios.

For each n-gram, the labelled texts tell how much more often toxic ones have it than
clean ones. The logarithm of that ratio scales the n-gram's feature, which is 1 if a text
has it and 0 otherwise, before a logistic regression weighs the scaled features. N-grams
whose ratio may as well be chance have a ratio of 0, so they drop out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.tables import cells_of, count_cells
from pulseroll.llm.words import LOWER, WHITE_SPACE, Spans, buffer, chunks
from pulseroll.storage import staged

SIZES = (3, 4, 5)
#: N-grams are counted in 2**CELL_BITS cells; rare ones may share a cell.
CELL_BITS = 20

FOLD = np.where(WHITE_SPACE, 32, LOWER).astype(np.uint8)


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the text and the hash of every n-gram.

    Texts are taken in lower case (A-Z), any white space as a space and with a space at
    either end, so that beginnings and ends of words differ from their middles.
    """
    edge = pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(edge, pc.fill_null(texts.cast(pa.large_string()), edge), edge, pa.scalar(" ", pa.large_string()))
    data, offsets = buffer(padded)
    data = FOLD[data]
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    text = np.searchsorted(offsets, letters, side="right") - 1
    spans, ends = Spans.of(data), np.append(letters, len(data))
    for size in SIZES:
        count = max(len(letters) - size + 1, 0)
        inside = np.flatnonzero(text[:count] == text[size - 1:])
        yield text[inside], spans.hash(letters[inside], ends[inside + size])


def _distinct(text: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's cells once, by text and cell."""
    key = np.sort((text << CELL_BITS) | cells)
    key = key[np.diff(key, prepend=-1) != 0]
    return key >> CELL_BITS, key & ((1 << CELL_BITS) - 1)


def _found(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted cells that each text has, by text and cell."""
    text, cells = [], []
    for owner, keys in ngrams(texts):
        at = cells_of(keys, CELL_BITS)
        hit = wanted[at]
        text.append(owner[hit])
        cells.append(at[hit])
    return _distinct(np.concatenate(text), np.concatenate(cells))


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Hashes of the batch's n-grams in which each text has each cell once."""
    _, cells = _found(batch["text"], np.ones(1 << CELL_BITS, bool))
    return cells.astype(np.uint64) << np.uint64(64 - CELL_BITS)


def log_ratios(toxic: np.ndarray, clean: np.ndarray, least_evidence: float) -> np.ndarray:
    """Logarithm of how much larger a cell's share is among toxic texts than among clean
    ones; 0 where it is less than ``least_evidence`` standard errors from 0."""
    toxic, clean = toxic + 1.0, clean + 1.0
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    return np.where(np.abs(ratio) >= least_evidence * np.sqrt(1 / toxic + 1 / clean), ratio, 0)


def fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, labels: np.ndarray, columns: int, *,
        decay: float = 1e-4, steps: int = 100) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression on sparse rows, by accelerated gradient
    steps. Without rows every weight is 0, and so is the bias."""
    n = len(labels)
    if not n:
        return 0.0, np.zeros(columns)

    def forward(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * weights[column], minlength=n) + weights[-1]

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, value * errors[row], minlength=columns), errors.sum()) / n

    # Each feature's own rate: rare features may move faster than common ones.
    size = np.abs(value)
    reach = np.bincount(row, size, minlength=n) + 1
    curve = np.append(np.bincount(column, size * reach[row], minlength=columns), reach.sum()) / n
    rate = 1 / (curve / 4 + decay)
    share = np.clip(labels.mean(), 0.5 / (n + 1), 1 - 0.5 / (n + 1))
    weights = np.append(np.zeros(columns), np.log(share / (1 - share)))
    ahead = weights
    for step in range(steps):
        slope = backward(1 / (1 + np.exp(-np.clip(forward(ahead), -30, 30))) - labels)
        slope[:-1] += decay * ahead[:-1]
        weights, last = ahead - rate * slope, weights
        ahead = weights + step / (step + 3) * (weights - last)
    return float(weights[-1]), weights[:-1]


@dataclass
class ToxicityModel:
    """A bias, and what each cell of n-grams adds to the log odds."""

    bias: float
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        text, cells = _found(texts, self.weights != 0)
        raw = self.bias + np.bincount(text, self.weights[cells], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train_toxicity(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", most_rows: int = 10_000, least_evidence: float = 4.0,
                   **settings) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as toxic (1) or clean (0).

    At most ``most_rows`` labels are used, those whose key hashes lowest, so the model
    depends neither on the order of rows nor on their number. Labels that are null, or have
    no document, teach nothing; without any, every text scores 0.5. Only counts and chosen
    features reach the driver, never texts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.xxhash64(key).alias("order"), F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
              .orderBy("order", "label").limit(most_rows))
    sample = staged(documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .join(F.broadcast(chosen), "key").select("order", "label", "text"), "labelled")
    toxic, clean = (count_cells(sample.where(kind), _keys, bits=CELL_BITS) for kind in ("label > 0.5", "label <= 0.5"))
    ratios = log_ratios(toxic, clean, least_evidence)
    wanted = ratios != 0

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            owner, cells = _found(part["text"], wanted)
            offsets = np.searchsorted(owner, np.arange(len(part) + 1))
            yield pa.record_batch({"order": part["order"], "label": part["label"], "cells": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(cells, pa.int32()))})

    rows = sample.mapInArrow(extract, "order long, label double, cells array<int>").toArrow()
    rows = rows.sort_by([("order", "ascending"), ("label", "ascending")]).combine_chunks()
    weights = np.zeros(1 << CELL_BITS)
    if not len(rows):
        return ToxicityModel(0.0, weights)
    cells = rows["cells"].combine_chunks()
    row = np.repeat(np.arange(len(rows)), cells.value_lengths().to_numpy())
    used, column = np.unique(cells.flatten().to_numpy(), return_inverse=True)
    bias, found = fit(row, column, ratios[used][column], (rows["label"].to_numpy() > 0.5).astype(float), len(used), **settings)
    weights[used] = found * ratios[used]
    return ToxicityModel(bias, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """The documents with a column ``score`` from 0 to 1; higher means likelier toxic.

    Null texts score as empty ones do. Repeated rows get equal scores; an existing
    column of the new name is replaced.
    """
    kept = [c for c in documents.columns if c != score]
    schema = T.StructType([*documents.select(*kept).schema.fields, T.StructField(score, T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "__text"):
            yield pa.record_batch([*part.columns[:-1], pa.array(model.score(part["__text"]))], names=[*kept, score])

    return documents.select(*kept, F.col(text).alias("__text")).mapInArrow(apply, schema)
