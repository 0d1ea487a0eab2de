"""Quality classifier: a factorisation machine over hashed words and text structure.

Every distinct word, every binned structure statistic and every binned metadata value
is a feature with a weight and a short vector. The score adds the weights and the
pairwise products of the vectors; the sum-of-squares identity gives all pairs in time
linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.words import chunks, per_document, repeated_windows, split_words

WORD_BUCKETS = 1 << 16
#: Bins of one statistic or metadata column; each has its own features after the words.
BINS = 64

CHARACTER_CLASSES = np.stack([
    np.isin(np.arange(256), list(characters)) for characters in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&|<>@^~_=+/\\{}[]`", b"\n")])


@dataclass
class Features:
    """Sparse rows: row r has ``index[first[r]:first[r + 1]]`` with the values beside."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def rows(self, start: int, stop: int) -> Features:
        at = slice(self.first[start], self.first[stop])
        return Features(self.index[at], self.value[at], self.first[start:stop + 1] - self.first[start])


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bins that are fine near 0, where most shares lie."""
    return np.rint((BINS - 1) * np.sqrt(part / np.maximum(whole, 1))).astype(np.int64).clip(0, BINS - 1)


def _size_bin(values: np.ndarray) -> np.ndarray:
    """Two bins for each doubling; the last one holds missing values."""
    known = np.isfinite(values)
    bins = np.rint(2 * np.log2(1 + np.maximum(np.where(known, values, 0), 0))).astype(np.int64)
    return np.where(known, bins.clip(0, BINS - 2), BINS - 1)


def features(batch: pa.RecordBatch) -> Features:
    """Features of a batch: the text column first, then numeric metadata columns."""
    words = split_words(batch.column(0), lower=True)
    raw = split_words(batch.column(0))
    n, document = len(batch), words.document
    key = np.sort((document.astype(np.uint64) << np.uint64(32)) | (words.hash % np.uint64(WORD_BUCKETS)))
    key = key[np.diff(key, prepend=np.uint64(2**64 - 1)) != 0]
    owner, index = (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
    distinct = np.bincount(owner, minlength=n)
    value = (1 / np.sqrt(np.maximum(distinct, 1)))[owner]

    n_words = np.diff(words.first)
    in_words = per_document(words.ends - words.starts, words.first)
    stops = np.concatenate([[0], np.cumsum(in_words)])
    inside = np.repeat(words.starts - np.concatenate([[0], np.cumsum(words.ends - words.starts)[:-1]]) if len(words.starts) else words.starts,
                       words.ends - words.starts) + np.arange(stops[-1])
    shown = raw.data[inside]
    shares = [per_document(kind[shown], stops) for kind in CHARACTER_CLASSES[:-1]]
    bins = [_share_bin(count, in_words) for count in shares]
    bins += [_share_bin(distinct, n_words), _share_bin(per_document(repeated_windows(words, 3), words.first), n_words),
             _size_bin(4 * in_words / np.maximum(n_words, 1)), _size_bin(n_words.astype(float))]
    bins += [_size_bin(c.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)) for c in batch.columns[1:]]

    extra = np.stack([WORD_BUCKETS + BINS * k + b for k, b in enumerate(bins)], axis=1)
    counts = np.bincount(owner, minlength=n) + extra.shape[1]
    order = np.argsort(np.concatenate([owner, np.repeat(np.arange(n), extra.shape[1])]), kind="stable")
    return Features(np.concatenate([index, extra.ravel()])[order],
                    np.concatenate([value, np.full(extra.size, 1 / np.sqrt(extra.shape[1]))])[order],
                    np.concatenate([[0], np.cumsum(counts)]))


@dataclass
class FactorisationMachine:
    """Bias, one weight and one vector for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores and, for each row, the sum of its features' weighted vectors."""
        scaled = self.factors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.first[:-1])
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), x.first[:-1])
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.first[:-1])
        return self.bias + linear + ((total ** 2).sum(axis=1) - squares) / 2, total

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -30, 30)))


def fit(x: Features, labels: np.ndarray, *, factors: int = 8, epochs: int = 12, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Logistic loss, minimised by AdaGrad steps over small batches. Without rows every
    score is 0.5."""
    rng, size = np.random.default_rng(seed), int(x.index.max(initial=0)) + 1
    size = max(size, WORD_BUCKETS + BINS * 32)
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, factors)))
    if not len(labels):
        return FactorisationMachine(0.0, model.weights, np.zeros((size, factors)))
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen = np.full((size, 1 + factors), 1e-6)
    starts = np.arange(0, len(labels), batch)
    for _ in range(epochs):
        for start in rng.permutation(starts):
            part = x.rows(start, min(start + batch, len(labels)))
            raw, total = model.sums(part)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[start:start + batch]
            row = np.repeat(np.arange(len(error)), np.diff(part.first))
            scale = error[row] * part.value
            slope = np.concatenate([np.ones((len(row), 1)), total[row] - model.factors[part.index] * part.value[:, None]], axis=1)
            touched, place = np.unique(part.index, return_inverse=True)
            step = np.stack([np.bincount(place, column) for column in (slope * scale[:, None]).T], axis=1)
            step[:, 0] += decay * model.weights[touched]
            step[:, 1:] += decay * model.factors[touched]
            seen[touched] += step ** 2
            step *= rate / np.sqrt(seen[touched])
            model.weights[touched] -= step[:, 0]
            model.factors[touched] -= step[:, 1:]
            model.bias -= rate * float(error.mean())
    return model


def train_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                  label: str = "quality", metadata: Sequence[str] = (), most_rows: int = 10_000,
                  **settings) -> FactorisationMachine:
    """Fit a model to the documents that ``labels`` marks as good (1) or bad (0).

    At most ``most_rows`` labels are used, those whose key hashes lowest, so the model
    depends neither on the order of rows nor on their number. Labels that are null, or have
    no document, teach nothing. Only features reach the driver, never texts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.xxhash64(key).alias("order"), F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
              .orderBy("order", "label").limit(most_rows))
    chosen = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                               *[F.col(c).cast("double").alias(f"metadata_{i}") for i, c in enumerate(metadata)])
              .join(F.broadcast(chosen), "key").drop("key"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            x = features(part.select([i for i, name in enumerate(part.schema.names) if name not in ("order", "label")]))
            offsets = pa.array(x.first, pa.int32())
            yield pa.record_batch({"order": part["order"], "label": part["label"],
                                   "index": pa.ListArray.from_arrays(offsets, pa.array(x.index, pa.int32())),
                                   "value": pa.ListArray.from_arrays(offsets, pa.array(x.value.astype(np.float32)))})

    rows = chosen.mapInArrow(extract, "order long, label double, index array<int>, value array<float>").toArrow()
    rows = rows.sort_by([("order", "ascending"), ("label", "ascending")]).combine_chunks()
    if not len(rows):
        return fit(Features(np.zeros(0, np.int32), np.zeros(0), np.zeros(1, np.int64)), np.zeros(0), **settings)
    index, value = rows["index"].combine_chunks(), rows["value"].combine_chunks()
    counts = index.value_lengths().to_numpy()
    x = Features(index.flatten().to_numpy(), value.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]))
    return fit(x, rows["label"].to_numpy(), **settings)


def score_quality(documents: DataFrame, model: FactorisationMachine, *, text: str = "text",
                  metadata: Sequence[str] = (), score: str = "score") -> DataFrame:
    """The documents with a column ``score`` from 0 to 1; higher means likelier good.

    Null texts score as empty ones do. Repeated rows get equal scores; an existing
    column of the new name is replaced.
    """
    kept = [c for c in documents.columns if c != score]
    inputs = [F.col(text).alias("__text"), *[F.col(c).cast("double").alias(f"__metadata_{i}") for i, c in enumerate(metadata)]]
    schema = T.StructType([*documents.select(*kept).schema.fields, T.StructField(score, T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "__text"):
            scores = model.score(features(part.select(list(range(len(kept), part.num_columns)))))
            yield pa.record_batch([*part.columns[:len(kept)], pa.array(scores)], names=[*kept, score])

    return documents.select(*kept, *inputs).mapInArrow(apply, schema)
