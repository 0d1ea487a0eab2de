"""Vector codes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted in rounds: all parts go to their nearest entries, then the entries move
to the mean of their parts. Between rounds, each part keeps its few closest entries with
lower bounds of their distances, and one bound for all entries besides. When entries move,
the bounds shrink by as much. A part whose own entry stays within all bounds needs no search;
otherwise only the close entries are compared, or all if the outer bound is reached. The
number of close entries falls to what the last round needed.

Components are integers, and so are all distances that decide, so results don't depend on
how rows are spread over tasks. Bounds only tell which of them may be left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseroll.storage import fresh_location

#: Components are kept within this, so that sums of their squares fit in 64 bits.
LARGEST = 1 << 27
#: Up to this, products of components are summed exactly as floating-point numbers.
EXACT_FLOAT = 1 << 22

STATE = "own binary, close binary, bounds binary, outer binary, needed binary, error long"


@dataclass
class Bounds:
    """What is known of one part of each vector: its entry, its close entries and the
    distance that each of these, and every entry besides, has at least."""

    own: np.ndarray
    close: np.ndarray
    lower: np.ndarray
    outer: np.ndarray


def _below(distance: np.ndarray) -> np.ndarray:
    """The distance as a 32-bit number that isn't larger."""
    return np.nextafter(distance.astype(np.float32), np.float32(-np.inf))


def _search(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray]:
    """Nearest entries by comparing all, and the squared distances to them."""
    kind = np.float64 if max(np.abs(x).max(initial=0), np.abs(entries).max()) <= EXACT_FLOAT else np.int64
    a, b = x.astype(kind), entries.astype(kind)
    squares = ((a ** 2).sum(1)[:, None] - 2 * (a @ b.T) + (b ** 2).sum(1)).astype(np.int64)
    own = squares.argmin(1)
    error = squares[np.arange(len(x)), own]
    squares[np.arange(len(x)), own] = -1
    order = np.argpartition(squares, keep + 1, axis=1)[:, :keep + 2] if squares.shape[1] > keep + 2 else np.arange(squares.shape[1])[None].repeat(len(x), 0)
    order = np.take_along_axis(order, np.argsort(np.take_along_axis(squares, order, 1), axis=1), 1)[:, 1:]
    away = _below(np.sqrt(np.take_along_axis(squares, order, 1)))
    outer = away[:, keep] if order.shape[1] > keep else np.full(len(x), np.inf, np.float32)
    return Bounds(own, order[:, :keep], away[:, :keep], outer), error


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((x - entries) ** 2).sum(-1)


def reassign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds, keep: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """New nearest entries after the entries moved by the given distances, the squared
    distances, and how many close entries each part had to compare (one more than it has if
    all entries were)."""
    lower = _below(old.lower - moved[old.close])
    outer = _below(old.outer - moved.max())
    order = np.argsort(lower, axis=1, kind="stable")
    close, lower = (np.take_along_axis(values, order, 1) for values in (old.close, lower))
    own, error = old.own.copy(), _distances(x, entries[old.own])
    reach = np.nextafter(np.sqrt(error).astype(np.float32), np.float32(np.inf))
    needed = (lower <= reach[:, None]).sum(1)
    needed[outer <= reach] = close.shape[1] + 1

    some = np.flatnonzero((needed > 0) & (needed <= close.shape[1]))
    if len(some):
        tried = np.concatenate([own[some, None], close[some]], axis=1)
        squares = _distances(x[some, None], entries[tried])
        error[some] = squares.min(1)
        own[some] = np.where(squares == error[some, None], tried, len(entries)).min(1)
        away = np.where(tried == own[some, None], -1, squares)
        order = np.argsort(away, axis=1, kind="stable")[:, 1:]
        close[some] = np.take_along_axis(tried, order, 1)
        lower[some] = _below(np.sqrt(np.take_along_axis(squares, order, 1)))
    if close.shape[1] > keep:
        outer = np.minimum(outer, lower[:, keep:].min(1))
        close, lower = close[:, :keep], lower[:, :keep]
    every = np.flatnonzero(needed > old.close.shape[1])
    if len(every):
        found, error[every] = _search(x[every], entries, keep)
        own[every], close[every], lower[every], outer[every] = found.own, found.close, found.lower, found.outer
    return Bounds(own, close, lower, outer), error, needed


def integer_vectors(table: DataFrame, *, key: str, vector: str, keep: Sequence[str], scale: int, parts: int) -> DataFrame:
    """The key, the kept columns and ``values``, the components times ``scale``, rounded down.

    Null vectors and those with null or non-finite components are left out, as are those
    whose length can't be cut into equal parts.
    """
    values, largest = F.col(vector).cast("array<double>"), F.lit(float(LARGEST))
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(values, lambda x: F.floor(F.greatest(F.least(x * scale, largest), -largest)).cast("int"))
    return (table.where(usable & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
            .select(F.col(key).alias("key"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], whole.alias("values")))


def _matrix(batch: pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), kind).reshape(len(batch), -1)


def _blobs(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _values(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return batch["values"].flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, -1)


class _Rounds:
    """Tables of one run, of which only the latest is kept."""

    def __init__(self, spark):
        self.spark, self.path = spark, None

    def store(self, frame: DataFrame) -> DataFrame:
        path, last = fresh_location(self.spark, "vector-codes"), self.path
        frame.write.option("compression", "zstd").parquet(path)
        if last:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(last)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.path = path
        return self.spark.read.schema(frame.schema).parquet(path)


def _assign(table: DataFrame, entries: np.ndarray, moved: np.ndarray | None, keep: int) -> DataFrame:
    """All parts with their nearest entries; without ``moved`` nothing is known of them yet."""
    parts = len(entries)
    columns = [c for c in table.columns if c not in [field.split()[0] for field in STATE.split(", ")]]
    kinds = dict(table.dtypes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, found, needed, error = _values(batch, parts), [], [], 0
            if moved is not None:
                own = _matrix(batch, "own", np.uint16)
                close, lower, outer = (_matrix(batch, name, kind).reshape(len(batch), parts, -1)
                                       for name, kind in (("close", np.uint16), ("bounds", np.float32), ("outer", np.float32)))
            for p in range(parts):
                if moved is None:
                    bounds, away = _search(x[:, p], entries[p], keep)
                    used = np.zeros(len(batch))
                else:
                    old = Bounds(own[:, p].astype(np.int64), close[:, p].astype(np.int64), lower[:, p], outer[:, p, 0])
                    bounds, away, used = reassign(x[:, p], entries[p], moved[p], old, keep)
                found.append(bounds)
                needed.append(np.minimum(used, keep + 1))
                error = error + away
            state = [_blobs(np.stack([getattr(b, name) for b in found], axis=1).astype(kind)) for name, kind in (
                ("own", np.uint16), ("close", np.uint16), ("lower", np.float32), ("outer", np.float32))]
            yield pa.record_batch([*[batch[c] for c in columns], *state, _blobs(np.stack(needed, axis=1).astype(np.uint16)), pa.array(error, pa.int64())],
                                  names=[*columns, "own", "close", "bounds", "outer", "needed", "error"])

    return table.mapInArrow(apply, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", " + STATE)


def _totals(table: DataFrame, parts: int, size: int, length: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each entry, the number of its parts and the sums of their components; and how
    many parts had to compare how many close entries."""
    slots = parts * size * (length + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed = np.zeros((parts * size, length + 1), np.int64), np.zeros(keep + 2, np.int64)
        for batch in batches:
            if len(batch):
                x = _values(batch, parts).reshape(-1, length)
                entry = (_matrix(batch, "own", np.uint16) + np.arange(parts) * size).ravel()
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums[used, 1:] += np.add.reduceat(x[order], first)
                sums[used, 0] += np.diff(first, append=len(entry))
                needed += np.bincount(_matrix(batch, "needed", np.uint16).ravel(), minlength=keep + 2)
        totals = np.concatenate([sums.ravel(), needed])
        some = np.flatnonzero(totals)
        yield pa.record_batch({"slot": pa.array(some, pa.int32()), "total": pa.array(totals[some], pa.int64())})

    totals = np.zeros(slots + keep + 2, np.int64)
    for slot, total in table.select("values", "own", "needed").mapInArrow(add, "slot int, total long").groupBy("slot").sum("total").collect():
        totals[slot] = total
    return totals[:slots].reshape(parts, size, length + 1), totals[slots:]


def compress_vectors(table: DataFrame, *, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (), parts: int = 4,
                     size: int = 256, rounds: int = 4, scale: int = 1024, close: int = 8) -> tuple[DataFrame, np.ndarray]:
    """The vectors' codes, and the codebooks: for each part its entries' components.

    Returns the key, the kept columns, ``codes`` (one entry number for each part) and
    ``error``, the squared distance to the coded vector. A codebook starts with the parts of
    the ``size`` vectors with the smallest keys; fewer vectors give fewer entries. Of entries
    equally near the first is taken, and entries that no part takes stay as they are.
    Components count ``scale`` times, rounded down, and at most 2**27 in size. See
    :func:`integer_vectors` for vectors that are left out; so are those that differ in
    length from the first. ``close`` is the number of close entries remembered at first.
    """
    spark = table.sparkSession
    vectors = integer_vectors(table, key=key, vector=vector, keep=keep, scale=scale, parts=parts)
    first = [row["values"] for row in vectors.orderBy("key", "values").limit(size).select("values").collect()]
    names = [F.col("key").alias(key), *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)]]
    if not first:
        return vectors.select(*names, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    vectors = vectors.where(F.size("values") == length)
    entries = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    tables, close = _Rounds(spark), min(close, entries.shape[1] - 1)
    coded = tables.store(_assign(vectors, entries, None, close))
    for step in range(rounds):
        totals, needed = _totals(coded, *entries.shape, close)
        counts = totals[:, :, :1]
        means = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), entries)
        moved = np.nextafter(np.sqrt(_distances(means, entries)), np.inf)
        entries = means
        if step:
            close = min(close, max(int(np.searchsorted(np.cumsum(needed), 0.95 * needed.sum())), 2))
        coded = tables.store(_assign(coded, entries, moved, close))

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch, "own", np.uint16) if len(batch) else np.zeros((0, parts), np.uint16)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * parts, pa.int32()), pa.array(own.ravel().astype(np.int32)))
            yield pa.record_batch([*[batch[c] for c in plain], codes], names=[*plain, "codes"])

    plain = [c for c in coded.columns if c == "key" or c.startswith("kept_")] + ["error"]
    kinds = dict(coded.dtypes)
    result = coded.select(*plain, "own").mapInArrow(numbers, ", ".join(f"{c} {kinds[c]}" for c in plain) + ", codes array<int>")
    return result.select(*names, "codes", "error"), entries
