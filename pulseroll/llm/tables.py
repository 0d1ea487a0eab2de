"""Steps that several operators share: stored intermediate tables and fixed-size counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseroll.llm.words import chunks
from pulseroll.storage import discard, staged

#: Cells that are counted and shipped together.
SLICE = 1 << 18


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared folder and read back, so that losing an executor
    costs no earlier step."""
    return staged(frame, label)


def look_up(rows: DataFrame, table: DataFrame, on: str, share: int = 1000) -> DataFrame:
    """Inner join with a table of one row for each value of ``on``, whose column ``rows``
    tells how many rows have it. The few values with more than one in ``share`` rows are
    looked up where the rows are."""
    many = rows.count() // share + 1000
    frequent = F.broadcast(table.where(F.col("rows") > many).drop("rows"))
    return (rows.join(frequent, on).unionByName(
        rows.join(frequent.select(on), on, "left_anti").join(table.where(F.col("rows") <= many).drop("rows"), on)))


def cells_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Cells of 64-bit hashes: their highest bits."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def count_cells(documents: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], text: str = "text", *,
                bits: int, kind: type = np.uint16) -> np.ndarray:
    """How often hashes fall into each of ``2**bits`` cells, over all documents, up to the
    highest number of the ``kind``.

    A cell counts all hashes that share it, so a count is never too low. The table has one
    size for any input, which bounds what the driver and the tasks hold.
    """
    cells, most = 1 << bits, np.iinfo(kind).max

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.uint32)
        for part in chunks(batches):
            np.add.at(total, cells_of(keys(part), bits), 1)
        yield from rows({i: total[i * SLICE:(i + 1) * SLICE] for i in range(cells // SLICE)})

    def rows(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, counts in slices.items():
            counts = np.minimum(counts, most)
            yield pa.record_batch({"slice": pa.array([i], pa.int32()),
                                   "counts": pa.array([counts.astype(np.min_scalar_type(counts.max())).tobytes()], pa.binary())})

    def unpacked(counts: bytes | pa.Buffer) -> np.ndarray:
        """Counts are sent in the narrowest type that holds them; their size tells which."""
        return np.frombuffer(counts, f"u{len(memoryview(counts)) // SLICE}")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                total[i] = np.minimum(total.get(i, 0) + unpacked(counts.as_buffer()).astype(np.uint64), most)
        yield from rows(total)

    schema, result = "slice int, counts binary", np.zeros(cells, kind)
    parts = documents.select(F.col(text).alias("text")).mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    for row in parts.toLocalIterator():
        result[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = unpacked(row["counts"])
    return result


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: for each node its component's
    smallest node, ``root``. Labels spread along links and jump along themselves, so the
    number of rounds grows with the logarithm of a component's width."""
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    last = labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        spread = labels.join(near, labels.node == near.a).select("node", F.least("root", "near").alias("next"), F.col("root").alias("was"))
        above = labels.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = stored(spread.join(above, "next", "left").select("node", F.least("next", "above").alias("root"), "was"), "labels")
        discard(last)
        last, labels = moved, moved.select("node", "root")
        if moved.where("root != was").isEmpty():
            discard(both)
            return labels
