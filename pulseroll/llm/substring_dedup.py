"""Removal of passages that an earlier document already has, by recompression.

Rounds name runs of equal tokens and then neighbouring pairs, always by content, so
equal passages get equal symbols except at their edges. A window of words is represented
by its widest inner symbol, and neighbouring windows mostly share one. So symbols are
exchanged first, once for each run of windows. Only windows whose symbol occurs in several
documents can be repeated; these are exchanged and compared as a whole. Symbols and windows
are first reduced to the smallest key that has them, and the few with a notable share of all
places are looked up where the places are, so no window's places ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.tables import look_up, stored
from pulseroll.llm.words import BASE, Words, chunks, mix, split_words, windows
from pulseroll.storage import discard

ROUNDS = 3
#: A symbol or window with more than one in so many of all places is looked up without an exchange.
FREQUENT = 20_000


def recompress(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of each round: name, width in words, and the range of words that decides
    them. Beyond a document's ends that range is open, since another text may go on there."""
    n, far = len(words.hash), np.int64(1 << 40)
    name, document, width = words.hash, words.document, np.ones(len(words.hash), np.int64)
    low, high = np.arange(n), np.arange(n) + 1

    def beside(values: np.ndarray, step: int, outside: int) -> np.ndarray:
        near = np.full(len(values), outside, values.dtype)
        same = document[1:] == document[:-1]
        if step < 0:
            near[1:][same] = values[:-1][same]
        else:
            near[:-1][same] = values[1:][same]
        return near

    def joined(starts: np.ndarray, names: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> None:
        nonlocal name, document, width, low, high
        width = np.add.reduceat(width, starts)
        low, high = np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)
        name, document = names, document[starts]

    if n:
        lows, highs = beside(low, -1, -far), beside(high, 1, far)
        starts = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (document[1:] != document[:-1])))
        lengths = np.diff(np.append(starts, n)).astype(np.uint64)
        joined(starts, mix(name[starts] * np.uint64(BASE) + lengths), lows, highs)
    for level in range(ROUNDS if n else 0):
        right = (mix(name + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.append(~right[:-1] & right[1:] & (document[1:] == document[:-1]), False)
        second = np.append(False, pair[:-1])
        lows = np.where(right & ~second, beside(low, -1, -far), low)
        highs = np.where(~right & ~pair, beside(high, 1, far), high)
        starts = np.flatnonzero(~second)
        after = name[np.minimum(starts + 1, len(name) - 1)]
        joined(starts, np.where(pair[starts], mix(name[starts] * np.uint64(BASE) + after), name[starts]), lows, highs)
        yield name, width, low, high


def represent(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and representing symbol of each window; a window without an inner
    symbol represents itself."""
    at, keys = windows(words, size)
    best = np.full(len(words.hash) + 1, 2**64 - 1, np.uint64)
    for name, width, low, high in recompress(words):
        ranked = ((np.uint64(31) - np.minimum(width, 31).astype(np.uint64)) << np.uint64(59)) | (name >> np.uint64(5))
        inner = np.flatnonzero(high - low <= size)
        for step in range(size):
            start = low[inner] - step
            fits = (start >= 0) & (start + size >= high[inner])
            np.minimum.at(best, start[fits], ranked[inner[fits]])
    symbol = best[at]
    return at, keys, np.where(symbol == 2**64 - 1, keys, mix(symbol))


def in_several(places: DataFrame, on: str) -> DataFrame:
    """Values of ``on`` that documents with different keys have, with the ``least`` key and
    the number of ``rows``."""
    return (places.groupBy(on).agg(F.min("key").alias("least"), F.max("key").alias("most"), F.count("*").alias("rows"))
            .where("least < most").select(on, "least", "rows"))


def drop_repeated_passages(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """For every row: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by single spaces.

    A word goes if a window of ``size`` words over it also starts in a document with a
    smaller key (an integer); all windows are judged on the input. Null texts have no
    words. Rows that share a key don't shorten each other; a row without a key stays whole
    and shortens no other. Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of neighbouring windows with the same symbol."""
        for part in chunks(batches):
            part = part.filter(part["key"].is_valid())
            words = split_words(part["text"])
            at, _, symbol = represent(words, size)
            owner = words.document[at]
            new = np.ones(len(at), bool)
            new[1:] = (symbol[1:] != symbol[:-1]) | (owner[1:] != owner[:-1])
            runs = np.flatnonzero(new)
            yield placed(part, words, "symbol", symbol[runs], at[runs]).append_column(
                "length", pa.array(np.diff(np.append(runs, len(at))).astype(np.int32)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of these runs."""
        for part in chunks(batches):
            words = split_words(part["text"])
            at, keys = windows(words, size)
            runs = part["runs"].flatten()
            starts = runs.field("place").to_numpy() + np.repeat(words.first[:-1], part["runs"].value_lengths().to_numpy())
            edges = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + runs.field("length").to_numpy(), -1)
            found = np.flatnonzero(np.cumsum(edges)[at] > 0)
            yield placed(part, words, "window", keys[found], at[found])

    def placed(part: pa.RecordBatch, words: Words, name: str, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        owner = words.document[at]
        return pa.record_batch([pa.array(hashes.view(np.int64)), part["key"].cast(pa.int64()).take(pa.array(owner)), part["row"].take(pa.array(owner)),
                                pa.array((at - words.first[owner]).astype(np.int32))], names=[name, "key", "row", "place"])

    named = stored(rows.mapInArrow(symbols, "symbol long, key long, row long, place int, length int"), "symbols")
    shared = stored(in_several(named, "symbol"), "shared")
    runs = stored(look_up(named, shared.drop("least"), "symbol", FREQUENT).groupBy("row")
                  .agg(F.collect_set(F.struct("place", "length")).alias("runs")), "runs")
    discard(named, shared)
    sent = stored(rows.join(runs, "row").select("key", "text", "row", "runs").mapInArrow(send, "window long, key long, row long, place int"), "places")
    discard(runs)
    least = stored(in_several(sent, "window"), "windows")
    places = stored(look_up(sent, least, "window", FREQUENT).where("key > least").groupBy("row")
                    .agg(F.sort_array(F.collect_set("place")).alias("places")), "repeats")
    discard(sent, least)
    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part["text"])
            gone = np.zeros(len(words.hash), bool)
            lists = part["places"]
            starts = lists.flatten().to_numpy() + np.repeat(words.first[:-1], lists.value_lengths().fill_null(0).to_numpy())
            for step in range(size):
                gone[starts + step] = True
            left, stays = words.text(np.flatnonzero(~gone)), np.concatenate([[0], np.cumsum(~gone)])[words.first]
            kept = [b" ".join(left[a:b]).decode() for a, b in zip(stays, stays[1:])]
            removed = np.concatenate([[0], np.cumsum(gone)])
            yield pa.record_batch([part["key"], pa.array(np.diff(words.first), pa.int64()),
                                   pa.array(removed[words.first[1:]] - removed[words.first[:-1]], pa.int64()), pa.array(kept, pa.string())],
                                  names=schema.names)

    return rows.join(places, "row", "left").select("key", "text", "places").mapInArrow(remove, schema)
