"""Near duplicates by a grouped prefix join on word shingles.

Two documents link if the Jaccard similarity of their shingle sets reaches a threshold.
Shingles are ordered by rarity; sets that similar must share one of their few rarest
shingles, their prefixes. Documents with the same size and prefix are one group, and only
groups are joined. Groups that pass are expanded to their members. Short sketches of the
sets refute most pairs that don't link; of the others the whole sets are compared.

A crowd of near copies would give all pairs of its members. So each group is first tried
against a few others of each crowd only: the one with most in common with the rest, which
is often the original, and some drawn by hash. What links becomes one component. The full
join then leaves out pairs within a component, which cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseroll.llm.tables import cells_of, components, count_cells, look_up, stored
from pulseroll.llm.words import BASE, Words, chunks, mix, split_words, windows
from pulseroll.storage import discard


#: Words and shingles are counted in so many cells each, as a power of two.
RARITY_BITS = 21
#: Levels of rarity: eight for each doubling, with room for rare shingles below one document.
LEVEL_BITS, LOWEST = 10, -600


@dataclass
class Rarity:
    """Estimates how many documents hold a shingle. Most shingles are too rare to be counted
    in a table of fixed size, so the frequencies of its words tell what to expect; a cell
    far above the others shows a passage that many documents share. Equal shingles always
    get equal levels, and the join is exact for any order."""

    words: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, text: str, size: int) -> Rarity:
        def keys(part: pa.RecordBatch) -> np.ndarray:
            words = split_words(part["text"], lower=True)
            return np.concatenate([words.hash >> np.uint64(1), shingle_sets(words, size)[0] >> np.uint64(1) | np.uint64(1 << 63)])

        words, shingles = np.split(count_cells(documents, keys, text, bits=RARITY_BITS + 1, kind=np.uint32).astype(float), 2)
        total, usual = max(words.sum(), 1.0), shingles.mean()
        shared = np.where(shingles > usual + 6 * np.sqrt(usual) + 1, 8 * np.log2(np.maximum(shingles - usual, 1)), LOWEST)
        expected = 8 * np.log2((words + 1) / total) + 8 * np.log2(total) / size
        return cls(np.round(expected).astype(np.int16), np.round(shared).astype(np.int16))

    def rank(self, words: Words, at: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
        """The shingles with their level in the highest bits, so that rare ones sort first."""
        sums = np.concatenate([[0], np.cumsum(self.words[cells_of(words.hash, RARITY_BITS)], dtype=np.int64)])
        level = np.maximum(sums[at + size] - sums[at], self.shingles[cells_of(keys, RARITY_BITS)]) - LOWEST
        return level.clip(0, (1 << LEVEL_BITS) - 1).astype(np.uint64) << np.uint64(64 - LEVEL_BITS) | keys >> np.uint64(LEVEL_BITS)


def shingle_sets(words: Words, size: int, rank: Callable[..., np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document in ascending order, one document after the other,
    and where each begins. A document with fewer words than a shingle has all of them as its
    only one. ``rank`` may turn hashes into others that sort differently."""
    at, keys = windows(words, size)
    if rank:
        keys = rank(words, at, keys, size)
    owner, counts = words.document[at], np.diff(words.first)
    for document in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.uint64(counts[document])
        for value in words.hash[words.first[document]:words.first[document + 1]]:
            total = np.uint64((int(total) * BASE + int(value)) % 2**64)
        keys, owner = np.append(keys, mix(np.array([total]))), np.append(owner, document)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _signature(keys: np.ndarray) -> int:
    """A 64-bit hash of a sequence of hashes."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(keys * np.uint64(BASE))) + np.uint64(len(keys))], np.uint64)).view(np.int64)[0])


def sketch(keys: np.ndarray) -> bytes:
    """Parities of how many keys fall into each of two to four cells a key."""
    cells = 1 << max(6, (2 * len(keys) - 1).bit_length())
    return np.packbits((np.bincount((keys & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).astype(bool)).tobytes()


def least_apart(x: pa.Scalar, y: pa.Scalar) -> int:
    """A lower bound, from their sketches, of how many keys only one of two sets has. Each
    such key changes one parity; keys that both have change none."""
    x, y = sorted((np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 75, partners: int = 3, broadcast_sets: int = 2_000_000) -> DataFrame:
    """For every row: ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    can be reached over links, its own included.

    Texts without words have no shingles and link with nothing. Rows with equal texts
    always link; rows that share a key are judged by their own texts. A row without a key
    links as any other, but names a component only if no member has a key. Other columns
    are ignored. ``partners`` is the number of others that a group is tried against first;
    it changes the work, not the result.
    """
    rarity = Rarity.of(documents, text, shingle)

    def ordered(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Each document's shingles, rarest first."""
        ranks, first = shingle_sets(split_words(part["text"], lower=True), shingle, rarity.rank)
        for a, b in zip(first, first[1:]):
            yield ranks[a:b]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows = []
            for ranks in ordered(part):
                n = len(ranks)
                prefix = ranks[:n - -(-percent * n // 100) + 1]
                rows.append((n, _signature(ranks), _signature(np.append(prefix, np.uint64(n))), prefix.view(np.int64), sketch(ranks))
                            if n else (0, None, None, None, None))
            yield pa.record_batch([part["key"], part["origin"], *[pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()))]],
                names=["key", "origin", "n", "set", "group", "prefix", "sketch"])

    # The origin of a set is the hash of a text that has it, by which the text is found again.
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("origin"))
    schema = T.StructType([source.schema["key"], *[T.StructField(c, T.LongType()) for c in ("origin", "n", "set", "group")],
                           T.StructField("prefix", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])
    described = stored(source.mapInArrow(describe, schema), "sets")

    some = described.where("n > 0")
    members = stored(some.groupBy("group", "set").agg(F.min("n").alias("n"), F.min("sketch").alias("sketch"), F.min("origin").alias("origin")), "members")
    heads = members.groupBy("group").agg(F.min("set").alias("head"))
    groups = stored(some.groupBy("group").agg(F.min("n").alias("n"), F.first("prefix").alias("prefix"), (F.min("set") != F.max("set")).alias("mixed")), "groups")
    postings = groups.select("group", "n", "mixed", F.posexplode("prefix").alias("place", "token"))
    shared = stored(postings.groupBy("token").agg(F.sum(F.when(F.col("mixed"), 2).otherwise(1)).alias("sets")).where("sets > 1").select("token"), "shared")
    live = stored(postings.drop("mixed").join(shared, "token"), "postings")
    discard(groups, shared)

    def sets_of(wanted: DataFrame) -> DataFrame:
        """Shingle sets of these members. Unless they are very many, only their texts are split again."""
        few = wanted.count() <= broadcast_sets
        texts = source.join(F.broadcast(wanted.select("origin")), "origin", "left_semi") if few else source

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in chunks(batches):
                found = [ranks for ranks in ordered(part) if len(ranks)]
                yield pa.record_batch({"set": pa.array([_signature(r) for r in found], pa.int64()),
                                       "ranks": pa.array([r.tobytes() for r in found], pa.binary())})

        built = texts.select("text").mapInArrow(build, "set long, ranks binary")
        return built.join(F.broadcast(wanted.select("set")) if few else wanted.select("set"), "set").groupBy("set").agg(F.first("ranks").alias("ranks"))

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose sketches don't show that they differ too much."""
        for batch in batches:
            both = np.add(batch["n"], batch["m"])
            apart = np.array([least_apart(x, y) for x, y in zip(batch["x"], batch["y"])], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (both - apart) >= 2 * percent * both))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose whole sets are similar enough."""
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, len(whole), 500)):
            good = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that link, stored."""
        near = (pairs.join(members.select(F.col("set").alias("a"), "n", F.col("sketch").alias("x")), "a")
                .join(members.select(F.col("set").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("y")), "b"))
        near = stored(near.mapInArrow(plausible, "a long, b long"), "pairs")
        wanted = near.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = stored(wanted.join(members.select("set", "origin"), "set"), "wanted")
        sets = sets_of(wanted)
        links = (near.join(sets.select(F.col("set").alias("a"), F.col("ranks").alias("x")), "a")
                 .join(sets.select(F.col("set").alias("b"), F.col("ranks").alias("y")), "b")
                 .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))
        links = stored(links, "links")
        discard(near, wanted)
        return links

    def may_link(n: str, place: str, m: str, other: str) -> Column:
        """Length and position bounds of two sets that meet at these places of their order."""
        n, place, m, other = map(F.col, (n, place, m, other))
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
            (100 + percent) * F.least(n - place, m - other) >= percent * (n + m))

    within = members.join(heads, "group").where("set != head").select(F.col("head").alias("a"), F.col("set").alias("b"))
    common = live.groupBy("group").agg((-F.count("*") / F.max("n")).alias("common"))
    found = [F.col(c) for c in ("group", "n", "place")]
    orders = [F.struct("common", *found), *[F.struct(F.xxhash64("group", F.lit(i)).alias("draw"), *found) for i in range(1, partners)]]
    first = live.join(common, "group").groupBy("token").agg(*[F.min(order).alias(f"p{i}") for i, order in enumerate(orders)])
    chosen = live.join(first, "token").groupBy("group").agg(*[
        F.min(F.when((F.col("group") != F.col(f"p{i}.group")) & may_link("n", "place", f"p{i}.n", f"p{i}.place"), F.col(f"p{i}"))).alias(f"p{i}")
        for i in range(partners)])
    nearest = (chosen.join(heads, "group").select(F.col("head").alias("a"), F.explode(F.array(*[f"p{i}.group" for i in range(partners)])).alias("group"))
               .join(heads, "group").where("a != head").select(F.least("a", "head").alias("a"), F.greatest("a", "head").alias("b")))
    links = verified(within.union(nearest).distinct())

    # A group's members in one component are a part of it. Parts of different components are
    # joined where their common shingles begin: not where both had the same one just before.
    roots = components(links).select(F.col("node").alias("set"), "root")
    parts = stored(members.select("group", "set").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")), "parts")
    known = stored(live.join(parts.select("group", "root").distinct(), "group"), "known")
    discard(live)
    between = known.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("token")
    order = Window.partitionBy("group", "root").orderBy("place")
    left = stored(known.join(between, "token").select("*", *[F.lag("token", i).over(order).alias(f"before{i}") for i in (1, 2)]), "open")
    discard(known)
    went_on = reduce(or_, [F.col(f"x.before{i}") == F.col(f"y.before{j}") for i in (1, 2) for j in (1, 2)])
    met = (left.alias("x").join(left.alias("y"), "token")
           .where((F.col("x.root") < F.col("y.root")) & may_link("x.n", "x.place", "y.n", "y.place") & ~F.coalesce(went_on, F.lit(False)))
           .select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "xy" for c in ("group", "root")]).distinct())
    rest = (met.join(parts.toDF("a", "x_group", "x_root"), ["x_group", "x_root"])
            .join(parts.toDF("b", "y_group", "y_root"), ["y_group", "y_root"]).select("a", "b"))
    more = verified(rest)
    discard(members, parts, left)
    roots = components(links.union(more)).select(F.col("node").alias("set"), "root")
    discard(links, more)

    sizes = some.groupBy("set").agg(F.min("key").alias("least"), F.count("*").alias("rows"))
    rooted = stored(sizes.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")), "roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component"), F.count("*").alias("rows"))
    named = look_up(rooted.select("set", "root", F.col("rows").alias("copies")), least, "root")
    placed = look_up(some.select("key", "n", "set"), named.select("set", "component", F.col("copies").alias("rows")), "set")
    result = stored(placed.select("key", "n", "component").union(described.where("n = 0").select("key", "n", F.col("key").alias("component"))), "components")
    discard(described, rooted)
    return result.toDF(key, "n_shingles", "component_id")
