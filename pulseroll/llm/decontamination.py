"""Benchmark decontamination: find evaluation passages inside training documents.

A prefix-filtered set join. Every benchmark item is cut into windows of ``window``
words and every window into shingles of a few words. A document holds a window only
if it holds all of its shingles, so one shingle per window is enough to find every
candidate: the rarest one over the whole corpus. Candidates pass length and position
bounds and are then compared word by word.

One pass over the text finds the places where any benchmark shingle occurs. These
few places, with the words around them, are kept in the cluster's shared folder; the
rarity counts, the join and the comparison read only them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def benchmark_words(text: Column) -> Column:
    """Words of a text: runs of 0-9, a-z and non-ASCII characters after A-Z became
    lower case. Null has no words."""
    plain = F.translate(text, ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _shingle(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def _shingles(words: Column, size: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.transform(starts, lambda at: _shingle(words, at, size))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct windows (``words``) with the items they come from (``items``). An item
    of fewer words than a window is one window."""
    words = benchmark.select(F.col(item).alias("item"), benchmark_words(F.col(text)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    return (words.select("item", "all", F.explode(starts).alias("start"))
            .groupBy(F.slice("all", F.col("start"), window).alias("words"))
            .agg(F.collect_set("item").alias("items")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id",
                       text: str = "text", item: str = "item_id", item_text: str = "text",
                       window: int = 13, shingle: int = 5, broadcast_shingles: int = 1_000_000) -> DataFrame:
    """For every document row: ``key``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window) and ``items`` (sorted ids, as strings, of the
    items with an occurring window).

    Null and wordless texts have no words and no hits, as items they have no windows.
    Rows that repeat, or share a key, are judged one by one. Items that share an id
    count as one; an item without an id marks words but is not listed. Other columns
    are ignored. The benchmark's shingles are broadcast up to ``broadcast_shingles``
    of them and joined by shuffle beyond that.
    """
    windows = (benchmark_windows(benchmark, item, item_text, window)
               .withColumn("size", F.least(F.size("words"), F.lit(shingle))).checkpoint())
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect()) or [shingle]
    by_size = F.lit(None).cast("array<bigint>")
    for k in sizes:
        by_size = F.when(F.col("size") == k, _shingles(F.col("words"), k)).otherwise(by_size)
    tokens = windows.select("words", "items", F.posexplode(by_size).alias("offset", "shingle"))
    known = tokens.select("shingle").distinct()
    if known.count() <= broadcast_shingles:
        known = F.broadcast(known)

    here = F.coalesce("position", F.lit(0))
    every = (documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                              benchmark_words(F.col(text)).alias("text_words"))
             .select("row", "key", "text_words", F.posexplode_outer("text_words").alias("position", "word")))
    found = [_shingle(F.col("text_words"), here, k) for k in sizes]
    every = every.withColumn("shingle", found[0] if len(found) == 1 else F.explode(F.array(*found)))
    before = F.greatest(here - (window - 1), F.lit(0))
    places = (every.join(known.withColumn("known", F.lit(True)), "shingle", "left")
              .where(F.col("known") | (here == 0))
              .select("row", "key", F.size("text_words").alias("n_words"), here.alias("position"), "known", "shingle",
                      before.alias("before"),
                      F.when(F.col("known"), F.slice("text_words", before + 1, 2 * window - 1)).alias("around"))
              .checkpoint())

    rarity = places.where("known").groupBy("shingle").agg(F.count("*").alias("seen"))
    rarest = (tokens.join(rarity, "shingle", "left").groupBy("words")
              .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "offset", "shingle")).alias("rare"),
                   F.first("items").alias("items"))
              .where("rare.seen > 0").select("words", "items", "rare.offset", "rare.shingle"))
    start, length = F.col("position") - F.col("offset"), F.size("words")
    hits = (places.where("known").join(rarest, "shingle")
            .where((start >= 0) & (start + length <= F.col("n_words")))
            .where(F.slice("around", start - F.col("before") + 1, length) == F.col("words"))
            .select("row", start.alias("start"), (start + length).alias("end"), "items"))

    earlier = (Window.partitionBy("row").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    marked = (hits.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
              .groupBy("row").agg(F.sum("new").alias("n_hit"), F.flatten(F.collect_set("items")).alias("items")))
    items = F.array_sort(F.array_distinct(F.col("items").cast("array<string>")))
    return (places.groupBy("row").agg(F.first("key").alias(key), F.first("n_words").cast("long").alias("n_words"))
            .join(marked, "row", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(items, F.array().cast("array<string>")).alias("items")))


def contaminated(one_in: int = 20) -> Column:
    """Whether at least one in so many of a document's words is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
