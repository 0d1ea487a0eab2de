"""Prefix trie of conversations, built like a burst trie.

Conversations that begin with the same turns share the nodes of those turns, so that work
on a shared beginning, such as encoding it, need be done only once. Copies of a conversation
are handled as one. All distinct ones start in a single container. A container with too many
is burst: it becomes a node of the trie's head, and its conversations go on to containers by
their next turn. The containers that remain are sorted, each in one task, and swept into
nodes in a single pass that holds one path and the children of its nodes.

The head has few nodes however large the input is, since each has at least a fixed share of
all conversations below it. So it can be completed on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseroll.storage import staged

ROOT = bytes(16)
NOTHING = hashlib.sha256().hexdigest()
#: Ids that differ only in so many low bits are joined before they are hashed.
ID_BITS = 16
ROWS = 10_000

NODE = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def sequences(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Each conversation with its ``path``, which has a digest of all turns so far for each
    turn, the ``words`` of each turn, and ``end``, the last digest.

    Turns go by number, null first; those with the same number by role, then by digest.
    Null roles and texts count as empty, and rows without a ``conv_id`` are left out.
    ``members`` may name conversations that count even if they have no turns. The digests
    of a conversation, not its texts, must fit in a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\t-\r]+")).cast("long")
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), content.alias("content"), words.alias("words")).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = (rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
               .agg(F.sort_array(F.collect_list("turn")).alias("turns")).select("conv_id", "turns.content", "turns.words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for contents in batch["content"]:
                path, last = [], ROOT
                for content in contents.as_py():
                    last = hashlib.blake2b(last + content, digest_size=16).digest()
                    path.append(last)
                paths.append(path)
            yield pa.record_batch({"conv_id": batch["conv_id"], "path": pa.array(paths, pa.list_(pa.binary())), "words": batch["words"],
                                   "end": pa.array([path[-1] if path else ROOT for path in paths], pa.binary())})

    return ordered.mapInArrow(chain, "conv_id long, path array<binary>, words array<long>, end binary")


def _ends(paths: DataFrame) -> DataFrame:
    """For each distinct path the smallest conversation that has it, their number and a
    digest of their ids. The ids arrive joined, range by range, and are never held at once."""
    joined = (paths.groupBy("end", F.shiftright("conv_id", ID_BITS).alias("range"))
              .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select("end", F.col("ids")[0].alias("conv_id"), "n", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    schema = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, count, hashed, done = None, 0, 0, None, []
        for batch in batches:
            for end, conv_id, n, ids in zip(*(batch[c].to_pylist() for c in ("end", "conv_id", "n", "ids"))):
                if end != last:
                    if last is not None:
                        done.append((first, count, hashed.hexdigest()))
                    last, first, count, hashed = end, conv_id, 0, hashlib.sha256()
                else:
                    hashed.update(b",")
                hashed.update(ids.encode())
                count += n
            if done:
                yield _rows(done, schema)
                done = []
        if last is not None:
            yield _rows([(first, count, hashed.hexdigest())], schema)

    return joined.repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(digest, "conv_id long, n long, ends_sha256 string")


def _head(distinct: DataFrame, capacity: int) -> dict[bytes, dict]:
    """The nodes below the root whose containers hold more than ``capacity`` distinct
    conversations. Ever more turns are tried at once, so a long common beginning takes few
    rounds."""
    head, depth, step = {}, 0, 1
    while True:
        steps = F.sequence(F.lit(depth + 1), F.least(F.size("path"), F.lit(depth + step)))
        nodes = F.transform(steps, lambda i: F.struct(
            F.get("path", i - 1).alias("node"), F.get("path", i - 2).alias("parent"), i.alias("depth"), F.get("words", i - 1).alias("words")))
        found = (distinct.where(F.size("path") > depth).select("conv_id", "n", F.inline(nodes)).groupBy("node")
                 .agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("words").alias("words"),
                      F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.count("*").alias("distinct"))
                 .where(F.col("distinct") > capacity).collect())
        head |= {bytes(row["node"]): row.asDict() | {"parent": bytes(row["parent"] or ROOT)} for row in found}
        depth += step
        deepest = [(bytes(row["node"]),) for row in found if row["depth"] == depth]
        if not deepest:
            return head
        below = distinct.sparkSession.createDataFrame(deepest, "node binary")
        distinct = distinct.join(F.broadcast(below), F.get("path", F.lit(depth - 1)) == F.col("node"), "left_semi")
        step *= 2


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers. A node is complete once a path leaves it; its children
    are then given out with its smallest conversation as theirs."""
    schema = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[kind])
                        for name, kind in (field.split() for field in NODE.split(", "))])
    open_nodes, done = [], []

    def close() -> None:
        node = open_nodes.pop()
        saved = node["saved"] + (node["n"] - 1) * node["words"]
        done.extend((*child[:4], node["conv_id"], *child[5:]) for child in node["children"])
        row = (node["node"], node["parent"], node["depth"], node["conv_id"], None, node["n"], len(node["children"]),
               max(node["leaves"], 1), saved, node["ends"])
        if not open_nodes:
            done.append(row)
            return
        above = open_nodes[-1]
        above["children"].append(row)
        above["n"] += node["n"]
        above["conv_id"] = min(above["conv_id"], node["conv_id"])
        above["leaves"] += row[7]
        above["saved"] += saved

    for batch in batches:
        for top, path, words, conv_id, n, ends in zip(*(batch[c].to_pylist() for c in ("top", "path", "words", "conv_id", "n", "ends_sha256"))):
            same = 0
            while same < len(open_nodes) and top + same < len(path) and open_nodes[same]["node"] == path[top + same]:
                same += 1
            while len(open_nodes) > same:
                close()
            for i in range(top + same, len(path)):
                open_nodes.append({"node": path[i], "parent": path[i - 1] if i else ROOT, "depth": i + 1, "words": words[i], "conv_id": conv_id,
                                   "n": 0, "children": [], "leaves": 0, "saved": 0, "ends": NOTHING})
            open_nodes[-1] |= {"n": n, "conv_id": conv_id, "ends": ends}
            if len(done) >= ROWS:
                yield _rows(done, schema)
                done.clear()
    while open_nodes:
        close()
    for at in range(0, len(done), ROWS):
        yield _rows(done[at:at + ROWS], schema)


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, *, containers: int = 20_000,
                      least_capacity: int = 10_000) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``n_convs`` their number and
    ``parent_conv_id`` the smallest of the node above (the root's is null). ``n_leaves``
    counts the nodes without children below or at the node. ``saved_tokens`` has the words
    that need no second encoding there: those of each node's last turn, times its
    conversations but one. ``ends_sha256`` is a digest of the ids, in order and joined by
    commas, of the conversations that end at the node. Without conversations there are no
    rows. See :func:`sequences` for the order of turns and for nulls. A container is burst
    if it has over ``least_capacity`` distinct conversations and more than one in
    ``containers`` of all.
    """
    spark = turns.sparkSession
    paths = staged(sequences(turns, members), "paths")
    distinct = staged(paths.drop("end").join(_ends(paths), "conv_id"), "distinct-paths")
    total = distinct.agg(F.count("*").alias("rows"), F.sum("n").alias("n"), F.min("conv_id").alias("conv_id")).first()
    if not total["rows"]:
        return spark.createDataFrame([], NODE).drop("node", "parent")
    head = _head(distinct, max(least_capacity, total["rows"] // containers))
    head[ROOT] = {"node": ROOT, "parent": None, "depth": 0, "words": 0, "conv_id": total["conv_id"], "n_convs": total["n"]}
    burst = frozenset(head)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [next((i for i, node in enumerate(path) if node not in burst), len(path)) for path in batch["path"].to_pylist()]
            containers = [path[top].as_py() if top < len(path) else None for path, top in zip(batch["path"], tops)]
            yield pa.record_batch([*batch.columns, pa.array(tops, pa.int32()), pa.array(containers, pa.binary())],
                                  names=[*batch.schema.names, "top", "container"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    placed = staged(distinct.mapInArrow(place, f"{kinds}, top int, container binary"), "containers")
    nodes = staged(placed.where("container IS NOT NULL").repartition("container").sortWithinPartitions("path")
                   .mapInArrow(_sweep, NODE), "nodes")

    for node in head.values():
        node |= {"n_children": 0, "n_leaves": 0, "saved_tokens": (node["n_convs"] - 1) * node["words"], "ends_sha256": NOTHING}
    ended = placed.where("container IS NULL").select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "ends_sha256")
    for row in ended.collect():
        head[bytes(row["node"])]["ends_sha256"] = row["ends_sha256"]
    below = (nodes.where("parent_conv_id IS NULL").groupBy("parent")
             .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    sums = [(bytes(row["parent"]), row) for row in below.collect()]
    for at, row in sums:
        for column in ("n_children", "n_leaves", "saved_tokens"):
            head[at][column] += row[column]
    for node in sorted(head.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = max(node["n_leaves"], 1)
        if node["depth"]:
            above = head[node["parent"]]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]

    names = [field.split()[0] for field in NODE.split(", ")]
    top = spark.createDataFrame([tuple(node.get(name) for name in names) for node in head.values()], NODE)
    tops = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id")))
    whole = nodes.join(tops, nodes.parent == F.col("above"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id"))
    return whole.select(*names).unionByName(top).drop("node", "parent")
