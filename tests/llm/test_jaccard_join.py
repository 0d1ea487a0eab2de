"""Components are compared with those of all pairs of small documents."""

import glob
import random
import re

import numpy as np
import pyarrow as pa

from pulseroll.llm.jaccard_join import least_apart, near_duplicates, sketch
from pulseroll.storage import shared_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}


def expected(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_matches_all_pairs(spark):
    rng = random.Random(9)
    text = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n)]
    texts = [None, "", " ", "a b", "A  b", "a b c", "é"]
    passage = text(30)
    for _ in range(12):
        base = text(rng.randrange(20, 160))
        for _ in range(rng.randrange(1, 12)):
            near = list(base)
            for _ in range(rng.randrange(0, 6)):
                near[rng.randrange(len(near))] = rng.choice("pqrst")
            texts.append(" ".join(near + passage * (rng.random() < 0.2)))
    texts += [texts[-1], texts[-1].upper(), " ".join(passage), "q " * 5000]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(texts)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(4)
    for _ in range(300):
        keys = np.unique(rng.integers(0, 2**63, rng.integers(2, 900)).astype(np.uint64))
        x, y = (keys[rng.random(len(keys)) < share] for share in (0.9, rng.random()))
        bound = least_apart(*[pa.scalar(sketch(k), pa.binary()) for k in (x, y)])
        assert bound <= len(np.setxor1d(x, y))
    assert least_apart(pa.scalar(sketch(keys), pa.binary()), pa.scalar(sketch(keys), pa.binary())) == 0


def test_null_and_shared_keys(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (5, "g h i j k l"), (None, "G h i j k l"), (3, "g h i j k l"), (3, "m n"), (3, "m n"), (None, "")]
    got = near_duplicates(spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, root int"))
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got.collect())
    assert found == [(0, 0, 0), (0, 2, 0), (0, 2, 0), (0, 2, 3), (3, 1, 3), (3, 1, 3), (3, 2, 3), (5, 2, 3)]


def test_only_tables_that_the_result_reads_stay_on_disk(spark):
    files = lambda: set(glob.glob(shared_dir(spark).removeprefix("file:") + "/pulseroll/*"))
    before = files()
    got = near_duplicates(spark.range(60).selectExpr("id doc_id", "concat('a b c d e f g h i j k l m n o p q r s t u v ', id % 20) text"))
    assert {tuple(r) for r in got.select("n_shingles", "component_id").collect()} == {(19, 0)}
    assert {folder.rsplit("/", 1)[1].split("-")[0] for folder in files() - before} <= {"components", "labels"}


def test_only_texts_of_sets_to_compare_are_split_again(spark, monkeypatch):
    near = "a b c d e f g h i j k l m n o p q r s t u v "
    rows = [(0, near + "w"), (1, near + "x"), (2, (near + "x").upper()), *[(i, " ".join(f"{i}.{j}" for j in range(20))) for i in range(3, 40)]]
    documents, split = spark.createDataFrame(rows, "doc_id long, text string"), []
    whole = type(documents).mapInArrow

    def watched(frame, function, *args, **kwargs):
        if frame.columns == ["text"] and function.__name__ == "build":
            split.append(frame.count())
        return whole(frame, function, *args, **kwargs)

    monkeypatch.setattr(type(documents), "mapInArrow", watched)
    got = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    assert got == {i: i if i > 2 else 0 for i in range(40)}
    assert split and max(split) <= 3
