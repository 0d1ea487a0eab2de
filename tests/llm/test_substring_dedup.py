import glob
import random
import re

from pulseroll.llm import substring_dedup
from pulseroll.llm.substring_dedup import drop_repeated_passages
from pulseroll.storage import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    least, result = {}, []
    split = [(key, WORD.findall(text or "")) for key, text in rows]
    runs = lambda words: [(i, tuple(words[i:i + 13])) for i in range(len(words) - 12)]
    for key, words in split:
        for _, run in runs(words):
            if key is not None:
                least[run] = min(key, least.get(run, key))
    for key, words in split:
        gone = {i + j for i, run in runs(words) if key is not None and least[run] < key for j in range(13)}
        result.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=str)


def test_matches_plain_search(spark):
    rng = random.Random(6)
    text = lambda n, letters="abcdefgh": " ".join(rng.choice(letters) + rng.choice("xyé") for _ in range(n))
    passages = [text(n) for n in (12, 13, 14, 20, 70)] + ["a " * 30, "a b " * 20, "a " * 14 + "c"]
    rows = [(i, rng.choice([" ", "\n"]).join([text(rng.randrange(20)), *rng.choices(passages, k=rng.randrange(4)), text(rng.randrange(20))]))
            for i in range(80)]
    rows += [(80, None), (81, ""), (82, passages[4]), (82, passages[4] + " x"), (None, passages[4]), (5, rows[5][1]), (5, rows[5][1]), (90, "b " * 9000)]
    rng.shuffle(rows)
    documents = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, row int")
    got = drop_repeated_passages(documents)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)
    assert drop_repeated_passages(documents.limit(0)).count() == 0


def test_a_passage_in_most_documents_is_not_held_by_one_task(spark, monkeypatch):
    plans, stored = [], substring_dedup.stored
    monkeypatch.setattr(substring_dedup, "stored", lambda frame, label: plans.append(frame._jdf.queryExecution().toString()) or stored(frame, label))
    licence = " ".join(f"w{i}" for i in range(13))
    documents = spark.range(3000).selectExpr("id doc_id", f"concat('{licence} own', id) text")
    got = drop_repeated_passages(documents)
    assert {(r.doc_id, r.n_removed, r.kept.split()[-1]) for r in got.collect()} == {(i, 13 * (i > 0), f"own{i}") for i in range(3000)}
    assert plans and not any("FlatMapGroupsInArrow" in plan for plan in plans)


def test_only_the_table_that_the_result_reads_stays_on_disk(spark):
    folders = lambda: set(glob.glob(shared_dir(spark).removeprefix("file:") + "/pulseroll/*"))
    before = folders()
    passage = " ".join(f"w{i}" for i in range(20))
    got = drop_repeated_passages(spark.range(50).selectExpr("id doc_id", f"concat('{passage} own', id) text"))
    assert len(folders() - before) == 1
    assert got.where("n_removed = 20").count() == 49
