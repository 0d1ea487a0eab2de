"""Contamination is compared with a plain search for every window in every text."""

import random
import re

from pulseroll.llm.decontamination import contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, benchmark):
    own, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        theirs = words(passage)
        for i in range(max(len(theirs) - 12, min(1, len(theirs)))):
            window = theirs[i:i + 13]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    items.add(item)
    return len(own), len(hit), sorted(str(i) for i in items if i is not None)


def test_matches_plain_search(spark):
    rng = random.Random(7)
    vocabulary = ["the", "of", "Été", "x1", "and", "ÄB", "b", "c"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n", "'"]) for _ in range(n))
    benchmark = [(i, text(n)) for i, n in enumerate([1, 2, 3, 12, 13, 14, 30, 60])]
    benchmark += [(8, None), (9, " .,"), (3, "another text of item three"), (None, text(20)), (10, benchmark[6][1])]
    documents = [text(rng.randrange(40)) for _ in range(30)] + [None, "", "  ", "."]
    documents += [text(9) + " " + benchmark[i][1].upper() + "! " + text(9) for i in range(8)]
    documents += [" ".join([benchmark[6][1]] * 3), benchmark[-2][1], "x " * 3000 + benchmark[7][1]]
    rows = [(i, d, "en", 5) for i, d in enumerate(documents)]
    for chosen in (benchmark, benchmark[5:7], []):
        for limit in (1000, 0):
            got = find_contamination(
                spark.createDataFrame(rows, "doc_id long, text string, words string, row int"),
                spark.createDataFrame(chosen, "item_id long, text string"), broadcast_shingles=limit)
            got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()}
            assert got == {i: expected(d, chosen) for i, d, *_ in rows}


def test_rows_are_judged_one_by_one(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    documents = spark.createDataFrame([(1, passage), (1, passage), (1, "other"), (None, passage)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    got = find_contamination(documents, benchmark).withColumn("bad", contaminated())
    assert sorted((r.doc_id or 0, r.n_hit, r.bad) for r in got.collect()) == [
        (0, 13, True), (1, 0, False), (1, 13, True), (1, 13, True)]
    assert find_contamination(documents.limit(0), benchmark).count() == 0
