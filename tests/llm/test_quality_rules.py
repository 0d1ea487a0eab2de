import random
import re

from pulseroll.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words, text = WORD.findall(text or ""), text or ""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_counts_and_fixed_rules(spark):
    rng = random.Random(4)
    texts = [None, "", "\n\n", " a\n a\na\r\n a", "x " * 49 + "\n", "x " * 60]
    texts += ["".join(rng.choice(["a", "Éb", "#c|", " ", " ", "\n", "\t", "日 "]) for _ in range(rng.randrange(400))) for _ in range(80)]
    rows = [(i % 70, t, None if i % 9 == 0 else "en", i) for i, t in enumerate(texts)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source long")).collect()
    seen = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got)
    assert seen == sorted((i, *expected(t)) for i, t, *_ in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_thresholds_follow_the_group(spark):
    rng = random.Random(5)
    text = lambda mark: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + mark for _ in range(80))
    rows = [(i, text("#"), "code") for i in range(200)] + [(200 + i, text(""), "prose") for i in range(200)] + [(400, text("##"), "prose")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.kept for r in judge_quality(documents, groups=["source"]).collect()}
    assert [i for i, kept in got.items() if not kept] == [400]
    assert judge_quality(documents.limit(0), groups=["source"]).count() == 0
