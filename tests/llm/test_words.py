"""Word splitting is compared with regular expressions on texts that mix everything."""

import random
import re

import numpy as np
import pyarrow as pa

from pulseroll.llm.words import chunks, repeated_windows, split_words, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed, n=60):
    rng = random.Random(seed)
    return [None, "", " ", "a", " a", "a "] + [
        "".join(rng.choice("aAbé \n\t  日😀") for _ in range(rng.randrange(60))) for _ in range(n)]


def test_words_and_hashes():
    some = texts(1)
    array = pa.array(["left out", *some])[1:]
    words, code = split_words(array), {}
    for d, text in enumerate(some):
        at = np.arange(words.first[d], words.first[d + 1])
        assert [w.decode() for w in words.text(at)] == WORD.findall(text or "")
        assert set(words.document[at]) <= {d}
        for word, value in zip(words.text(at), words.hash[at].tolist()):
            assert code.setdefault(word, value) == value
    assert len(set(code.values())) == len(code)
    assert b"A" not in b"".join(split_words(array, lower=True).text(np.arange(len(words.hash))))
    assert len(split_words(pa.array([], pa.string())).hash) == 0


def test_repeated_windows():
    some = texts(2) + ["a b c a b c", "a b c d a b", "x x x x", "x x x"]
    words, flags = split_words(pa.array(some)), []
    for text in some:
        own = WORD.findall(text or "")
        runs = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        flags += [any(runs.count(runs[j]) > 1 for j in range(max(i - 2, 0), min(i + 1, len(runs)))) for i in range(len(own))]
    assert repeated_windows(words, 3).tolist() == flags
    assert len(windows(words, 10_000)[0]) == 0


def test_chunks_keep_every_row():
    batch = pa.record_batch({"text": pa.array(["x" * n if n % 5 else None for n in range(50)])})
    parts = list(chunks(iter([batch, batch.slice(0, 0)]), most=100))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(len(p) == 1 or sum(len(t or "") for t in p["text"].to_pylist()) <= 100 for p in parts)
