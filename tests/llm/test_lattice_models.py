"""The forward recursion is compared with a list of all segmentations, the word counts
with plain counting, and language identification with documents kept out of training."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseroll.llm.language_id import identify_language, train_languages
from pulseroll.llm.lattice import Lattice, Vocabulary, WordScores, rank_scores
from pulseroll.llm.lm_scoring import score_likelihood
from pulseroll.llm.words import Spans, split_words


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_all_segmentations_are_summed(vocabulary):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = rank_scores(vocabulary)
    ids = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            ids[0, bytes([int(piece[1:-1], 16)])] = i
        elif i > 2:
            ids[int(piece[0] == "▁"), piece.removeprefix("▁").encode()] = i

    def paths(text, first=1):
        """All ways to spell the text; at first, a leading space must be spelled too."""
        if not text and not first:
            return [[]]
        return [[ids[first, text[:n]], *rest] for n in range(1 - first, len(text) + 1) if (first, text[:n]) in ids for rest in paths(text[n:], 0)]

    texts = ["the nation été 日本 x", "a\0b"]
    words = split_words(pa.array(texts))
    at = np.arange(len(words.hash))
    lattice = Lattice.of(words, at, vocabulary)
    uses = np.zeros(vocabulary.size)
    for word, log in zip(words.text(at), lattice.words(scores)[:, 0]):
        chances = [math.exp(sum(scores[i, 0] for i in path)) for path in paths(word)]
        assert log == pytest.approx(math.log(sum(chances)))
        for path, chance in zip(paths(word), chances):
            np.add.at(uses, path, chance / sum(chances))
    assert lattice.expected(scores, np.ones(len(at))) == pytest.approx(uses)


@pytest.mark.parametrize("word", ["日本語の文章には空白がない" * 60, "https://example.com/" + "a1b2c3/" * 300, "x" * 1025, "ab" * 70_000])
def test_long_words_are_scored_whole(vocabulary, word):
    words = split_words(pa.array(["one", word]))
    scores = np.hstack([rank_scores(vocabulary), rank_scores(vocabulary)[::-1]])
    data, found = word.encode(), dict(zip(vocabulary.hashes.tolist(), vocabulary.pieces.tolist()))
    spans = Spans.of(np.frombuffer(data, np.uint8))
    ahead = np.full((len(data) + 1, 2), -np.inf)
    ahead[0] = scores[vocabulary.space]
    for end in range(1, len(data) + 1):
        for length in (n for n in vocabulary.lengths if n <= end):
            key = int(spans.hash(np.array([end - length]), np.array([end]))[0])
            if key in found:
                ahead[end] = np.logaddexp(ahead[end], ahead[end - length] + scores[found[key]])
            if end == length and key ^ 1 in found:
                ahead[end] = np.logaddexp(ahead[end], scores[found[key ^ 1]])
        if end > 10_000:
            break
    got = WordScores(vocabulary, scores).of(words, np.argsort(words.hash))[np.argsort(np.argsort(words.hash))]
    if len(data) <= 10_000:
        assert got[1] == pytest.approx(ahead[-1])
    assert np.isfinite(got).all()


def test_languages_held_out(spark, data_dir, vocabulary):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    model = train_languages(documents.where(~held), vocabulary)
    got = identify_language(documents.where(held), model).where("n_chars > 60").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97 and got.score.between(0, 1).all()
    rows = [(1, None, "x"), (1, "", "x"), (2, "½ ² 12 !", "x"), (3, "the and " + "x" * 100_000, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = identify_language(odd, model).toPandas()
    assert got.lang_pred[:3].tolist() == ["und"] * 3 and got.lang_pred[3] in model.languages
    none = train_languages(documents.limit(0), vocabulary)
    assert set(identify_language(odd, none).toPandas().lang_pred) == {"und"}


def test_base_scores(spark, vocabulary):
    texts = [None, "", "A b a", "b c\nC é", "new words a", "A b a", "d " * 3000]
    rows = [(i, t, i not in (4, 5)) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a").replace("C", "c")), None]
    for learn in (F.col("learn"), F.lit(False)):
        counts = Counter(w for i, t, ok in rows if ok and learn is not None for w in split(t)) if "learn" in str(learn) else Counter()
        total, distinct = sum(counts.values()), len(counts)
        for frequent in (2, 1000):
            for r in score_likelihood(documents, learn, vocabulary, frequent_words=frequent).collect():
                tokens = split(texts[r.doc_id])
                assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
                assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens))
                assert r.score < 0 and math.isfinite(r.score)
