import os
import pickle
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pulseroll.llm.sentencepiece_transducer import PieceTransducer, decode_pieces, encode_pieces

ALPHABET = ["a", "b", "the", "tion", "is", " ", "  ", "▁", "\n", "\t", "\0", "é", "ß", "日", "本", "😀", "ﬁ", "　", "<s>", "<0x0A>", "1", ".", "…", "="]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return pickle.loads(pickle.dumps(PieceTransducer.load(model_file)))


def ids(model, text):
    return memoryview(model.encode(text)).cast("i").tolist()


def test_same_pieces_as_the_published_encoder(spark, data_dir, model, model_file):
    published, rng = SentencePieceProcessor(model_file=model_file), random.Random(11)
    texts = ["", " ", "x", *(c * n for c in (" ", "a", "=", "ab", " a", "\n") for n in range(1, 40))]
    texts += ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(1, 30))) for _ in range(4000)]
    texts += ["".join(rng.choice("aeinrst") for _ in range(40)) for _ in range(500)]
    texts += [r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).collect()]
    for text in texts:
        assert ids(model, text) == published.encode(text), text[:200]
    assert model.decode(pa.array([ids(model, t) for t in texts], pa.list_(pa.int32()))).to_pylist() == [t.replace("▁", " ") for t in texts]


def test_rows_of_any_kind(spark, model):
    texts = [None, "", " ", "two  words", "two  words", "x" * 100_000 + " y" * 100_000, "é\n"]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_pieces(documents, model)
    rows = decode_pieces(encoded, model, text="back").orderBy("doc_id").collect()
    assert [r.back for r in rows] == texts
    assert [r["ids"] for r in rows] == [None if t is None else ids(model, t) for t in texts]
    assert encode_pieces(documents.limit(0), model).count() == 0
