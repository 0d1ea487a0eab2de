import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseroll.llm.quality_classifier import FactorisationMachine, Features, fit, score_quality, train_quality


def test_pairs_are_summed_exactly():
    rng = np.random.default_rng(3)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    x = Features(np.array([0, 3, 8, 2, 4]), np.array([1.0, 2.0, -1.0, 0.5, 3.0]), np.array([0, 3, 5]))
    for row, (start, stop) in enumerate([(0, 3), (3, 5)]):
        i, v = x.index[start:stop], x.value[start:stop]
        pairs = sum(model.factors[i[a]] @ model.factors[i[b]] * v[a] * v[b] for a in range(len(i)) for b in range(a))
        assert model.sums(x)[0][row] == pytest.approx(0.3 + model.weights[i] @ v + pairs)


def test_learns_what_only_pairs_tell():
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, 2, (2000, 2))
    x = Features((pairs + [0, 2]).ravel(), np.ones(4000), np.arange(0, 4001, 2))
    labels = (pairs[:, 0] == pairs[:, 1]).astype(float)
    assert ((fit(x, labels, epochs=40).score(x) > 0.5) == labels).mean() > 0.99


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(documents, labels.where(~held), metadata=["n_chars"])
    scored = score_quality(documents.join(labels, "doc_id").where(held), model, metadata=["n_chars"]).select("score", "quality").toPandas()
    good, bad = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.98
    assert (good >= 0.3).mean() > 0.98 and (bad < 0.3).mean() > 0.9


def test_rows_of_any_kind(spark):
    schema = "doc_id long, text string, quality int, size long, score string"
    rows = [(1, None, 1, None, "x"), (1, "", 0, 5, None), (2, "word " * 300_000, 1, 2**60, ""), (2, "# $ %", None, -5, ""), (2, "# $ %", 0, -5, "")]
    documents = spark.createDataFrame(rows, schema)
    for labelled in (documents, documents.limit(0)):
        model = train_quality(documents, labelled, metadata=["size"])
        got = score_quality(documents, model, metadata=["size"]).toPandas()
        assert len(got) == 5 and got.score.between(0, 1).all()
        assert got.score[3] == got.score[4]
    assert got.score.tolist() == [0.5] * 5
    assert score_quality(documents.limit(0), model, metadata=["size"]).count() == 0
