import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseroll.llm.tables import cells_of
from pulseroll.llm.toxicity import CELL_BITS, SIZES, fit, log_ratios, ngrams, score_toxicity, train_toxicity


def test_ngrams_are_runs_of_characters():
    texts = ["Ein Öl", "", None, "a\tb", "日本語 です", "a b"]
    found = {}
    for size, (owner, keys) in zip(SIZES, ngrams(pa.array(texts))):
        for i, text in enumerate(texts):
            padded = " " + "".join(c.lower() if c.isascii() else c for c in (text or "")).replace("\t", " ") + " "
            runs = [padded[at:at + size] for at in range(len(padded) - size + 1)]
            assert (owner == i).sum() == len(runs)
            for run, key in zip(runs, keys[owner == i]):
                assert found.setdefault(run, key) == key
    assert len(set(found.values())) == len(found)
    assert cells_of(np.array(list(found.values())), CELL_BITS).max() < 1 << CELL_BITS


def test_ratios_without_evidence_are_left_out():
    ratios = log_ratios(np.array([0, 50, 10, 1]), np.array([60, 0, 10, 0]), 3)
    assert ratios[0] < 0 < ratios[1] and ratios[2] == ratios[3] == 0


def test_regression_finds_the_minimum():
    rng = np.random.default_rng(7)
    x = rng.random((400, 3)) * (rng.random((400, 3)) < 0.6)
    labels = (x @ [3, -4, 1] + rng.normal(0, 1, 400) > 0).astype(float)
    row, column = np.nonzero(x)
    bias, weights = fit(row, column, x[row, column], labels, 3, steps=3000)
    errors = 1 / (1 + np.exp(-(bias + x @ weights))) - labels
    assert np.abs(x.T @ errors / 400 + 1e-4 * weights).max() < 1e-5 and abs(errors.mean()) < 1e-5


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(documents, labels.where(~held))
    scored = score_toxicity(documents.join(labels, "doc_id").where(held), model).select("score", "toxic").toPandas()
    toxic, clean = (scored.score[scored.toxic == t].to_numpy() for t in (1, 0))
    assert (toxic >= 0.3).mean() > 0.75 and (clean < 0.3).mean() > 0.98


def test_rows_of_any_kind(spark):
    schema = "doc_id long, text string, toxic int, score string"
    rows = [(1, None, 1, "x"), (1, "", 0, None), (2, "word " * 300_000, 1, ""), (2, "so so", None, ""), (2, "so so", 0, "")]
    documents = spark.createDataFrame(rows, schema)
    for labelled in (documents, documents.limit(0)):
        model = train_toxicity(documents, labelled)
        got = score_toxicity(documents, model).toPandas()
        assert len(got) == 5 and got.score.between(0, 1).all()
        assert got.score[0] == got.score[1] and got.score[3] == got.score[4]
    assert got.score.tolist() == pytest.approx([0.5] * 5)
    assert score_toxicity(documents.limit(0), model).count() == 0
