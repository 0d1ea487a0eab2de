"""Columns, types and row keys of the ready-made reports, and the digests that they derive."""

import hashlib
import os
import re
import zlib

import pytest

from pulseroll.llm import reports

HELD = [("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
COLUMNS = {
    "document_secrets": [("n_assign", "bigint"), ("n_access", "bigint"), ("n_hex", "bigint"), ("base_sha256", "string"), ("spans", "string")],
    "document_likelihood": [("held_out", "boolean"), ("n_tokens", "bigint"), ("n_known", "bigint"), ("train_tokens", "bigint"),
                            ("base_score", "double"), ("score", "double")],
    "document_duplicates": [("n_shingles", "bigint"), ("component_id", "bigint")],
    "document_language": [("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")],
    "document_passages": [("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")],
    "document_quality": HELD,
    "document_rules": [*[(c, "bigint") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       ("base_failed", "boolean"), ("kept", "boolean")],
    "document_contamination": [("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"), ("items_sha256", "string"), ("contaminated", "boolean")],
    "document_toxicity": HELD,
}
ONE_IN = {"document_likelihood": (10, 0), "document_language": (5, 0), "document_quality": (5, 0), "document_toxicity": (4, 2)}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_typed_row_per_document(spark, small, name):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    report = getattr(reports, name)(spark, small)
    assert report.dtypes == [("doc_id", "bigint"), *COLUMNS[name]]
    rows = report.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    if name in ONE_IN:
        parts, remainder = ONE_IN[name]
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == remainder) for r in rows)
    if name == "document_secrets":
        for r in rows:
            base = [s for s in r["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")]
            assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
            assert len(base) == r["n_assign"] + r["n_access"] + r["n_hex"]
    if name == "document_passages":
        whole = [r for r in rows if not r["n_removed"]]
        assert whole and all(r["kept_sha256"] == hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])).encode()).hexdigest() for r in whole)
    if name == "document_contamination":
        assert {r["items_sha256"] for r in rows if not r["n_items"]} == {hashlib.sha256().hexdigest()}
