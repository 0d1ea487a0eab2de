import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, small):
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    got = corpus_pipeline.run(spark, small)
    assert got.columns == [*documents.columns, "ids"]
    ids = [r.doc_id for r in got.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.4 * documents.count() < len(ids) < documents.count()
    assert got.where("text rlike 'AKIA[A-Z0-9]{16}' or size(ids) = 0 and text != ''").isEmpty()


def test_rows_with_repeated_shared_and_null_ids(spark, small):
    passage = spark.read.parquet(os.path.join(small, "benchmark.parquet")).where("size(split(text, ' ')) > 20").first().text
    one, two, three = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "xyz")
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (2, three), (2, passage), (4, None), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_near_duplicates(spark, documents, small)
    kept = [(1, one), (None, two), (2, three), (2, passage), (4, None), (4, None)]
    assert sorted(map(tuple, single.collect()), key=str) == sorted(kept, key=str)
    clean = corpus_pipeline.drop_contaminated(spark, single, small)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([k for k in kept if k[1] != passage], key=str)


def test_columns_of_any_name_and_empty_tables(spark, small):
    names = ["secrets", "row_key", "quality_score", "component_id", "root", "n", "items", "score"]
    documents = (spark.read.parquet(os.path.join(small, "documents.parquet")).limit(30)
                 .withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names}))
    for docs in (documents, documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small)
            assert kept.columns == docs.columns
            rows = kept.collect()
            assert all(row[name] == f"{name} {row['doc_id']}" for row in rows for name in names)
            assert bool(rows) == (docs is documents)
        assert corpus_pipeline.encode(spark, docs, small).columns == [*docs.columns, "ids"]
