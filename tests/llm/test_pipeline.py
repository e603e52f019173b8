"""The stages of the corpus pipeline on a given table."""

from corpus_pipeline import STAGES, run


def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    kept = STAGES[0][1](spark, docs, sf001)
    assert kept.columns == columns and 0 < kept.count() < before
    unique = STAGES[1][1](spark, kept, sf001)
    assert unique.columns == columns and 0 < unique.count() < kept.count()


def test_run(spark, sf0001):
    packed = run(spark, sf0001)
    rows = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert rows and max(r[1] for r in rows) <= 2048


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, sf0001).collect() == []
