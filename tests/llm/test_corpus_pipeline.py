"""The pipeline from documents to packed sequences."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark):
    root = data_dir("sf0.001")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    docs, sizes = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), documents.schema)
        sizes.append(docs.count())
    quality, distinct, clean, _ = sizes
    assert 0 < distinct < quality < documents.count() and clean == distinct
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_rejected_documents_go(spark):
    root = data_dir("sf0.01")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    kept = corpus_pipeline.good_documents(spark, documents, root).join(labels, "doc_id")
    before, after = ({r.quality: r["count"] for r in df.groupBy("quality").count().collect()} for df in (documents.join(labels, "doc_id"), kept))
    assert after[1] >= 0.95 * before[1] and after.get(0, 0) <= 0.1 * before[0]
