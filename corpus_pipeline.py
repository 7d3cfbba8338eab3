"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where docs is what the stage before it kept
and root the folder of the tables, and returns a DataFrame. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm._scratch import Scratch
from starsight.llm.jaccard_join import without_near_duplicates
from starsight.llm.kneser_ney import score_quality, trusted_documents
from starsight.llm.packing import pack_examples
from starsight.llm.secret_findings import starter_findings
from starsight.llm.secret_scan import train_forest, without_secrets
from starsight.llm.source_mix import mix_sources


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that the quality model rejects."""
    rated = score_quality(docs, trusted_documents(spark, root))
    rejected = rated.where("not accepted").select(F.col("doc_id").alias("rejected_id"), F.col("mark").alias("rejected_mark")).distinct()
    same = (F.xxhash64(docs["text"]) == F.col("rejected_mark")) & docs["doc_id"].eqNullSafe(F.col("rejected_id"))
    return docs.join(rejected, same, "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return without_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """With credentials replaced in the texts."""
    return without_secrets(docs, train_forest(starter_findings(spark)))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    mixed = mix_sources(docs)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return mixed.where("copies > 0").select("*", copies).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences, as pieces of documents."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source_mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each result is kept as Parquet and read by the next stage."""
    work, docs = Scratch(spark), spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, root), name)
    return docs
