"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept.  ``run`` writes every stage's result as a
Parquet table in the session's shared folder, so a lost executor or a failed stage costs that stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.llm.mixing import mixed_documents
from estatelens.llm.packing import packed_documents
from estatelens.llm.repeated_passages import without_repeated_passages
from estatelens.llm.repetition import without_repetitive
from estatelens.llm.similar_documents import similar_documents
from estatelens.llm.tables import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are very short or repeat themselves."""
    return without_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose 5-word shingles overlap by 80% or more."""
    groups = similar_documents(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return without_repeated_passages(docs, min_words=50)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of the sources by weight 3, 1, 2 and so on, 150% of all words in total."""
    return mixed_documents(docs, [3, 1, 2], share=1.5, most=2.0)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates), ("repeated_passages", repeated_passages),
          ("source_mix", source_mix), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
