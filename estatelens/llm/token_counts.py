"""Token counts of texts through a stored table of counts, so that no text is encoded twice.

A count is stored under the digest of its text and the digest of the tokenizer file.  A run encodes
only texts that the table lacks, each distinct text once, and appends their counts.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import pieces
from estatelens.llm.tokens import encoder
from estatelens.session import run_dir

COUNTS_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def token_counts(documents: DataFrame, tokenizer_path: str, counts_path: str) -> DataFrame:
    """Tokens of every text, without begin, end or other added special tokens.

    documents needs a unique, non-null integer doc_id and a text (null counts as empty); other columns
    are ignored.  tokenizer_path names a ``tokenizers`` JSON file that every executor can read.
    counts_path is the folder of stored counts, made if it is missing; it must be on storage that all
    executors share.  Returns doc_id, n_bytes (UTF-8) and n_tokens.

    The text itself is the cache key, without lower-casing or trimming, because any such change can
    alter its tokens.  Counts are appended in one committed write, so a lost executor or a failed run
    leaves the table usable; counts stored twice by concurrent runs do no harm.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer = hashlib.file_digest(file, "sha256").hexdigest()
    spark.createDataFrame([], COUNTS_SCHEMA).write.mode("ignore").parquet(counts_path)

    def stored() -> DataFrame:
        rows = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).where(F.col("tokenizer") == tokenizer)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest"))
    missing = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(stored(), "digest", "left_anti")

    def encoded(batches):
        encode = encoder(tokenizer_path).encode
        for batch in pieces(batches):
            _, offsets = encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(tokenizer, batch.num_rows), batch.column("digest"), pa.array(offsets[1:] - offsets[:-1], pa.int64())],
                ["tokenizer", "digest", "n_tokens"])

    texts.join(missing.hint("shuffle_hash"), "doc_id").mapInArrow(encoded, COUNTS_SCHEMA).write.mode("append").parquet(counts_path)
    return digests.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, counts_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    Without a counts_path the counts are kept for this run only.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), path, counts_path or run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
