"""From raw documents to training tokens, stage by stage.

Every stage takes (spark, docs, sf_dir) and gets what the one before it kept, reread from Parquet. All
but the last return the columns of the documents; the last returns what the written token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontamination, mixing, near_duplicates, quality, token_files
from martkit.llm.token_pieces import tokenizer_file
from martkit.plans.stages import materialize
from martkit.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Documents are near-duplicates from 80 per cent of common runs of five words.
    """
    row = F.struct("_metadata.file_path", "_metadata.row_index")
    return near_duplicates.keep_one_per_group(docs, row, similarity=80, width=5)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a run of words of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents into an order in which sources appear by their target weights.

    The order is that of the rows in the written files, which the last stage follows.
    """
    mixed = mixing.mix_sources(docs, mixing.tempered_parts(docs))
    return mixed.orderBy("slot", F.xxhash64("doc_id"), "doc_id").select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents in the order of their files and rows; report doc_id, start, n_tokens, ids_crc32."""
    ordered = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    written = token_files.encode_documents(ordered, tokenizer_file("word_bpe_49k.json"), order=("file", "row", "doc_id"))
    return written.select("doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate join", keep_one_per_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once to a new run folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
