"""Turn crawled documents into encoded training data, stage by stage.

Every stage takes the documents that the stage before it kept, and writes its
own, so a run can be followed and resumed at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.llm import jobs, mixing, pieces, rules, secrets, simhash
from creatorlens.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return rules.keep_good(docs, jobs.table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, jobs.SHINGLE_WORDS, jobs.NEAR_BITS)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return secrets.redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.take(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as piece ids."""
    return pieces.encode(docs, jobs.tokenizer_file(jobs.PIECE_MODEL, None)).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, root = jobs.table(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
