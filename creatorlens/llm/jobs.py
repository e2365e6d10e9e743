"""The operators at production settings, over the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``.  Tokenizer files are read from
``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import (
    language_model,
    latent,
    mixing,
    neighbours,
    pieces,
    rules,
    secrets,
    simhash,
    token_files,
    toxicity,
    urls,
)
from creatorlens.llm.staging import staged
from creatorlens.session import work_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
# Shingle length and largest bit distance of near copies.
SHINGLE_WORDS, NEAR_BITS = 3, 2
# What is known about whole domains and their folders.
URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(key: Column, folds: int) -> Column:
    """A fixed fold of each key, for holding out labels."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of fold 0 of 5 are held out for evaluation."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = latent.score(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.group(table(spark, folder, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of fold 1 of 3 are held out for evaluation."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = toxicity.score(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                         *[c for c in scored.columns if c not in ("doc_id", "score")])


def piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    encoded = pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the corpus predicts each of its documents."""
    return language_model.score(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the source mix takes of every document."""
    sizes = staged(mixing.document_sizes(table(spark, folder, "documents")), "mix-sizes")
    mixed = mixing.mix(sizes, key="mix_key", source="mix_source", sizes=sizes)
    return mixed.select(F.col("mix_key").alias("doc_id"), "size", F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("size") * F.col("mix_copies")).alias("taken"))


def token_archive(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to a token folder and describe what is read back."""
    tokens = token_files.tokenize(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizer_dir), end_id=1)
    path = work_dir(spark, "token-folder")
    token_files.write(tokens, path)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that could be a secret, with its probability of being one."""
    return secrets.scan(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)
