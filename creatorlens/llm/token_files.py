"""Token ids of a corpus in compressed files that can be read in parallel.

A token folder has two tables.  ``blocks`` holds entropy-coded blocks (see
`rans`) of whole documents in ascending key order; each row is a checkpoint with
its keys, document lengths and position, so any range of documents can be
decoded alone.  ``frequencies`` is the table that all blocks share.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creatorlens.llm import rans
from creatorlens.llm.staging import chunks, staged
from creatorlens.llm.word_ids import WordIds

# Words between the white space that tokenizers drop, and plain words before a mark (but an apostrophe).
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f"[A-Za-z]++(?=[{SPACES}!-&(-/:-@[-`{{-~]|$)|[^{SPACES}]+")
END = ""
LATIN_END = "\u0250"
# A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18


def word_ids(tokenizer: Tokenizer, end_id: int | None) -> WordIds:
    """Remembers the ids of words; feed it with ``split_words``.  The word ``END`` stands for the end id."""

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded: list = [None] * len(words)
        others = []
        for i, word in enumerate(words):
            if word == END:
                coded[i] = [] if end_id is None else [end_id]
            elif word.isalpha() and max(word) < LATIN_END and "İ" not in word:
                # Nothing to split: in lower case and spelled as bytes, it goes straight to the merges.
                coded[i] = [token.id for token in model.tokenize(word.translate(spelled))]
            else:
                others.append(i)
        for start in range(0, len(others), 2000):
            some = others[start:start + 2000]
            for i, found in zip(some, tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)):
                coded[i] = found.ids
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(itertools.chain.from_iterable(coded), np.int32, int(lengths.sum())), lengths

    model, spell = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    spelled = {c: spell(chr(c).lower())[0][0] for c in range(ord(LATIN_END)) if chr(c).isalpha()}
    return WordIds(encode)


@functools.lru_cache(maxsize=1)
def worker_word_ids(definition: str, end_id: int | None) -> WordIds:
    """The words that a Python worker has met, kept for its next tasks."""
    return word_ids(load_tokenizer(definition), end_id)


def split_words(text: str) -> list[str]:
    """Parts of a text that are encoded apart: words, and marks apart from a plain word before them."""
    return [*WORD.findall(text.lower() if text.isascii() and "<|" not in text else text), END]


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text; raises ValueError if white space or case changes its ids."""
    tokenizer = Tokenizer.from_str(definition)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" A  b.\n") != ids("a") + ids("b") + ids("."):
        raise ValueError("only lower-casing tokenizers that drop white space are supported")
    return tokenizer


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int | None = None, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``part, key, ids`` in ascending key order, stored; ``part`` numbers ranges of keys in order.

    The ids are binary, as little-endian u32 (``numpy.frombuffer(ids, "<u4")``).
    Null and empty texts have only the end id, if any.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text")
               .select(F.spark_partition_id().alias("part"), "key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; the library's own threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = worker_word_ids(definition.value, end_id)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for a, b in chunks(texts, 1_000_000):
                ids, sizes = known.texts([split_words(t) for t in texts[a:b]])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[:2], binary(ids, sizes)], ["part", "key", "ids"])

    return staged(ordered.mapInArrow(run, f"part int, key {kind}, ids binary"), "tokens", codec="zstd")


def binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary value of little-endian u32 for each run of ids."""
    ends = np.r_[0, np.cumsum(4 * sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])


def flat_ids(column: pa.BinaryArray) -> np.ndarray:
    """All ids of a binary column, one value after the other, without a copy."""
    ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].view("<u4")


def id_counts(tokens: DataFrame) -> DataFrame:
    """``id, count`` over all documents: one row an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(flat_ids(batch.column(0)))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    return (tokens.select("ids").mapInArrow(run, "id bigint, count bigint")
            .groupBy("id").agg(F.sum("count").alias("count")))


def write(tokens: DataFrame, folder: str) -> None:
    """Write stored ``tokens`` (``part, key, ids``) as a token folder.

    The frequency table is counted over all documents; it has a row for each
    different id, at most 2**20, and goes to every task.
    """
    spark = tokens.sparkSession
    id_counts(tokens).coalesce(1).sortWithinPartitions("id").write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))
    kind = tokens.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, ids, held = None, [], [], 0

        def block() -> pa.RecordBatch:
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first_key": keys[0], "n_ids": len(flat), "keys": keys,
                "lengths": [len(x) for x in ids], "block": rans.encode_block(table.value, flat)}], schema=layout)

        layout = None
        for batch in batches:
            key_type = batch.schema.field("key").type
            layout = pa.schema([("part", pa.int32()), ("first_key", key_type), ("n_ids", pa.int64()),
                                ("keys", pa.list_(key_type)), ("lengths", pa.list_(pa.int64())), ("block", pa.binary())])
            for p, name, data in zip(*(column.to_pylist() for column in batch.columns)):
                if keys and (p != part or held >= BLOCK_IDS):
                    yield block()
                    keys, ids, held = [], [], 0
                part = p
                keys.append(name)
                ids.append(np.frombuffer(data, "<u4"))
                held += len(ids[-1])
        if keys:
            yield block()

    layout = f"part int, first_key {kind}, n_ids bigint, keys array<{kind}>, lengths array<bigint>, block binary"
    tokens.mapInArrow(run, layout).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_frequencies(spark: SparkSession, folder: str) -> rans.FrequencyTable:
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    return rans.frequency_table(rows["id"].to_numpy(), rows["count"].to_numpy())


def read(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key, start, ids`` of every document: its ids as binary u32, and the number of ids before it.

    Blocks are decoded in parallel and checked against their checksums.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["first_key"].dataType.simpleString()
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))
    # Ids before each part, then before each block of a part: no window holds all blocks.
    index = blocks.select("part", "first_key", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    earlier = (Window.partitionBy("part").orderBy("first_key", F.element_at("keys", -1), "n_ids")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (blocks.withColumn("offset", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
              .select((F.col("base") + F.col("offset")).alias("start"), "keys", "lengths", "block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = table.value.slots
        for batch in batches:
            for i in range(batch.num_rows):
                start, keys, lengths, block = (batch.column(k)[i] for k in range(4))
                ids = rans.decode_block(table.value, slots, block.as_py())
                sizes = lengths.values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + np.cumsum(sizes) - sizes), binary(ids, sizes)], ["key", "start", "ids"])

    return placed.mapInArrow(run, f"key {kind}, start bigint, ids binary").withColumnRenamed("key", key)
