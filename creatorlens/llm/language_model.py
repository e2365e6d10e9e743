"""Stupid-backoff scores of documents under an n-gram model of the whole corpus.

The texts are split once and stored in chunks as word numbers.  Every chunk
sends its distinct n-grams, with their counts in the chunk, to count tables
partitioned by hash; the totals over all chunks are joined back to the chunk,
where each word is scored and the logarithms are summed per document.  A
document's own uses are no evidence for it: what counts is how well the rest of
the corpus predicts it.

However common an n-gram is, a chunk sends it once, so no task of the count
tables holds more than one entry of it for some million characters of text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.staging import chunks, numbered, staged

BACKOFF = 0.4
# Stands before the first word of a text; no word is empty.
START = ""
# Distinct n-grams of all chunks that one part of the count tables holds, at most on average.
PART_GRAMS = 4_000_000
# Characters of text in a chunk, if no single text is longer.
CHUNK_CHARS = 2_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed, in the fewest bytes that fit the largest; `unpacked` needs their count."""
    return zstandard.compress(numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes(), 1)


def unpacked(data: bytes, n: int) -> np.ndarray:
    plain = zstandard.decompress(data)
    return np.frombuffer(plain, f"<u{len(plain) // n if n else 1}").astype(np.int64)


class Grams:
    """The n-grams of a chunk of texts, up to ``order`` words long.

    ``sizes`` counts the words and starts of each text; ``codes`` has their
    numbers in ``words``, the hashes of different words.  ``hashes`` holds the
    n-grams of each length in turn, and ``ends[k]`` the places where those of
    ``k + 1`` words end.
    """

    def __init__(self, sizes: np.ndarray, words: bytes, codes: bytes, order: int) -> None:
        symbols = np.frombuffer(words, np.uint64)[unpacked(codes, int(sizes.sum()))]
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.ends, hashes, gram = [np.arange(len(symbols))], [symbols], symbols
        for k in range(1, order):
            # Each length mixes the n-gram before with one more word; 64 bits keep them apart.
            gram = np.r_[np.zeros(1, np.uint64), gram[:-1]][:len(symbols)] * np.uint64(0x9E3779B97F4A7C15) + symbols
            gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            gram ^= gram >> np.uint64(32)
            self.ends.append(np.flatnonzero(self.place >= k))
            hashes.append(gram[self.ends[k]])
        self.hashes = np.concatenate(hashes)

    def elsewhere(self, totals: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """How often all texts use each symbol, and for every length how often other texts use the n-gram that ends there.

        ``totals`` counts the different n-grams over all texts, in ascending order of their hashes.
        """
        _, gram = np.unique(self.hashes, return_inverse=True)
        docs = np.concatenate([self.doc[e] for e in self.ends])
        _, use, own = np.unique(gram * (int(docs.max(initial=0)) + 1) + docs, return_inverse=True, return_counts=True)
        everywhere = totals[gram]
        counts, found = np.split(everywhere - own[use], np.cumsum([len(e) for e in self.ends])[:-1]), []
        for ends, count in zip(self.ends, counts):
            found.append(np.zeros(len(self.doc), np.int64))
            found[-1][ends] = count
        return everywhere[:len(self.doc)], found


def text_scores(grams: Grams, totals: np.ndarray, all_words: int, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, words backed off and sum of logarithms for each text of a chunk."""
    (everywhere, seen), words = grams.elsewhere(totals), np.flatnonzero(grams.place > 0)
    longest = np.minimum(grams.place[words], len(seen) - 1)
    logs, length = np.log(everywhere[words] / max(all_words, 1)), np.zeros(len(words), np.int64)
    for k in range(1, len(seen)):
        known = np.flatnonzero(seen[k][words])
        logs[known] = np.log(seen[k][words[known]] / seen[k - 1][words[known] - 1])
        length[known] = k
    logs += np.log(BACKOFF) * (longest - length)
    doc = grams.doc[words]
    return (np.bincount(doc, minlength=n_texts), np.bincount(doc[length < longest], minlength=n_texts),
            np.bincount(doc, logs, minlength=n_texts).astype(float))


def word_chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts as word numbers, stored: a row for each chunk of some million characters."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts, CHUNK_CHARS):
                split = [[START, *words] if (words := t.split()) else [] for t in texts[a:b]]
                codes, words = numbered([w for found in split for w in found])
                hashes = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
                keys = batch.column(0).slice(a, b - a)
                yield pa.RecordBatch.from_arrays([
                    pa.array([made]), pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), keys),
                    pa.array([[len(found) for found in split]], pa.list_(pa.int64())), pa.array([len(codes) - sum(map(bool, split))]),
                    pa.array([hashes.tobytes()]), pa.array([packed(codes)])], ["chunk", "keys", "sizes", "n_words", "hashes", "codes"])
                made += 1

    layout = f"chunk bigint, keys array<{kind}>, sizes array<bigint>, n_words bigint, hashes binary, codes binary"
    return staged(docs.select(key, text).mapInArrow(run, layout), "word-chunks", codec="zstd")


def score(docs: DataFrame, order: int = 3, passes: int = 4, key: str = "doc_id", text: str = "text",
          part_grams: int = PART_GRAMS) -> DataFrame:
    """``key, n_words, n_backed_off, log_score, mean_log_score`` for every document.

    A word after the ``order - 1`` words before it scores the n-gram's count in
    other documents over that of the words before it.  If no other document has
    the n-gram, the next shorter one counts, times BACKOFF for each step; a word
    alone scores its share of all words, its own document included.
    ``n_backed_off`` counts the words that took such a step.  Null, empty and
    blank texts have no words, a sum of 0 and a null mean.  The sums of rows that
    repeat a key, or have none, are added up.  Counts cover all documents and
    grow with them.

    The n-grams are counted in ``passes`` by ranges of their hashes, so that only
    one range of them is in shuffle files at a time.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = word_chunks(docs, key, text)
    all_words = texts.agg(F.sum("n_words")).first()[0] or 0
    parts = 1 + order * all_words // (part_grams * passes)
    edges = np.array([(i << 64) // (parts * passes) for i in range(parts * passes)] + [(1 << 64) - 1], np.uint64)

    def sent(turn: int) -> DataFrame:
        own = edges[turn * parts:(turn + 1) * parts + 1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    hashes = Grams(np.array(row["sizes"], np.int64), row["hashes"], row["codes"], order).hashes
                    mine = (hashes >= own[0]) & ((hashes < own[-1]) | (turn == passes - 1))
                    grams, uses = np.unique(hashes[mine], return_counts=True)
                    cuts = np.r_[0, np.searchsorted(grams, own[1:-1]), len(grams)]
                    filled = np.flatnonzero(np.diff(cuts))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(filled + turn * parts), pa.array(np.full(len(filled), row["chunk"])),
                        pa.array([grams[cuts[i]:cuts[i + 1]].tobytes() for i in filled], pa.binary()),
                        pa.array([packed(uses[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary())], ["part", "chunk", "grams", "uses"])

        return (texts.select("chunk", "sizes", "hashes", "codes")
                .mapInArrow(run, "part bigint, chunk bigint, grams binary, uses binary"))

    def count(rows: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, np.uint64) for g in rows["grams"].to_pylist()]
        uses = np.concatenate([unpacked(u, len(g)) for u, g in zip(rows["uses"].to_pylist(), grams)])
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        # Sums of whole numbers are exact in double precision up to 2**53.
        totals = np.bincount(at, uses).astype(np.int64)[at]
        found = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"chunk": rows["chunk"], "part": rows["part"], "n": pa.array([len(f) for f in found], pa.int64()),
                         "totals": pa.array([packed(f) for f in found], pa.binary())})

    def rate(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        sizes = chunk["sizes"].combine_chunks().values.to_numpy()
        grams = Grams(sizes, chunk["hashes"][0].as_py(), chunk["codes"][0].as_py(), order)
        # Parts are ranges of hashes, so their totals follow each other as the different n-grams do.
        answers = counted.sort_by("part").select(["totals", "n"]).to_pylist()
        totals = np.concatenate([np.zeros(0, np.int64), *[unpacked(a["totals"], a["n"]) for a in answers]])
        columns = text_scores(grams, totals, all_words, len(sizes))
        return pa.table([chunk["keys"].combine_chunks().values, *map(pa.array, columns)],
                        ["key", "n_words", "n_backed_off", "log_score"])

    counted = functools.reduce(DataFrame.unionByName, [
        staged(sent(turn).groupBy("part").applyInArrow(count, "chunk bigint, part bigint, n bigint, totals binary"), "gram-counts", codec="zstd")
        for turn in range(passes)])
    rated = texts.drop("n_words").groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        rate, f"key {kind}, n_words bigint, n_backed_off bigint, log_score double")
    return (rated.groupBy(F.col("key").alias(key))
            .agg(*[F.sum(c).alias(c) for c in ("n_words", "n_backed_off", "log_score")])
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
