"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A document is a bag of terms that describe what it says and how it is written:
its words, their shapes, and how often words and word pairs return.  A truncated singular value
decomposition, fitted on a bounded sample of labelled documents, turns the bag
into a short vector.  The sample's vectors are broadcast; every document is
compared with all of them in exact blocked products, and its nearest ones vote
with their labels, weighted by similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.staging import chunks, numbered, staged

# Terms: hashed word shapes, then markers of repetition, then hashed words.
SHAPES = 1024
WORDS = 2048
MARKERS = ["new word", "known word", "same word again", "known pair", "no word"]
NO_WORD = SHAPES + len(MARKERS) - 1
TERMS = SHAPES + len(MARKERS) + WORDS
MARKS = ".,;:!?\"'()[]"
# Documents compared with the sample at a time.
BLOCK = 512


def _character_kinds() -> np.ndarray:
    """Lower case 0, upper case 1, digit 2; other characters below U+0250 keep a number of their own."""
    kinds = np.zeros(0x250, np.int64)
    for c in range(0x250):
        t = chr(c)
        kinds[c] = 0 if t.islower() else 1 if t.isupper() else 2 if t.isdigit() else 3 + c
    return kinds


KINDS = _character_kinds()


def word_shapes(words: list[str]) -> np.ndarray:
    """Hash of each word's shape: its kinds of characters, each run counted once."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
    kind = np.where(codes < len(KINDS), KINDS[np.minimum(codes, len(KINDS) - 1)], 0)
    starts = np.cumsum(lengths) - lengths
    fresh = np.r_[True, kind[1:] != kind[:-1]]
    fresh[starts] = True
    run = np.cumsum(fresh)
    at = run - np.repeat(run[starts], lengths)
    mixed = ((kind + 1) * (2 * at + 1) * 0x9E3779B1 % 0x7FFFFFFF) * fresh
    return np.add.reduceat(mixed, starts) % SHAPES


def word_numbers(words: list[str]) -> np.ndarray:
    """Hash of each word, whatever its case and the marks around it."""
    plain = (w.lower().strip(MARKS).encode("utf-8", "replace") for w in words)
    return np.fromiter(map(zlib.crc32, plain), np.int64, len(words)) % WORDS


def term_counts(texts: list[str]) -> np.ndarray:
    """A row of term counts for each text."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    counts = np.zeros((len(texts), TERMS), np.float32)
    counts[sizes == 0, NO_WORD] = 1
    codes, words = numbered([w for text in split for w in text])
    if not words:
        return counts
    doc = np.repeat(np.arange(len(texts)), sizes)
    shapes = word_shapes(words)[codes]
    known, pair_known = np.ones(len(codes), bool), np.zeros(len(codes), bool)
    known[np.unique(doc * len(words) + codes, return_index=True)[1]] = False
    same = np.r_[False, (codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1])]
    inner = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    pairs = pd.factorize(codes[inner - 1] * len(words) + codes[inner])[0] * len(texts) + doc[inner]
    pair_known[inner] = True
    pair_known[inner[np.unique(pairs, return_index=True)[1]]] = False
    marker = np.where(same, 2, np.where(pair_known, 3, np.where(known, 1, 0)))
    for term in (shapes, SHAPES + marker, NO_WORD + 1 + word_numbers(words)[codes]):
        counts += np.bincount(doc * TERMS + term, minlength=counts.size).reshape(counts.shape)
    return counts


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of the terms' shares, weighted; holds one array of the size of ``counts``."""
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    np.sqrt(shares, out=shares)
    shares *= weights
    return shares


@dataclass(frozen=True)
class LatentModel:
    """Projection of term counts, and the vectors and labels of the sample."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        vectors = weighted(counts, self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Share of label 1 among the nearest of the sample, weighted by similarity."""
        scores = [np.zeros(0)]
        for start in range(0, len(counts), BLOCK):
            near = self.embed(counts[start:start + BLOCK]) @ self.vectors.T
            k = min(neighbours, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(float) ** 8
            scores.append((weight * self.labels[best]).sum(1) / weight.sum(1))
        return np.clip(np.concatenate(scores), 0, 1)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int) -> LatentModel:
    """Fit the projection on the sample and keep the sample's vectors."""
    weights = np.log1p(len(counts) / (1 + (counts > 0).sum(0))).astype(np.float32)
    shares = weighted(counts, weights)
    products = shares.T @ shares
    del shares
    values, axes = np.linalg.eigh(products)
    axes = axes[:, np.argsort(-values)[:dimensions]].astype(np.float32)
    model = LatentModel(weights, axes, np.zeros((0, dimensions)), labels)
    return LatentModel(weights, axes, model.embed(counts), labels.astype(float))


def sample_of(labels: DataFrame, label: str, most: int, key: str) -> DataFrame:
    """``key, label`` of at most ``most`` labelled documents, the same ones on every run."""
    return (labels.groupBy(key).agg(F.min(label).alias("label")).where(f"label is not null and {key} is not null")
            .orderBy(F.xxhash64(key), key).limit(most))


def score(docs: DataFrame, labels: DataFrame, label: str = "quality", most_labelled: int = 4000,
          dimensions: int = 48, neighbours: int = 15, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every document: 0 to 1, higher when label 1 is likelier.

    At most ``most_labelled`` rows of ``labels`` are learned from; of repeated
    ones the lower label counts.  Null, empty and blank texts share one vector
    and are scored like any other.  Without any labelled document all scores
    are 0.5.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in chunks(whole := batch["text"].fillna("").tolist()):
                yield pd.DataFrame({"label": batch["label"].iloc[a:b], "counts": [zlib.compress(row) for row in term_counts(whole[a:b])]})

    sample = staged(sample_of(labels, label, most_labelled, key).withColumnRenamed(key, "key"), "quality-sample")
    known = texts.join(sample, "key").mapInPandas(count, "label int, counts binary").toPandas()
    if known.empty:
        return docs.select(key, F.lit(0.5).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(
        fit(np.stack([np.frombuffer(zlib.decompress(c), np.float32) for c in known["counts"]]), known["label"].to_numpy(), dimensions))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in chunks(whole := batch["text"].fillna("").tolist()):
                scores = [model.value.score(term_counts(whole[i:min(i + BLOCK, b)]), neighbours) for i in range(a, b, BLOCK)]
                yield pd.DataFrame({"key": batch["key"].iloc[a:b], "score": np.concatenate(scores)})

    return texts.mapInPandas(vote, f"key {kind}, score double").withColumnRenamed("key", key)
