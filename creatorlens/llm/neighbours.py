"""Nearest vectors by collision counting.

Each block of vectors is indexed by single random projections: one sorted array
a projection.  A query opens a window around its own projection in every array
and counts, for each vector, the windows that hold it.  Vectors counted often
enough are verified by their exact cosine.  While too few are found, the windows
widen (virtual rehashing: wider buckets without another index), in the end over
all vectors, so a query always gets as many neighbours as there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.staging import staged

# Queries sent to the tasks at once, and vectors in one index.
QUERY_BLOCK = 10_000
INDEX_BLOCK = 16_384
# Queries whose collisions a task counts at a time.
COUNTED = 512
PROJECTIONS = 96
# A vector is verified when it lies in this share of the windows.
THRESHOLD = 0.65
# Windows widen until this share of the vectors has been verified.
VERIFIED_SHARE = 0.15
FIRST_WIDTH, GROWTH = 0.8, 1.1


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, units: np.ndarray, seed: int = 11) -> None:
        self.units = units
        self.axes = np.random.default_rng(seed).standard_normal((units.shape[1], PROJECTIONS)).astype(np.float32)
        lines = units.astype(np.float32) @ self.axes
        self.order = np.argsort(lines, axis=0).T.copy()
        self.lines = np.take_along_axis(lines.T, self.order, 1)

    def _edges(self, places: np.ndarray, side: str) -> np.ndarray:
        """Where each query's place lies in each sorted array: a row for each query."""
        return np.stack([np.searchsorted(line, at, side) for line, at in zip(self.lines, places.T)], 1)

    def candidates(self, units: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """The vectors to verify for each query, by its number: at least ``least``, or all there are."""
        for start in range(0, len(units), COUNTED):
            for q, found in self._counted(units[start:start + COUNTED], least):
                yield start + q, found

    def _counted(self, units: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
        n = len(self.units)
        least = min(n, max(least, math.ceil(VERIFIED_SHARE * n)))
        places = (units.astype(np.float32) @ self.axes)
        open_queries, width = np.arange(len(units)), FIRST_WIDTH
        hits = np.zeros((len(units), n), np.uint8)
        left = right = self._edges(places, "left")
        while len(open_queries):
            reach = np.float32(width)
            wider_left = self._edges(places[open_queries] - reach, "left")
            wider_right = self._edges(places[open_queries] + reach, "right")
            still = []
            for i, q in enumerate(open_queries):
                fresh = [order[a:b] for order, *edges in zip(self.order, wider_left[i], left[i], right[i], wider_right[i])
                         for a, b in (edges[:2], edges[2:])]
                hits[q] += np.bincount(np.concatenate(fresh), minlength=n).astype(np.uint8)
                found = np.flatnonzero(hits[q] >= THRESHOLD * PROJECTIONS)
                if len(found) >= least:
                    yield int(q), found
                else:
                    still.append(i)
            open_queries, left, right = open_queries[still], wider_left[still], wider_right[still]
            width *= GROWTH


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` as doubles of the rows that have a direction."""
    plain = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return plain.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled by their largest component, and their lengths."""
    rows = np.stack(column.to_numpy())
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows, np.sqrt((rows * rows).sum(1))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` vectors of largest cosine found for each query.

    Ties go to the smaller key, and a query never finds its own key.  Vectors
    that are null, zero or hold null or non-finite components take no part, nor
    do those of another length than the query's.  The queries go to the tasks
    in blocks of bounded size; each block passes over all vectors once.
    """
    everything = usable(vectors, key, vector)
    asked = staged(usable(queries, key, vector).dropDuplicates(["id"]), "neighbour-queries")
    kind = everything.schema["id"].dataType.simpleString()
    result = f"query_id {kind}, id {kind}, score double"
    parts = []
    for length, n in asked.groupBy(F.size("vector")).count().collect():
        blocks = math.ceil(n / QUERY_BLOCK)
        for block in range(blocks):
            mine = asked.where((F.size("vector") == length)
                               & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toPandas()
            if len(mine):
                parts.append(_pass(everything.where(F.size("vector") == length), mine, k, result))
    if not parts:
        return everything.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key),
                                 F.lit(0.0).alias("score")).limit(0)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _pass(vectors: DataFrame, queries: pd.DataFrame, k: int, result: str) -> DataFrame:
    """The best ``k`` of every index block for a block of queries, stored."""
    sent = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        rows, lengths = _matrix(frame["vector"])
        ask, ask_lengths = _matrix(sent.value["vector"])
        ids, names = frame["id"].to_numpy(), sent.value["id"].to_numpy()
        index = CollisionIndex(rows / lengths[:, None])
        found = []
        for q, near in index.candidates(ask / ask_lengths[:, None], k + 1):
            near = near[ids[near] != names[q]]
            cosine = (rows[near] @ ask[q]) / (lengths[near] * ask_lengths[q])
            if len(near) > k:
                close = cosine >= np.partition(cosine, -k)[-k]
                near, cosine = near[close], cosine[close]
            best = np.lexsort((ids[near], -cosine))[:k]
            found.append(pd.DataFrame({"query_id": names[q], "id": ids[near[best]], "score": cosine[best]}))
        return pd.concat(found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= INDEX_BLOCK:
                yield search(pd.concat(held, ignore_index=True))
                held = []
        if sum(map(len, held)):
            yield search(pd.concat(held, ignore_index=True))

    return staged(vectors.mapInPandas(run, result), "neighbours")
