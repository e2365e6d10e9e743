"""Near-duplicate documents by SimHash.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints link
when they differ in at most ``radius`` bits, and linked documents form a group.

The comparison is exact.  Distinct fingerprints are sorted into cells by the
population counts of their segments: two fingerprints within the radius have
counts that differ by no more than the radius in sum, so only tiles of cells
that near are compared, bit by bit, in numpy.  A cell of any size is cut into
tiles of bounded size, so no task holds a whole group of near copies.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.components import connected_components
from creatorlens.llm.staging import staged

HASH_SEED = 42
# Fingerprints in a tile, and shingles whose bits are counted at a time.
TILE = 4096
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles)
    ones = np.zeros(64, np.int64)
    while len(block := np.fromiter(itertools.islice(hashes, SHINGLE_BLOCK), np.uint64)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "fingerprint": np.array(marks, np.int64)})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key))


def segments_for(n: int) -> int:
    """Fewest segments for which a cell of evenly spread fingerprints fits a tile."""
    for segments in (1, 2, 4, 8):
        width = 64 // segments
        # Chance that two random fingerprints share a cell.
        if n * (math.comb(2 * width, width) / 4**width) ** segments <= TILE:
            return segments
    return 16


def cell_steps(segments: int, radius: int) -> list[int]:
    """Cell number differences of cells within the radius, one of each opposite pair."""
    base = 64 // segments + 1 + 2 * radius
    found = [{0: 0}]
    for k in range(segments):
        found.append({step + d * base**k: used + abs(d) for step, used in found[-1].items()
                      for d in range(-radius, radius + 1) if used + abs(d) <= radius})
    return sorted(step for step in found[-1] if step >= 0)


def cell(mark: Column, segments: int, radius: int) -> Column:
    """Number of a fingerprint's cell: the population counts of its segments."""
    width = 64 // segments
    base, mask = width + 1 + 2 * radius, (1 << width) - 1 if segments > 1 else -1
    counts = [F.bit_count(F.shiftrightunsigned(mark, k * width).bitwiseAND(F.lit(mask))).cast("long") * base**k
              for k in range(segments)]
    return sum(counts[1:], counts[0])


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at most ``radius`` bits apart."""
    rows, columns = [], []
    for start in range(0, len(left), 256):
        apart = np.bitwise_count(left[start:start + 256, None] ^ right[None, :])
        i, j = np.nonzero(apart <= radius)
        rows.append(i + start)
        columns.append(j)
    return np.concatenate(rows), np.concatenate(columns)


def spanning_links(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs ``(left[i], right[j])`` connect, at most one a fingerprint."""
    nodes, ends = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = ends[:len(i)], ends[len(i):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            other = root != np.arange(len(nodes))
            return nodes[other], nodes[root[other]]
        root = new


def near_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within the radius.

    ``marks`` is a stored table of distinct values in column ``fingerprint``.
    """
    segments = segments_for(marks.count())
    cells = marks.select("fingerprint", cell(F.col("fingerprint"), segments, radius).alias("cell"))
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = staged(cells.join(parts, "cell")
                   .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
                   # By tile, for a large cell would be gathered in one task.
                   .repartition("cell", "tile")
                   .groupBy("cell", "tile").agg(F.collect_list("fingerprint").alias("marks")), "simhash-tiles")
    steps = F.array(*[F.lit(s).cast("long") for s in cell_steps(segments, radius)])
    names = tiles.select("cell", "tile")
    near = (names.withColumn("step", F.explode(steps))
            .select(F.col("cell").alias("cell_a"), F.col("tile").alias("tile_a"),
                    (F.col("cell") + F.col("step")).alias("cell"), "step")
            .join(names, "cell").where("step > 0 or tile_a <= tile"))
    first = tiles.select(F.col("cell").alias("cell_a"), F.col("tile").alias("tile_a"), F.col("marks").alias("marks_a"))
    pairs = (near.select("cell_a", "tile_a", "cell", "tile").join(first, ["cell_a", "tile_a"])
             .join(tiles, ["cell", "tile"]).select("marks_a", "marks"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["marks_a"], batch["marks"]):
                a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
                i, j = near_pairs(a.view(np.uint64), b.view(np.uint64), radius)
                one, two = spanning_links(a, b, i, j)
                yield pd.DataFrame({"a": one, "b": two})

    return pairs.mapInPandas(compare, "a bigint, b bigint")


def components(marked: DataFrame, name: Column, radius: int) -> DataFrame:
    """``fingerprint, component_id`` of a stored table: the smallest ``name`` reachable over links."""
    firsts = staged(marked.groupBy("fingerprint").agg(F.min(name).alias("first")), "simhash-distinct")
    roots = connected_components(near_links(firsts.select("fingerprint"), radius))
    rooted = (firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "component_id")


def group(docs: DataFrame, shingle_words: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key``, ``fingerprint`` (a signed number) and ``component_id``.

    The component is the smallest key reachable over links, itself included.
    Texts shorter than a shingle count as one shingle; null, empty and blank
    texts have fingerprint 0 and link like any other.  Rows that repeat a key
    come back as often as they came in.  An empty table gives an empty result.
    """
    marked = staged(fingerprints(docs, shingle_words, key, text), "simhash-fingerprints")
    return marked.join(components(marked, F.col(key), radius), "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of its smallest key.

    Rows are told apart by key and text, so different texts may share a key or
    have none; a null key counts as the largest.
    """
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"))
    marked = staged(docs.select(F.col(key).alias("key"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"),
                                F.pandas_udf(mark, "bigint")(text).alias("fingerprint")), "simhash-fingerprints")
    name = F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")
    kept = staged(marked.join(components(marked, name, radius), "fingerprint").where(name.eqNullSafe(F.col("component_id")))
                  .groupBy("key", "digest").agg((F.count("*") > 1).alias("repeated")), "simhash-kept")
    same = rows["key"].eqNullSafe(kept["key"]) & (rows["digest"] == kept["digest"])
    # The list grows with the documents, so it is never broadcast, however small it looks.
    found = rows.join(kept.where("not repeated").hint("merge"), same, "left_semi")
    if not (repeated := kept.where("repeated")).isEmpty():
        found = found.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["key", "digest"]))
    return found.select("doc.*")
