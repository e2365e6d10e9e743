"""Intermediate tables in the shared folder, and bounded pieces of a batch."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from creatorlens.session import work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Characters of text that a Python task holds in working arrays at a time.
CHUNK_CHARS = 4_000_000


def staged(df: DataFrame, name: str, codec: str = "snappy", by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder, in a folder for each value of ``by``, and read it back.

    Later steps then start from files that outlive any executor, and the
    shuffle files that led to the table are freed at once.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name) + "/table"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", codec).partitionBy(*by).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def chunks(texts: Sequence[str], most: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most`` characters each, at least one text long."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def numbered(words: Sequence[Hashable]) -> tuple[np.ndarray, list]:
    """The number of each word, counted from 0 by first occurrence, and the distinct words."""
    numbers = defaultdict(itertools.count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return codes, list(numbers)
