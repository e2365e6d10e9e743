"""A stored register that gives every key its id once.

New keys are added in files of their own, and an id never changes afterwards, so
rows that refer to it stay right over any number of runs.  Writing is append-only:
a key that two runs have added, because one of them was stopped, keeps the smaller
id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.ids import with_sequential_ids
from creatorlens.sinks.tables import read_if_written


class IdRegistry:
    """Ids for the values of ``keys``, kept under ``root`` in the column ``name``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], name: str):
        self.spark, self.root, self.keys, self.name = spark, root.rstrip("/"), keys, name

    def read(self) -> DataFrame | None:
        """``keys`` with their ids and what was stored beside them; None before the first run."""
        rows = read_if_written(self.spark, self.root)
        if rows is None:
            return None
        others = [c for c in rows.columns if c not in (*self.keys, self.name)]
        first = F.min(F.struct(self.name, *others)).alias("first")
        return rows.groupBy(*self.keys).agg(first).select(*self.keys, "first.*")

    def register(self, rows: DataFrame, above: int = 0) -> DataFrame:
        """Give ids to the keys of ``rows`` that have none yet, and return the whole register.

        ``rows`` has one row for each key; its other columns are stored with a new id.
        New ids are greater than ``above`` and than all ids of the register.
        """
        known = self.read()
        new = rows if known is None else rows.join(known.select(*self.keys), self.keys, "left_anti")
        last = 0 if known is None else known.agg(F.max(self.name)).first()[0] or 0
        with_sequential_ids(new, max(last, above) + 1, self.name).write.mode("append").parquet(self.root)
        return self.read()
