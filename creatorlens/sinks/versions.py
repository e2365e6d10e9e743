"""A stored table that is replaced as a whole.

Each version has a folder of its own.  A row in the ``current`` log names the
newest complete one and is written last, so a reader sees either the old
version or the new one, also after a stop in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.sinks.tables import read_if_written


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self):
        log = read_if_written(self.spark, f"{self.root}/current")
        return log.orderBy(F.col("number").desc()).first() if log else None

    def read(self) -> DataFrame | None:
        """The newest complete version; None before the first."""
        row = self._current()
        return self.spark.read.parquet(f"{self.root}/{row['folder']}") if row else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version, switch readers to it and return it."""
        row, folder = self._current(), f"version-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}")
        number = row["number"] + 1 if row else 1
        (self.spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
         .write.mode("append").parquet(f"{self.root}/current"))
        return self.spark.read.parquet(f"{self.root}/{folder}")
