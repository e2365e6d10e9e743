"""Typed access to the tables of one data folder.

A folder holds one parquet table per name (``<folder>/<name>.parquet``, a
file or a directory of part files).  Reads use the declared schema; a table
that is not there is an error, so a wrong path never looks like empty data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored at ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A pattern that matches the table alone; Spark's file streams do not take the path of a single file."""
        return f"{self.folder}/{{{name}.parquet}}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
