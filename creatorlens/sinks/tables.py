"""Reading tables that an earlier run may or may not have written, and merging rows into their days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from creatorlens.session import checkpoint_root


def read_if_written(spark: SparkSession, path: str, kind: str = "parquet", schema: StructType | None = None) -> DataFrame | None:
    """The table of files of a ``kind`` at ``path``, or None when nothing is there; any other failure is raised."""
    reader = spark.read.format(kind)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        # A run without rows leaves a folder without part files, which has no schema to infer.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_days(rows: DataFrame, path: str, days: Sequence[str] = ("platform", "dt")) -> None:
    """Replace the partitions ``days`` that ``rows`` falls into; Spark splits large days over tasks."""
    (rows.hint("rebalance", *days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*days).parquet(path))


def merge_days(rows: DataFrame, path: str, days: list[str], keys: list[str]) -> None:
    """Write ``rows`` to the table partitioned by ``days``, in place of the rows that have the same day and ``keys``.

    Only the partitions that ``rows`` falls into are written again; everything else that
    earlier runs stored stays.
    """
    earlier = read_if_written(rows.sparkSession, path)
    if earlier is not None:
        touched = earlier.join(rows.select(*days).distinct(), days, "left_semi")
        rows = rows.unionByName(touched.join(rows.select(*days, *keys).distinct(), [*days, *keys], "left_anti"))
        # Stored first, so that no partition is read and overwritten by one job.
        checkpoint_root(rows.sparkSession)
        rows = rows.checkpoint()
    write_days(rows, path, days)
