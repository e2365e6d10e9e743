"""Assigning new sequential ids without sending rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_sequential_ids(df: DataFrame, start: int, name: str) -> DataFrame:
    """Number the rows ``start, start + 1, ...``.

    ``monotonically_increasing_id`` gives (partition, position) pairs; a
    running sum over the per-partition counts (one row per partition)
    turns them into consecutive numbers.  The frame is checkpointed first so
    both uses see the same rows in the same order, also after a task retry.
    """
    checkpoint_root(df.sparkSession)
    base = df.checkpoint().withColumn("_mid", F.monotonically_increasing_id())
    base = (base.withColumn("_part", F.shiftright("_mid", 33))
            .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = base.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = base.join(F.broadcast(offsets.select("_part", "_off")), "_part")
    return out.withColumn(name, (F.lit(start) + F.col("_off") + F.col("_pos")).cast("bigint")).drop(
        "_mid", "_part", "_pos", "_off")
