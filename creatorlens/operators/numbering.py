"""Numbering rows within a key when one key may hold a large share of rows.

A window partitioned by the key sends every row of a key to one task.
Here the rows are range-partitioned on (key, order) instead, so a hot key
is split over many partitions, and sorted within each partition.  Each
partition numbers its rows per key; only a key that continues from earlier
partitions needs an offset, and because partitions are sorted ranges that
can only be the first key of a partition: at most one offset per partition.
The offsets come from a per-(partition, key) count aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import checkpoint_root


def number_within(df: DataFrame, key: str, order: list[Column], name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``key`` in ``order``.

    ``key`` must not be null and ``order`` must end in a unique column.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    # Stable partitions and row order for the count pass and the numbering pass.
    checkpoint_root(spark)
    ranged = ranged.checkpoint().withColumn("_part", F.spark_partition_id())
    counts = ranged.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_part")
                              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (counts.withColumn("_before", F.coalesce(before, F.lit(0)))
               .filter(F.col("_before") > 0).select("_part", key, "_before"))
    within = Window.partitionBy("_part", key).orderBy(*order)
    # At most one carried offset for each partition.
    return (ranged.withColumn(name, F.row_number().over(within)).join(F.broadcast(carried), ["_part", key], "left")
            .withColumn(name, (F.col(name) + F.coalesce("_before", F.lit(0))).cast("int")).select(*df.columns, name))
