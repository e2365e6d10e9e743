"""Top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: list[str | Column], order_by: list[Column], k: int,
          rank_col: str) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered 1..k.

    ``row_number`` followed directly by ``rank <= k`` is planned by Spark as a
    partial window-group limit before the shuffle and a final one after it,
    so each map task ships at most ``k`` rows per group and a hot group never
    reaches one task whole.  ``order_by`` must end in a unique tiebreak so
    ranks are deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))
