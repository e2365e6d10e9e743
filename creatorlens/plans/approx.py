"""Approximate top keywords of a period with a guaranteed error bound.

Exact counting shuffles one row per distinct keyword and partition, which
for a long period of a very large drop is most of the tag data.  Instead
each partition builds a Misra-Gries summary: its exact local counts cut to
the ``k`` largest, with the (k+1)-th largest count ``cut`` subtracted from
every kept counter (Agarwal et al., Mergeable Summaries, PODS 2012).  At
most ``k`` rows per partition cross the shuffle.

For a keyword with true frequency f, the summed counters c satisfy
f - E <= c <= f, where E is the sum of the partitions' cuts, and since a
partition of n occurrences has k + 1 keywords counted at least ``cut``
times, E <= N / (k + 1).  The reported frequency g = c + E therefore meets
f <= g <= f + N / (k + 1): below 0.1 % of all occurrences for k = 1000.
Ranking by g puts every keyword with f > t + E in the top 10 (t the true
10th frequency) and only keywords with f >= t - E.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.files import content_files, scope

SUMMARY_SIZE = 1000
TOP_K = 10
SUMMARY_SCHEMA = "keyword string, counter long, cut long"


def _summarise(k: int):
    def run(batches):
        parts = [pdf["keyword"] for pdf in batches]
        if not parts:
            return
        counts = pd.concat(parts).value_counts()
        counts = counts.sort_values(ascending=False, kind="stable")
        cut = int(counts.iloc[k]) if len(counts) > k else 0
        kept = counts.iloc[:k] - cut
        kept = kept[kept > 0]
        yield pd.DataFrame({"keyword": list(kept.index) + [None],
                            "counter": [int(v) for v in kept.values] + [0],
                            "cut": [0] * len(kept) + [cut]})
    return run


def keyword_trend_approx(raw_content: DataFrame, platform: str, start=None, end=None,
                         k: int = SUMMARY_SIZE, top: int = TOP_K) -> DataFrame:
    """Approximate top ``top`` keywords of ``platform`` between two days (inclusive)."""
    rows = scope(raw_content, platform, None)
    if start is not None:
        rows = rows.filter(F.col("dt") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("dt") <= F.lit(end))
    tags = (content_files(rows, None, None, ["tags"])
            .select(F.explode("tags").alias("keyword"))
            .filter(F.col("keyword").isNotNull() & (F.length("keyword") >= 2)))
    summaries = tags.mapInPandas(_summarise(k), SUMMARY_SCHEMA)
    merged = summaries.groupBy("keyword").agg(F.sum("counter").alias("counter"),
                                              F.sum("cut").alias("cut"))
    # One global top-k pass: the summed-cuts row (null keyword) sorts first,
    # then the keywords by counter; the cuts are added to every counter.
    order = [F.col("keyword").isNull().desc(), F.col("counter").desc(), F.col("keyword").asc()]
    best = merged.orderBy(*order).limit(top + 1)
    everything = Window.partitionBy()
    best = best.withColumn("_error", F.max(F.when(F.col("keyword").isNull(), F.col("cut")))
                           .over(everything)).filter(F.col("keyword").isNotNull())
    return best.select(
        F.lit(platform).alias("platform"),
        F.row_number().over(Window.orderBy(*order)).alias("keyword_rank"), "keyword",
        (F.col("counter") + F.coalesce(F.col("_error"), F.lit(0))).cast("bigint").alias("frequency"))
