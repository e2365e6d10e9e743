"""Counting the contacts of advertisers that are like a profile."""

from pyspark.sql import functions as F

from creatorlens.plans.matches import profile_counts


def test_profile_counts_are_spread_over_tasks(spark):
    met = spark.createDataFrame([(a, p, n) for a in range(20) for p, n in (("X:1", 2), ("X:1 Y:2", 1), ("Z:3", 4))],
                                "advertiser_id long, profile string, contacts long")
    sizes = spark.createDataFrame([("X:1", 5), ("Y:2", 6), ("X:11", 7)], "profile string, size long")
    counts = profile_counts(met, sizes).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:5] for r in counts) == [row for a in range(20) for row in ((a, "X:1", 3, 5, 2), (a, "Y:2", 1, 6, 0))]
    assert len({r.task for r in counts}) > 1
