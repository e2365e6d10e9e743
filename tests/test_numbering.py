"""Numbering within a key on range partitions equals a window row_number,
also when one key holds most rows and spans many partitions and batches."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from creatorlens.operators.numbering import number_within


def test_matches_row_number_with_hot_key(spark):
    rnd = random.Random(3)
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 40), rnd.choice([None, rnd.randint(0, 50)]), i)
            for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    order = [F.col("t").desc_nulls_last(), F.col("id").desc()]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = {r["id"]: r["n"] for r in number_within(df, "k", order, "n", partitions=7).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {r["id"]: r["n"] for r in
            df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("n"))
            .collect()}
    assert got == want
