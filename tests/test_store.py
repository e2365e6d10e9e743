"""The insight store: day partitions replaced on rerun, one account refreshed, processed files."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from creatorlens.sinks.store import InsightStore

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
SCHEMA = "platform string, snapshot_date date, platform_account_id long, v long"


def test_rerun_replaces_only_its_day(spark):
    store = InsightStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.write_day("t", spark.createDataFrame([("youtube", D1, 1, 10), ("youtube", D2, 1, 20)], SCHEMA),
                    "platform_account_id")
    store.write_day("t", spark.createDataFrame([("youtube", D2, 1, 21), ("youtube", D2, None, 5)], SCHEMA),
                    "platform_account_id")
    rows = sorted((r.snapshot_date, r.v) for r in store.read("t").collect())
    assert rows == [(D1, 10), (D2, 21)]
    assert [r.v for r in store.read("t", "quarantine").collect()] == [5]


def test_refresh_replaces_one_account_of_a_day(spark):
    store = InsightStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.write_day("t", spark.createDataFrame([("youtube", D1, 1, 10), ("youtube", D1, 2, 20), ("youtube", D2, 2, 30)], SCHEMA))
    store.replace_account("t", spark.createDataFrame([("youtube", D1, 2, 99), ("youtube", D1, 2, None)], SCHEMA), 2, ("youtube", D1), "v")
    assert sorted((r.snapshot_date, r.platform_account_id, r.v) for r in store.read("t").collect()) == [(D1, 1, 10), (D1, 2, 99), (D2, 2, 30)]
    assert store.read_processed("t", "platform_account_id long, v long").count() == 4
    store.replace_account("t", spark.createDataFrame([], SCHEMA), 2, ("youtube", D1), "v")
    assert sorted((r.snapshot_date, r.platform_account_id) for r in store.read("t").collect()) == [(D1, 1), (D2, 2)]


def test_covered_days_lose_rows_that_no_longer_hold(spark):
    store = InsightStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.write_day("t", spark.createDataFrame([("youtube", D1, 1, 10), ("youtube", D1, None, 5), ("youtube", D2, 2, 20)], SCHEMA),
                    "platform_account_id")
    covers = {("youtube", D1), ("youtube", D2)}
    store.write_day("t", spark.createDataFrame([("youtube", D2, 3, 30)], SCHEMA), "platform_account_id", covers=covers)
    assert [(r.snapshot_date, r.v) for r in store.read("t").collect()] == [(D2, 30)]
    assert store.read("t", "quarantine").count() == 0
    assert store.read_processed("t", "platform_account_id long, v long").count() == 1


def test_processed_files_skip_bad_lines_and_other_files(spark):
    store = InsightStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.write_day("t", spark.createDataFrame([("youtube", D1, 1, 10)], SCHEMA))
    day = glob.glob(os.path.join(store.path("processed", "t"), "platform=youtube", "snapshot_date=*"))[0]
    with open(os.path.join(day, "extra.json"), "w") as f:
        f.write('{"platform_account_id": 7, "v": 70}\n{not json\n\n')
    with open(os.path.join(day, "notes.txt"), "w") as f:
        f.write('{"platform_account_id": 8, "v": 80}\n')
    schema = StructType([StructField("platform_account_id", LongType()), StructField("v", LongType()),
                         StructField("platform", StringType()), StructField("snapshot_date", DateType())])
    rows = sorted((r.platform_account_id, r.v) for r in store.read_processed("t", schema).collect())
    assert rows == [(1, 10), (7, 70)]


def test_days_are_written_by_several_tasks(spark, tmp_path):
    """Small days too: one task would write the files of all days one after another."""
    days = spark.range(40).select(F.lit("youtube").alias("platform"), F.expr("date_add(date'2025-01-01', int(id))").alias("snapshot_date"), "id")
    InsightStore(spark, str(tmp_path)).write_day("made", days)
    for area in ("tables", "processed", "finished"):
        files = [f.name for f in (tmp_path / area / "made").glob("*/*/part-*")]
        assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1, area
