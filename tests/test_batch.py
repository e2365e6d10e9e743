"""Writing runs: rerunning a day replaces its rows, a single-account refresh
touches only that account, and the content merge follows its update rules."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from creatorlens import jobs
from creatorlens.plans import batch, merge
from creatorlens.sinks.store import InsightStore
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir


def test_nightly_rerun_replaces_rows(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    first = {r["job"]: r["row_count"] for r in
             jobs.nightly_analysis(spark, folder, store_root=root).collect()}
    again = {r["job"]: r["row_count"] for r in
             jobs.nightly_analysis(spark, folder, store_root=root).collect()}
    assert first == again and set(first) == set(batch.NIGHTLY_JOBS)
    store = InsightStore(spark, root)
    stored = store.read("account_insight").count()
    assert stored == first["account_insight"]
    assert store.read("keyword_trend").count() == (1 if first["keyword_trend"] else 0)


def test_refresh_touches_only_one_account(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    jobs.nightly_analysis(spark, folder, store_root=root)
    store = InsightStore(spark, root)
    rows = {r.platform_account_id: r.total_views for r in store.read("account_insight").collect()}
    day = store.read("account_insight").first().snapshot_date
    busiest = jobs.busiest_account(Tables(spark, folder).raw_content, Tables(spark, folder).platform_account, "youtube", day)
    # A wrong row of the account, and one of an account without files that day, which has to go.
    wrong = store.read("account_insight").where(F.col("platform_account_id") == busiest).withColumn("total_views", F.lit(-5).cast("bigint"))
    wrong = spark.createDataFrame(wrong.collect(), wrong.schema)
    store.replace_account("account_insight", wrong, busiest, ("youtube", day))
    store.replace_account("account_insight", wrong.withColumn("platform_account_id", F.lit(-7).cast("bigint")), -7, ("youtube", day))
    counts = jobs.new_account_refresh(spark, folder, store_root=root).collect()
    assert [r["job"] for r in counts] == ["account_insight_one", "account_top_content_one",
                                         "type_insight_one"]
    jobs.new_account_refresh(spark, folder, store_root=root, platform_account_id=-7)
    assert {r.platform_account_id: r.total_views for r in store.read("account_insight").collect()} == rows
    processed = store.read_processed("account_insight", "platform_account_id long, total_views long")
    assert {r.platform_account_id: r.total_views for r in processed.collect()} == rows


def _content_row(**kw):
    row = dict(content_id=1, platform_account_id=10, platform_type_id="YOUTUBE",
               content_type_id="VIDEO_LONG", external_content_id="v1", title="old",
               description="old d", duration_seconds=60, content_url="u", published_at=None,
               tags_json='["a"]', total_views=5, total_likes=1, total_comments=1,
               snapshot_date=dt.date(2025, 1, 1))
    row.update(kw)
    return row


def test_content_merge_rules(spark):
    t = Tables(spark, data_dir("sf0.001"))
    content = spark.createDataFrame([
        _content_row(),
        _content_row(content_id=2, platform_type_id="INSTAGRAM", external_content_id="p1",
                     content_type_id="POST"),
    ], t.content.drop("thumbnail_id", "created_at", "updated_at").schema)
    accounts = spark.createDataFrame([(10, 1, "YOUTUBE", "nick"), (11, 1, "INSTAGRAM", "dup"),
                                      (12, 2, "INSTAGRAM", "dup")],
                                     "platform_account_id long, influencer_id long, "
                                     "platform_type_id string, account_nickname string")
    d = dt.date(2025, 2, 1)
    # Crawled records made up for the test.
    incoming = spark.createDataFrame([
        ("YOUTUBE", "v1", "youtube", "nick", "VIDEO_LONG", None, "new d", 70, "u2",
         "2025-01-01T00:00:00Z", None, None, 9, 2, d),
        ("INSTAGRAM", "p1", "instagram", "x", "POST", "t", "d", None, "u", None, ["z"], -1, -1, 3, d),
        ("YOUTUBE", "v2", "youtube", "nick", "VIDEO_SHORT", "T", "D", 10, "u3",
         "2025-01-02T03:04:05.120Z", ["q"], 7, -2, None, d),
        ("INSTAGRAM", "p2", "instagram", "dup", "POST", "T", "D", None, "u", None, None, 1, 1, 1, d),
    ], "platform_type_id string, external_content_id string, platform string, "
       "account_nickname string, content_type string, title string, description string, "
       "duration_seconds int, content_url string, published_at string, tags array<string>, "
       "views_count long, likes_count long, comments_count long, dt date")
    merged, quarantine = merge.merge_content(content, incoming, accounts, 100)
    rows = {r["external_content_id"]: r for r in merged.collect()}
    v1, p1, v2 = rows["v1"], rows["p1"], rows["v2"]
    assert (v1.title, v1.description, v1.tags_json, v1.total_views, v1.total_likes,
            v1.snapshot_date, v1.duration_seconds) == (None, "new d", "[]", 0, 9, d, 60)
    assert (p1.title, p1.total_views, p1.total_likes, p1.total_comments) == ("old", 0, 0, 3)
    assert (v2.content_id, v2.platform_account_id, v2.total_likes, v2.total_comments,
            v2.tags_json, str(v2.published_at)) == (100, 10, -2, 0, '["q"]', "2025-01-02 03:04:05.120000")
    assert "p2" not in rows
    assert [r["external_content_id"] for r in quarantine.collect()] == ["p2"]


def test_content_merge_rerun_changes_nothing(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    root = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    day = jobs.latest_crawl_day(t.raw_content)
    once = batch.content_merge(t, day, root)
    twice = batch.content_merge(t, day, root)
    cols = [*merge.CONTENT_COLUMNS, "thumbnail_id"]
    a = sorted((tuple(r) for r in once.select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in twice.select(*cols).collect()), key=repr)
    assert a == b
    assert once.select("content_id").distinct().count() == once.count()
    assert once.count() >= t.content.count()
    assert once.filter(F.col("snapshot_date") == F.lit(day)).count() > 0


def test_history_backfill_resumes_without_duplicates(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    store = InsightStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    full = jobs.account_history(t)
    days = sorted({r.snapshot_date for r in full.select("snapshot_date").distinct().collect()})
    # A first run stopped after writing the first half of the days.
    first_half = full.filter(F.col("snapshot_date") <= F.lit(days[len(days) // 2]))
    batch.write_job(store, "account_insight", first_half, "platform_account_id").unpersist()
    stored = batch.history_backfill(t, store, "account_insight")
    key = ["platform", "platform_account_id", "snapshot_date"]
    assert stored.count() == stored.select(*key).distinct().count() == full.count()


def test_nightly_failure_stops_later_jobs(spark, monkeypatch):
    import pytest

    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    real = batch.daily_outputs

    def failing(*args, **kwargs):
        builders = real(*args, **kwargs)

        def broken():
            raise RuntimeError("popular content source unavailable")

        builders["popular_content"] = broken
        return builders

    monkeypatch.setattr(batch, "daily_outputs", failing)
    with pytest.raises(batch.JobFailed) as err:
        jobs.nightly_analysis(spark, folder, store_root=root)
    assert err.value.job == "popular_content"
    assert [f[0] for f in err.value.finished] == ["account_insight", "type_insight"]
    store = InsightStore(spark, root)
    assert store.read("account_insight") is not None and store.read("type_insight") is not None
    assert store.read("popular_content") is None and store.read("keyword_trend") is None


def test_backfill_completes_a_day_that_a_refresh_touched(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    store = InsightStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    full = jobs.account_history(t)
    one = full.orderBy(F.desc("snapshot_date"), "platform_account_id").first()
    batch.new_account_refresh(spark, t, one.platform, one.snapshot_date, one.platform_account_id, store)
    assert store.read("account_insight").count() == 1
    assert batch.history_backfill(t, store, "account_insight").count() == full.count()
