"""Physical plans: filters reach the scans, top-k is limited before the
shuffle, no pair-producing joins, no row-at-a-time Python."""

import pytest

from creatorlens import jobs
from creatorlens.sources.tables import Tables
from tests.conftest import data_dir

READ_JOBS = [
    "account_insight", "account_insight_one", "like_score_capped",
    "type_insight", "type_insight_one", "popular_content",
    "popular_influencer", "account_top_content", "account_top_content_one", "trending_content",
    "trending_influencer", "keyword_trend", "raw_inventory", "latest_content_observation",
    "unresolved_quarantine", "account_daily_series", "account_monthly", "views_monthly",
    "latest_account_insight", "latest_influencer_insight", "type_daily_series", "type_monthly",
    "influencer_followers_on_date", "influencer_daily_series", "popular_latest", "trending_latest",
    "my_popular_latest", "latest_keywords", "content_list", "content_detail", "similar_content",
    "active_accounts", "collection_worklist", "account_content_stats", "accounts_with_content_type",
    "type_listing", "duplicate_influencer_nicknames", "duplicate_active_accounts",
    "duplicate_contents", "content_urls", "content_tags_parse", "hashtags", "influencer_search",
    "influencer_search_nested", "room_list", "message_page_latest", "message_page_before",
    "message_page_after", "room_message_counts", "normalize_video", "normalize_channel",
    "normalize_post", "normalize_profile", "video_records", "normalize_comments", "video_comment_documents",
    "video_list_cap", "strip_hashtags", "post_titles", "iso_duration_seconds", "safe_counts",
    "thumbnail_choice", "channel_handle", "content_growth", "account_standing",
    "keyword_trend_approx", "related_category_trends", "rising_keywords", "influencer_overview",
    "latest_comment_insight",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_pairs_and_no_row_python(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p, bad


def test_daily_ranking_pushes_day_and_limits_groups(spark):
    df = jobs.popular_content(spark, data_dir("sf0.001"), day="2025-12-31")
    p = plan(df)
    assert "WindowGroupLimit" in p
    scans = [line for line in p.split("\n") if "FileScan parquet" in line and "raw_content" in line]
    assert scans and all("EqualTo(dt,2025-12-31)" in s and "EqualTo(platform,youtube)" in s
                         for s in scans)
    assert all("description" not in s and "title" not in s for s in scans)


def test_search_is_a_global_top_k(spark):
    p = plan(jobs.influencer_search(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_one_account_reaches_the_scan(spark):
    folder = data_dir("sf0.001")
    p = plan(jobs.account_insight_one(spark, folder, day="2025-12-31", platform_account_id=1))
    scans = [line for line in p.split("\n") if "FileScan parquet" in line and "raw_" in line]
    assert scans and all("account_nickname" in s.split("PushedFilters")[1].split("]")[0]
                         for s in scans)


def test_type_history_reads_the_drop_once(spark):
    p = plan(jobs.type_history(Tables(spark, data_dir("sf0.001"))))
    assert sum("FileScan parquet" in line and "raw_content" in line for line in p.split("\n")) == 1


@pytest.mark.parametrize("name", ["message_page_latest", "message_page_before", "message_page_after", "room_message_counts"])
def test_large_rooms_are_never_shuffled_whole(spark, name):
    """With shuffled joins, messages go to their room only after a group limit or a partial count."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(room_id" in line and "_part" not in line:
            below = "".join(lines[i + 1:i + 5])
            assert any(step in below for step in ("WindowGroupLimit", "partial_", "HashAggregate", "chat_room")), below
