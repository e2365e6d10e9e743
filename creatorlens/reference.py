"""Reference SQL of every job at its default parameters.

The statements (kept beside each job's code) describe what the job returns
over the same tables registered as views under their names; here they are
bound to the jobs' data-derived defaults so a job's DataFrame and its SQL
can be compared row for row.
"""

from __future__ import annotations

from creatorlens.plans import (chat, dashboards, drop, insights, landing, matches, merge, normalize,
                               rankings, search, stored)
from creatorlens.plans.sql import Raw, bind
from creatorlens.streaming import ingest
_URLS = stored.UrlRules()

# SQL forms of the jobs' data-derived defaults.
_YT_LATEST = "(SELECT max(dt) FROM raw_content WHERE platform = 'youtube')"
_ALL_LATEST = "(SELECT max(dt) FROM raw_content)"
_YT_DAY = f"platform = 'youtube' AND snapshot_date = {_YT_LATEST}"
_BUSIEST = f"""(SELECT r.platform_account_id
  FROM (SELECT DISTINCT source_file, account_nickname FROM raw_content
        WHERE platform = 'youtube' AND dt = {_YT_LATEST} AND account_nickname IS NOT NULL) f
  JOIN (SELECT account_nickname, MIN(platform_account_id) AS platform_account_id FROM platform_account
        WHERE platform_type_id = 'YOUTUBE' GROUP BY ALL HAVING COUNT(*) = 1) r USING (account_nickname)
  GROUP BY r.platform_account_id ORDER BY COUNT(*) DESC, r.platform_account_id LIMIT 1)"""


def _nightly_sql() -> str:
    parts = [
        ("account_insight", bind(insights.ACCOUNT_INSIGHT_SQL, filter_raw=_YT_DAY)),
        ("type_insight", bind(insights.TYPE_INSIGHT_SQL, filter_raw=_YT_DAY)),
        ("popular_content", bind(rankings.POPULAR_CONTENT_SQL, filter_raw=_YT_DAY)),
        ("popular_influencer", bind(rankings.POPULAR_INFLUENCER_SQL, filter_raw=_YT_DAY)),
        ("account_top_content", bind(rankings.ACCOUNT_TOP_CONTENT_SQL, filter_raw=_YT_DAY)),
        ("trending_influencer", bind(rankings.TRENDING_INFLUENCER_SQL, filter_raw=_YT_DAY)),
        ("trending_content", bind(rankings.TRENDING_CONTENT_SQL, filter_raw=_YT_DAY)),
        ("keyword_trend", bind(rankings.KEYWORD_TREND_SQL, filter_raw=_YT_DAY)),
    ]
    return " UNION ALL ".join(
        f"SELECT '{job}' AS job, 'youtube' AS platform, {_YT_LATEST} AS snapshot_date, "
        f"(SELECT COUNT(*) FROM ({sql}))::BIGINT AS row_count" for job, sql in parts)


def _backfill_sql() -> str:
    parts = [
        ("popular_content", rankings.POPULAR_CONTENT_SQL),
        ("popular_influencer", rankings.POPULAR_INFLUENCER_SQL),
        ("account_top_content", rankings.ACCOUNT_TOP_CONTENT_SQL),
        ("trending_content", rankings.TRENDING_CONTENT_SQL),
        ("trending_influencer", rankings.TRENDING_INFLUENCER_SQL),
        ("keyword_trend", rankings.KEYWORD_TREND_SQL),
    ]
    return " UNION ALL ".join(
        f"SELECT '{job}' AS job, platform, snapshot_date, COUNT(*)::BIGINT AS row_count "
        f"FROM ({bind(sql, filter_raw='TRUE')}) GROUP BY ALL" for job, sql in parts)


def default_sql() -> dict[str, str]:
    """Job name -> reference SQL at the job's default parameters."""
    history = bind(insights.ACCOUNT_INSIGHT_SQL, filter_raw="TRUE")
    type_hist = bind(insights.TYPE_INSIGHT_SQL, filter_raw="TRUE")
    day_ins = bind(insights.ACCOUNT_INSIGHT_SQL, filter_raw=_YT_DAY)
    dash = {"history_raw": history, "type_history_raw": type_hist}

    search_sql = bind(search.INFLUENCER_SEARCH_SQL, history_raw=history, today=Raw(_ALL_LATEST),
                      where_raw="TRUE", limit_raw=search.SEARCH_LIMIT)

    channels = bind(normalize.NORMALIZE_CHANNEL_SQL, category=normalize.DEFAULT_CATEGORY,
                    channel_prefix=_URLS.channel_prefix)

    def d(sql):
        return bind(sql, reference=Raw(_ALL_LATEST), day=Raw(_ALL_LATEST), **dash)

    return {
        "account_insight": day_ins,
        "account_insight_one": bind(insights.ACCOUNT_INSIGHT_SQL,
                                    filter_raw=f"{_YT_DAY} AND platform_account_id = {_BUSIEST}"),
        "account_insight_backfill": history,
        "like_score_capped": bind(insights.LIKE_SCORE_CAPPED_SQL, inner_raw=day_ins),
        "type_insight": bind(insights.TYPE_INSIGHT_SQL, filter_raw=_YT_DAY),
        "type_insight_one": bind(insights.TYPE_INSIGHT_SQL,
                                 filter_raw=f"{_YT_DAY} AND platform_account_id = {_BUSIEST}"),
        "type_insight_backfill": type_hist,
        "popular_content": bind(rankings.POPULAR_CONTENT_SQL, filter_raw=_YT_DAY),
        "popular_influencer": bind(rankings.POPULAR_INFLUENCER_SQL, filter_raw=_YT_DAY),
        "account_top_content": bind(rankings.ACCOUNT_TOP_CONTENT_SQL, filter_raw=_YT_DAY),
        "account_top_content_one": bind(rankings.ACCOUNT_TOP_CONTENT_SQL,
                                        filter_raw=f"{_YT_DAY} AND platform_account_id = {_BUSIEST}"),
        "trending_content": bind(rankings.TRENDING_CONTENT_SQL, filter_raw=_YT_DAY),
        "trending_influencer": bind(rankings.TRENDING_INFLUENCER_SQL, filter_raw=_YT_DAY),
        "keyword_trend": bind(rankings.KEYWORD_TREND_SQL, filter_raw=_YT_DAY),
        "rising_keywords": bind(rankings.RISING_KEYWORDS_SQL, platform="youtube", day=Raw(_YT_LATEST)),
        "raw_inventory": drop.RAW_INVENTORY_SQL,
        "latest_content_observation": drop.LATEST_CONTENT_OBSERVATION_SQL,
        "content_growth": bind(drop.CONTENT_GROWTH_SQL),
        "account_standing": d(dashboards.ACCOUNT_STANDING_SQL),
        "advertiser_matches": bind(matches.ADVERTISER_MATCHES_SQL, history_raw=history),
        "unresolved_quarantine": bind(drop.UNRESOLVED_SQL,
                                      scope_raw=f"platform = 'youtube' AND dt = {_YT_LATEST}"),
        "account_daily_series": d(dashboards.ACCOUNT_DAILY_SERIES_SQL),
        "account_monthly": d(dashboards.ACCOUNT_MONTHLY_SQL),
        "influencer_overview": d(dashboards.INFLUENCER_OVERVIEW_SQL),
        "views_monthly": d(dashboards.VIEWS_MONTHLY_SQL),
        "latest_account_insight": d(dashboards.LATEST_ACCOUNT_INSIGHT_SQL),
        "latest_influencer_insight": d(dashboards.LATEST_INFLUENCER_INSIGHT_SQL),
        "type_daily_series": d(dashboards.TYPE_DAILY_SERIES_SQL),
        "type_monthly": d(dashboards.TYPE_MONTHLY_SQL),
        "influencer_followers_on_date": d(dashboards.INFLUENCER_FOLLOWERS_ON_DATE_SQL),
        "influencer_daily_series": d(dashboards.INFLUENCER_DAILY_SERIES_SQL),
        "popular_latest": bind(dashboards.LATEST_RANKINGS_SQL, history_raw=history,
                               content_ranks_raw=bind(rankings.POPULAR_CONTENT_SQL, filter_raw="TRUE"),
                               influencer_ranks_raw=bind(rankings.POPULAR_INFLUENCER_SQL,
                                                         filter_raw="TRUE")),
        "trending_latest": bind(dashboards.LATEST_RANKINGS_SQL, history_raw=history,
                                content_ranks_raw=bind(rankings.TRENDING_CONTENT_SQL, filter_raw="TRUE"),
                                influencer_ranks_raw=bind(rankings.TRENDING_INFLUENCER_SQL,
                                                          filter_raw="TRUE")),
        "my_popular_latest": bind(dashboards.MY_POPULAR_LATEST_SQL,
                                  top_raw=bind(rankings.ACCOUNT_TOP_CONTENT_SQL, filter_raw="TRUE")),
        "latest_keywords": bind(dashboards.LATEST_KEYWORDS_SQL,
                                keywords_raw=bind(rankings.KEYWORD_TREND_SQL, filter_raw="TRUE")),
        "content_list": stored.CONTENT_LIST_SQL,
        "content_detail": bind(stored.CONTENT_DETAIL_SQL, ranks_raw=bind(
            rankings.POPULAR_CONTENT_SQL, filter_raw=f"snapshot_date = {_YT_LATEST}")),
        "similar_content": bind(stored.SIMILAR_CONTENT_SQL, history_raw=history),
        "active_accounts": stored.ACTIVE_ACCOUNTS_SQL,
        "collection_worklist": bind(stored.COLLECTION_WORKLIST_SQL, platform_type="YOUTUBE",
                                    day=Raw("(SELECT max(snapshot_date) FROM content)")),
        "account_content_stats": stored.ACCOUNT_CONTENT_STATS_SQL,
        "accounts_with_content_type": stored.ACCOUNTS_WITH_CONTENT_TYPE_SQL,
        "type_listing": stored.TYPE_LISTING_SQL,
        "duplicate_influencer_nicknames": stored.DUPLICATE_INFLUENCER_NICKNAMES_SQL,
        "duplicate_active_accounts": stored.DUPLICATE_ACTIVE_ACCOUNTS_SQL,
        "duplicate_contents": stored.DUPLICATE_CONTENTS_SQL,
        "content_urls": bind(stored.CONTENT_URLS_SQL, shorts=_URLS.video_shorts_prefix,
                             watch=_URLS.video_watch_prefix, post=_URLS.post_prefix,
                             post_suffix=_URLS.post_suffix),
        "hashtags": stored.HASHTAGS_SQL,
        "content_tags_parse": bind(stored.CONTENT_TAGS_PARSE_SQL),
        "influencer_search": search_sql,
        "influencer_search_nested": bind(search.INFLUENCER_SEARCH_NESTED_SQL, search_raw=search_sql),
        "room_list": chat.ROOM_LIST_SQL,
        "message_page_latest": bind(chat.MESSAGE_PAGE_LATEST_SQL, n=chat.PAGE_SIZE),
        "message_page_before": bind(chat.MESSAGE_PAGE_BEFORE_SQL, n=chat.PAGE_SIZE),
        "message_page_after": bind(chat.MESSAGE_PAGE_AFTER_SQL, n=chat.PAGE_SIZE),
        "room_message_counts": chat.ROOM_MESSAGE_COUNTS_SQL,
        "iso_duration_seconds": bind(normalize.ISO_DURATION_SECONDS_SQL),
        "safe_counts": bind(normalize.SAFE_COUNTS_SQL),
        "thumbnail_choice": normalize.THUMBNAIL_CHOICE_SQL,
        "channel_handle": bind(normalize.CHANNEL_HANDLE_SQL),
        "video_list_cap": bind(normalize.VIDEO_LIST_CAP_SQL, n=normalize.VIDEO_LIST_CAP),
        "normalize_channel": channels,
        "normalize_comments": normalize.NORMALIZE_COMMENTS_SQL,
        "video_comment_documents": normalize.VIDEO_COMMENT_DOCUMENTS_SQL,
        "normalize_video": bind(normalize.NORMALIZE_VIDEO_SQL, channels_raw=channels,
                                durations_raw=bind(normalize.ISO_DURATION_SECONDS_SQL),
                                shorts=_URLS.video_shorts_prefix, watch=_URLS.video_watch_prefix,
                                keep_raw=""),
        "video_records": bind(normalize.VIDEO_RECORDS_SQL, records_raw=bind(
            normalize.NORMALIZE_VIDEO_SQL, channels_raw=channels,
            durations_raw=bind(normalize.ISO_DURATION_SECONDS_SQL),
            shorts=_URLS.video_shorts_prefix, watch=_URLS.video_watch_prefix,
            keep_raw=", is_detail, fetched_at, v.id AS id, list_position")),
        "raw_content_landing": bind(landing.RAW_CONTENT_LANDING_SQL),
        "raw_account_landing": bind(landing.RAW_ACCOUNT_LANDING_SQL),
        "content_patch": bind(merge.CONTENT_PATCH_SQL, day=Raw(_ALL_LATEST)),
        "account_image_patch": merge.ACCOUNT_IMAGE_PATCH_SQL,
        "nightly_analysis": _nightly_sql(),
        "rankings_backfill": _backfill_sql(),
        "stream_keyword_counts": ingest.STREAM_KEYWORD_COUNTS_SQL,
        "stream_account_latest": ingest.STREAM_ACCOUNT_LATEST_SQL,
    }
