"""Ready-to-run jobs over a data folder: ``job(spark, folder, **parameters)``.

Each function reads the tables it needs from ``folder`` (one parquet table
per name) and returns the job's result as a DataFrame.  Parameters left as
``None`` take their natural default from the data: the platform's latest
crawl day for daily jobs, the latest crawl day of the drop as the reference
day of dashboards, and the account with the most files of the day for the
single-account refresh.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators.files import content_files
from creatorlens.operators.resolve import with_account_ids
from creatorlens.plans import (approx, batch, categories, chat, crawl, dashboards, drop, images, insights, landing,
                               late, matches, merge, normalize, rankings, search, sentiment, stored)
from creatorlens.session import work_dir
from creatorlens.sinks.store import InsightStore
from creatorlens.streaming import ingest
from creatorlens.sources.tables import Tables

DEFAULT_PLATFORM = "youtube"
PLATFORMS = ("youtube", "instagram")


# ------------------------------------------------------------------ defaults

def latest_crawl_day(raw_content: DataFrame, platform: str | None = None) -> _dt.date | None:
    """The latest day folder of the content drop (of one platform if given)."""
    df = raw_content if platform is None else raw_content.filter(F.col("platform") == platform)
    row = df.agg(F.max("dt").alias("d")).first()
    return row["d"] if row else None


def busiest_account(raw_content: DataFrame, platform_account: DataFrame, platform: str,
                    day) -> int | None:
    """The resolved account with the most files of the day (ties: smallest id)."""
    files = content_files(raw_content, platform, day, ["account_nickname"])
    counts = (with_account_ids(files.filter(F.col("account_nickname").isNotNull()),
                               platform_account, "inner")
              .groupBy("platform_account_id").agg(F.count(F.lit(1)).alias("n")))
    row = counts.orderBy(F.col("n").desc(), F.col("platform_account_id").asc()).first()
    return row["platform_account_id"] if row else None


def _day(t: Tables, platform: str | None, day):
    return day if day is not None else latest_crawl_day(t.raw_content, platform)


def _account(t: Tables, platform: str, day, account):
    return account if account is not None else busiest_account(
        t.raw_content, t.platform_account, platform, day)


def _history(t: Tables, name: str, store_root: str | None) -> DataFrame | None:
    """A stored daily history, or None when there is no store."""
    return InsightStore(t.spark, store_root).read(name) if store_root else None


def account_history(t: Tables, store_root: str | None = None) -> DataFrame:
    """Daily account insight of every platform and day: the stored one, else computed from the raw drop."""
    stored_rows = _history(t, "account_insight", store_root)
    return (insights.account_insight(t.raw_content, t.raw_account, t.platform_account)
            if stored_rows is None else stored_rows)


def type_history(t: Tables, store_root: str | None = None) -> DataFrame:
    """Daily type insight of every platform and day: the stored one, else computed from the raw drop."""
    stored_rows = _history(t, "type_insight", store_root)
    return insights.type_insight(t.raw_content, t.platform_account) if stored_rows is None else stored_rows


# ------------------------------------------------------------------ daily insights

def account_insight(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                    day=None) -> DataFrame:
    t = Tables(spark, folder)
    return insights.account_insight(t.raw_content, t.raw_account, t.platform_account, platform,
                                    _day(t, platform, day))


def account_insight_one(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                        day=None, platform_account_id: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    d = _day(t, platform, day)
    a = _account(t, platform, d, platform_account_id)
    return insights.account_insight(t.raw_content, t.raw_account, t.platform_account, platform, d,
                                    platform_account_id=a)


def account_insight_backfill(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The whole account insight history, written to a store; days that a stopped run has finished are not repeated."""
    written = batch.history_backfill(Tables(spark, folder), _store(spark, store_root, "account-history"), "account_insight")
    return written.select(*insights.ACCOUNT_INSIGHT_COLUMNS)


def like_score_capped(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                      day=None) -> DataFrame:
    t = Tables(spark, folder)
    return insights.account_score_capped(t.raw_content, t.raw_account, t.platform_account,
                                         platform, _day(t, platform, day))


def type_insight(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                 day=None) -> DataFrame:
    t = Tables(spark, folder)
    return insights.type_insight(t.raw_content, t.platform_account, platform,
                                 _day(t, platform, day))


def type_insight_one(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                     day=None, platform_account_id: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    d = _day(t, platform, day)
    a = _account(t, platform, d, platform_account_id)
    return insights.type_insight(t.raw_content, t.platform_account, platform, d,
                                 platform_account_id=a)


def type_insight_backfill(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The whole type insight history, written to a store; days that a stopped run has finished are not repeated."""
    written = batch.history_backfill(Tables(spark, folder), _store(spark, store_root, "type-history"), "type_insight")
    return written.select(*insights.TYPE_INSIGHT_COLUMNS)


# ------------------------------------------------------------------ rankings

def popular_content(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                    day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.popular_content(t.raw_content, t.raw_account, t.content, t.category_type,
                                    platform, _day(t, platform, day))


def popular_influencer(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                       day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.popular_influencer(t.raw_account, t.platform_account, t.category_type,
                                       platform, _day(t, platform, day))


def account_top_content(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                        day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.account_top_content(t.raw_content, t.platform_account, t.content, platform,
                                        _day(t, platform, day))


def account_top_content_one(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                            day=None, platform_account_id: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    d = _day(t, platform, day)
    a = _account(t, platform, d, platform_account_id)
    return rankings.account_top_content(t.raw_content, t.platform_account, t.content, platform, d,
                                        platform_account_id=a)


def trending_content(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                     day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.trending_content(t.raw_content, t.raw_account, t.content, t.category_type,
                                     platform, _day(t, platform, day))


def trending_influencer(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                        day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.trending_influencer(t.raw_account, t.platform_account, t.category_type,
                                        platform, _day(t, platform, day))


def keyword_trend(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                  day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.keyword_trend(t.raw_content, platform, _day(t, platform, day))


# ------------------------------------------------------------------ drop reads

def raw_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return drop.raw_inventory(t.raw_content, t.raw_account)


def latest_content_observation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return drop.latest_content_observation(t.raw_content)


def unresolved_quarantine(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                          day=None) -> DataFrame:
    t = Tables(spark, folder)
    keys = drop.unresolved_keys(t.raw_content, t.raw_account, t.platform_account, t.content,
                                t.category_type, platform, _day(t, platform, day))
    return keys.select("kind", "raw_key", "file_count")


# ------------------------------------------------------------------ dashboards

def _reference(t: Tables, reference):
    return reference if reference is not None else latest_crawl_day(t.raw_content)


def account_daily_series(spark: SparkSession, folder: str, reference=None,
                         store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.account_daily_series(account_history(t, store_root), _reference(t, reference))


def account_monthly(spark: SparkSession, folder: str, reference=None,
                    store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.account_monthly(account_history(t, store_root), _reference(t, reference))


def views_monthly(spark: SparkSession, folder: str, reference=None,
                  store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.views_monthly(account_history(t, store_root), _reference(t, reference))


def latest_account_insight(spark: SparkSession, folder: str,
                           store_root: str | None = None) -> DataFrame:
    return dashboards.latest_account_insight(account_history(Tables(spark, folder), store_root))


def latest_influencer_insight(spark: SparkSession, folder: str,
                              store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.latest_influencer_insight(account_history(t, store_root), t.platform_account)


def type_daily_series(spark: SparkSession, folder: str, reference=None,
                      store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.type_daily_series(type_history(t, store_root), _reference(t, reference))


def type_monthly(spark: SparkSession, folder: str, reference=None,
                 store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.type_monthly(type_history(t, store_root), _reference(t, reference))


def influencer_followers_on_date(spark: SparkSession, folder: str, day=None,
                                 store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.influencer_followers_on_date(account_history(t, store_root), t.platform_account,
                                                   _reference(t, day))


def influencer_daily_series(spark: SparkSession, folder: str, reference=None,
                            store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.influencer_daily_series(account_history(t, store_root), t.platform_account,
                                              _reference(t, reference))


def influencer_overview(spark: SparkSession, folder: str, reference=None,
                        store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.influencer_overview(account_history(t, store_root), t.platform_account,
                                          _reference(t, reference))


def _rankings(t: Tables, name: str, store_root: str | None) -> DataFrame:
    """Every day of a ranking job: the stored one, else computed from the raw drop."""
    stored_rows = _history(t, name, store_root)
    if stored_rows is not None:
        return stored_rows
    outputs = batch.daily_outputs(t.raw_content, t.raw_account, t.platform_account, t.content, t.category_type, None, None)
    return outputs[name]()[0]


def popular_latest(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.latest_rankings(_rankings(t, "popular_content", store_root), _rankings(t, "popular_influencer", store_root),
                                      account_history(t, store_root), t.platform_account)


def trending_latest(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.latest_rankings(_rankings(t, "trending_content", store_root), _rankings(t, "trending_influencer", store_root),
                                      account_history(t, store_root), t.platform_account)


def my_popular_latest(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return dashboards.my_popular_latest(_rankings(Tables(spark, folder), "account_top_content", store_root))


def latest_keywords(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    stored_lists = _history(t, "keyword_trend", store_root)
    if stored_lists is not None:
        return dashboards.newest_keywords(stored_lists)
    return dashboards.latest_keywords(rankings.keyword_trend(t.raw_content))


# ------------------------------------------------------------------ stored-table reads


def content_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.content_list(t.content, t.platform_account)


def content_detail(spark: SparkSession, folder: str, day=None) -> DataFrame:
    t = Tables(spark, folder)
    d = _day(t, DEFAULT_PLATFORM, day)
    ranks = rankings.popular_content(t.raw_content, t.raw_account, t.content, t.category_type,
                                     None, d)
    return stored.content_detail(t.content, ranks)


def similar_content(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.similar_content(t.content, t.platform_account, account_history(t))


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.active_accounts(t.platform_account, t.influencer)


def collection_worklist(spark: SparkSession, folder: str, platform_type: str = "YOUTUBE",
                        day=None) -> DataFrame:
    t = Tables(spark, folder)
    if day is None:
        day = t.content.agg(F.max("snapshot_date").alias("d")).first()["d"]
    return stored.collection_worklist(t.platform_account, t.content, platform_type, day)


def account_content_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.account_content_stats(t.content, t.platform_account)


def accounts_with_content_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.accounts_with_content_type(t.content, t.platform_account)


def type_listing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.type_listing(t.category_type, t.platform_account, t.content)


def duplicate_influencer_nicknames(spark: SparkSession, folder: str) -> DataFrame:
    return stored.duplicate_influencer_nicknames(Tables(spark, folder).influencer)


def duplicate_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return stored.duplicate_active_accounts(Tables(spark, folder).platform_account)


def duplicate_contents(spark: SparkSession, folder: str) -> DataFrame:
    return stored.duplicate_contents(Tables(spark, folder).content)


def content_urls(spark: SparkSession, folder: str,
                 rules: stored.UrlRules = stored.UrlRules()) -> DataFrame:
    return stored.content_urls(Tables(spark, folder).content, rules)


def content_tags_parse(spark: SparkSession, folder: str) -> DataFrame:
    return stored.content_tags_parse(Tables(spark, folder).content)


def hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return stored.content_hashtags(Tables(spark, folder).content)


def influencer_search(spark: SparkSession, folder: str, today=None,
                      criteria: search.SearchFilter = search.SearchFilter()) -> DataFrame:
    t = Tables(spark, folder)
    return search.influencer_search(t.influencer, t.platform_account, t.category_type, t.content,
                                    account_history(t), _reference(t, today), criteria)


def influencer_search_nested(spark: SparkSession, folder: str, today=None,
                             criteria: search.SearchFilter = search.SearchFilter()) -> DataFrame:
    return search.influencer_search_nested(influencer_search(spark, folder, today, criteria))


def room_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return chat.room_list(t.chat_room, t.chat_message, t.influencer)


def message_page_latest(spark: SparkSession, folder: str, n: int = chat.PAGE_SIZE) -> DataFrame:
    t = Tables(spark, folder)
    return chat.message_page_latest(t.chat_message, t.chat_room, n)


def message_page_before(spark: SparkSession, folder: str, n: int = chat.PAGE_SIZE) -> DataFrame:
    t = Tables(spark, folder)
    return chat.message_page_before(t.chat_message, t.chat_room, n)


def message_page_after(spark: SparkSession, folder: str, n: int = chat.PAGE_SIZE) -> DataFrame:
    t = Tables(spark, folder)
    return chat.message_page_after(t.chat_message, t.chat_room, n)


def room_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return chat.room_message_counts(t.chat_room, t.chat_message)


# ------------------------------------------------------------------ payload normalisation


def normalize_video(spark: SparkSession, folder: str,
                    rules: stored.UrlRules = stored.UrlRules()) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.normalize_video(t.video_payload, t.channel_payload, rules)


def video_records(spark: SparkSession, folder: str,
                  rules: stored.UrlRules = stored.UrlRules()) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.video_records(t.video_payload, t.channel_payload, rules)


def normalize_channel(spark: SparkSession, folder: str,
                      rules: stored.UrlRules = stored.UrlRules()) -> DataFrame:
    return normalize.normalize_channel(Tables(spark, folder).channel_payload, rules)


def normalize_post(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_post(Tables(spark, folder).post_payload)


def normalize_comments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.normalize_comments(t.comment_payload, t.content)


def video_comment_documents(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.video_comment_documents(Tables(spark, folder).video_payload)


def video_list_cap(spark: SparkSession, folder: str, n: int = normalize.VIDEO_LIST_CAP) -> DataFrame:
    return normalize.video_list_cap(Tables(spark, folder).video_payload, n)


def strip_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.strip_post_hashtags(Tables(spark, folder).post_payload)


def post_titles(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.post_titles(Tables(spark, folder).post_payload)


def iso_duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.duration_texts(Tables(spark, folder).video_payload)


def safe_counts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.count_texts(Tables(spark, folder).video_payload)


def thumbnail_choice(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.thumbnail_choice(Tables(spark, folder).video_payload)


def channel_handle(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.channel_handle(Tables(spark, folder).channel_payload)


# ------------------------------------------------------------------ writing runs


def _store(spark: SparkSession, store_root: str | None, name: str) -> InsightStore:
    return InsightStore(spark, store_root or work_dir(spark, name))


def nightly_analysis(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM, day=None,
                     store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    store = _store(spark, store_root, "insights")
    return batch.nightly_analysis(spark, t, platform, _day(t, platform, day), store,
                                  work_dir(spark, "nightly-stage"))


def new_account_refresh(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                        day=None, platform_account_id: int | None = None,
                        store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    d = _day(t, platform, day)
    a = _account(t, platform, d, platform_account_id)
    return batch.new_account_refresh(spark, t, platform, d, a, _store(spark, store_root, "insights"))


def rankings_backfill(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return batch.rankings_backfill(spark, t, _store(spark, store_root, "rankings"))


def raw_content_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    c, _ = batch.land_drop(t.raw_content, t.raw_account.limit(0), root or work_dir(spark, "landed"))
    return spark.read.parquet(c).select(*landing.RAW_CONTENT_LANDING_COLUMNS)


def raw_account_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    _, a = batch.land_drop(t.raw_content.limit(0), t.raw_account, root or work_dir(spark, "landed"))
    return spark.read.parquet(a).select(*landing.RAW_ACCOUNT_LANDING_COLUMNS)


def content_merge(spark: SparkSession, folder: str, day=None, out_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return batch.content_merge(t, _day(t, None, day), out_root or work_dir(spark, "content-merge")).select(*merge.CONTENT_COLUMNS)


def content_patch(spark: SparkSession, folder: str, day=None, root: str | None = None) -> DataFrame:
    """Contents whose description changed; they are updated in the content table under ``root``."""
    t = Tables(spark, folder)
    return batch.patch_content(t, _day(t, None, day), root or work_dir(spark, "content-patch"))


def account_image_patch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Accounts that get a new profile image; it is registered and set in the account table under ``root``."""
    return images.set_account_images(Tables(spark, folder), root or work_dir(spark, "account-images"))


def image_register(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Contents and accounts that get an image, with the file ids of all images stored under ``root``."""
    return images.image_register(Tables(spark, folder), root or work_dir(spark, "images"))


# ------------------------------------------------------------------ streaming ingest


def stream_keyword_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    source = Tables(spark, folder).stream_path("raw_content")
    return ingest.stream_keyword_counts(spark, source, root or work_dir(spark, "keyword-stream"))


def stream_account_latest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    source = Tables(spark, folder).stream_path("raw_account")
    return ingest.stream_account_latest(spark, source, root or work_dir(spark, "account-stream"))


def incremental_content_ingest(spark: SparkSession, folder: str,
                               root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.incremental_content_ingest(
        spark, t.stream_path("raw_content"), t.content, t.platform_account, root or work_dir(spark, "content-stream"))


def keyword_trend_approx(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                         start=None, end=None) -> DataFrame:
    return approx.keyword_trend_approx(Tables(spark, folder).raw_content, platform, start, end)


def normalize_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.normalize_profile(t.profile_payload, t.platform_account, t.category_type)


def related_category_trends(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM,
                            category: str | None = None, day=None) -> DataFrame:
    """Categories related to ``category`` by shared tags, with view trends.

    Defaults: the platform's latest crawl day, and the category with the
    most account files that day.
    """
    t = Tables(spark, folder)
    d = _day(t, platform, day)
    if category is None:
        row = (t.raw_account.filter((F.col("platform") == platform) & (F.col("dt") == F.lit(d))
                                    & F.col("category_name").isNotNull())
               .groupBy("category_name").agg(F.count_distinct("source_file").alias("n"))
               .orderBy(F.col("n").desc(), F.col("category_name").asc()).first())
        category = row["category_name"] if row else ""
    return categories.related_category_trends(t.raw_content, t.raw_account, platform, category, d)


def rising_keywords(spark: SparkSession, folder: str, platform: str = DEFAULT_PLATFORM, day=None) -> DataFrame:
    t = Tables(spark, folder)
    return rankings.rising_keywords(t.raw_content, platform, _day(t, platform, day))


def latest_comment_insight(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stored.latest_comment_insight(t.content_comment_insight, t.content)


def comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sentiment.comment_sentiment(t.comment_payload, t.video_payload, t.content, t.comment_label)


def account_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The account table after the connection requests."""
    t = Tables(spark, folder)
    requests = t.account_connection_request.withColumn("account_profile_image_id", F.lit(None).cast("bigint"))
    last = t.platform_account.agg(F.max("platform_account_id")).first()[0] or 0
    return merge.merge_account_requests(t.platform_account, t.influencer, requests, last + 1)[0]


def crawl_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return crawl.crawl_ingest(spark, Tables(spark, folder), root or work_dir(spark, "crawl"))


def late_file_repair(spark: SparkSession, folder: str, day=None, store_root: str | None = None) -> DataFrame:
    """What late files change, corrected in the store; left out, in a new one that first gets the old results.

    Default day: the last one on which a file of an earlier day arrived.
    """
    t = Tables(spark, folder)
    d = day or late.latest_late_arrival(t.raw_content) or latest_crawl_day(t.raw_content)
    return late.late_file_repair(t, d, _store(spark, store_root, "late-files"), store_root is None)


def account_release(spark: SparkSession, folder: str, day=None, store_root: str | None = None) -> DataFrame:
    """What newly stored accounts change, corrected in the store; left out, in a new one that first gets the old results.

    Default day: the last one on which an account was stored.
    """
    t = Tables(spark, folder)
    d = day or t.platform_account.agg(F.to_date(F.max("created_at"))).first()[0]
    return late.account_release(t, d, _store(spark, store_root, "released-accounts"), store_root is None)


def content_growth(spark: SparkSession, folder: str) -> DataFrame:
    return drop.content_growth(Tables(spark, folder).raw_content)


def account_standing(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return dashboards.account_standing(account_history(t, store_root), t.platform_account)


def advertiser_matches(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return matches.advertiser_matches(t.chat_room, t.influencer, t.platform_account, account_history(t, store_root))
